"""A small dataset for end-to-end job tests. All vendors, accounts and addresses are synthetic."""

import json
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from billwarden import schemas
from billwarden.services.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

VENDORS = [
    (1, "Acme", " 00123 ", "AP@acme.example", "555-010-0001"),
    (2, "ACME", "999", "ap@acme.example", "555-010-0001"),
    (3, "Padded ", "1", "p@p.example", "555-010-0003"),
    (4, "Bare", None, None, None),
    (5, "Blank", "", None, None),
    (6, "Worded", "None", "NONE", "None"),
    (7, 'Foo, "Inc"', "007", "f@f.example", "555-010-0007"),
]

# File name -> (content, expected vendor name, expected result code). One scan is intentionally corrupt.
SCANS = {
    "good 100%+#.PNG": (
        b' Foo, "Inc" \nf@f.example 555-010-0007\fIBAN 007',
        ' Foo, "Inc" ',
        1,
    ),
    "new.jpg": (b"Newcomer\nIBAN 5", "Newcomer", -1),
    "forged%20.pdf": (b"Acme\nap@acme.example 555-010-0001 IBAN 123", "Acme", 2),
    "blank.tif": (b"\n\f", None, 0),
    "corrupt.png": (b"\xff\xfe", None, 0),
}
NESTED_SCANS = ["old/a.png", "year=2023/b.png", "c.png/d.png"]
IGNORED_FILES = [
    "notes.txt",
    "_draft.png",
    ".hidden.png",
    "_trash/e.png",
    *NESTED_SCANS,
]


def vendors(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(VENDORS, schemas.VENDORS)


def populate_inbox(folder: Path) -> str:
    contents = {name: scan[0] for name, scan in SCANS.items()} | {"empty.png": b""}
    for name, content in (contents | dict.fromkeys(IGNORED_FILES, b"Stray")).items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def verdicts() -> list[tuple]:
    return [(path, name, code) for path, (_, name, code) in SCANS.items()]


def submissions(folder: Path) -> int:
    return len(list(folder.glob("*.submitted")))
