"""Small edge-case tables with ties, boundary values, nulls and duplicates.

All data is synthetic, including the corrupted texts and files. Values are sampled from short lists
to make collisions frequent.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billwarden import schemas
from billwarden.functions.verdicts import COMMENTS
from tests.support import START, at

NAMES = [
    *["Acme Tools"] * 8,
    *[
        "ACME TOOLS",
        "\tacme tools\xa0",
        "Acme Tool",
        "Acme Tolos",
        "Bcme Toolsy",
        "Acme Tools ",
    ],
    *["Foo, Inc.", 'The "A" Desk\\', "\xc5ngstr\xf6m AB", "\xe5ngstrom ab"],
    *[
        "Birch & Sons",
        "Birch \N{RECEIPT} Sons",
        "INVOICE",
        "None",
        "null",
        "",
        "  ",
        None,
    ],
    *["Bare Ltd", "Bare Ltda", "Long " * 300 + "Name", "Long " * 300 + "Nome"],
]
ACCOUNTS = [
    *["00123"] * 6,
    *[
        "123",
        " 00123\x1f",
        "999",
        "0000",
        "None",
        "",
        None,
        "\N{ARABIC-INDIC DIGIT ONE}",
    ],
    *["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765433"],
]
EMAILS = [
    *["ap@acme.example"] * 6,
    *[
        "AP@ACME.example",
        "Mail:<ap@acme.example>,",
        "ap@acne.example.",
        "x@y@acme.exampel",
    ],
    *["@", "ap@", "@acme.example", "a b@c", "n/a", "NONE", "(none)", "", None],
]
PHONES = [
    *["555-010-0001"] * 6,
    *[
        "(555) 010-0001",
        "555-010-0002",
        "1555-010-00019",
        "000-000-0000",
        "None",
        "",
        None,
    ],
]
EXTRA_LINES = [
    *[
        "Invoice no. a-1",
        "INVOICE #A-1",
        "Invoice no.",
        "Invoice #  b2 of 3",
        " Invoice no. c",
    ],
    *[
        "Total 1,234.50",
        "total due: $-7.00",
        "Total 99999999999.00",
        "Total 5.000",
        "Total5.00",
    ],
    *[
        "Subtotal 3.00",
        "Total 4.00 ",
        "iban 1",
        "IBAN: 2",
        "IBAN:  XA12 3456 7890 12345",
        "3 @ 5",
    ],
    *[
        "Birch & Sons",
        " ",
        "",
        "x" * 3000,
        "one two three four five six seven eight nine ten " * 2,
    ],
]
STATUSES = (
    ["succeeded"] * 4 + ["running"] * 4 + ["notStarted", "failed", "Succeeded", None]
)
CODES = [
    "1",
    "-1",
    "2",
    "2",
    "3",
    "4",
    " 2\r\n",
    "0",
    "5",
    "02",
    "+1",
    "x",
    "",
    "2\xa0",
]
COSTS = [
    None,
    *map(Decimal, "0 -12.34 100 100 101.01 99.99 105 96 9999999999.99".split()),
]
FLAGS = [True, True, False, False, None]
REMARKS = [*COMMENTS.values(), "", None, 'it\'s fine, "really" ', "long " * 500]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    pick = rng.choice

    def random_timestamp(step: timedelta, max_steps: int) -> datetime:
        """Return ``START`` plus a random multiple of ``step``, with up to a microsecond of jitter."""
        return (
            START
            + step * rng.randint(-2, max_steps)
            + timedelta.resolution * pick([0, 0, 1, -1])
        )

    def random_value(common_values: list, rare_template: str) -> str | None:
        return (
            pick(common_values)
            if rng.random() < 0.7
            else rare_template.format(rng.randrange(40))
        )

    def random_vendor() -> tuple:
        account = random_value(ACCOUNTS, "77{}")
        email = random_value(EMAILS, "pay{}@far.example")
        return pick(NAMES), account, email, random_value(PHONES, "555-020-00{:02}")

    def random_fields() -> tuple:
        name, account, email, phone = random_vendor()
        return name, phone, email, account

    def random_lines() -> list[str]:
        name, account, email, phone = random_vendor()
        body_lines = [f"IBAN {account}", email, phone, *rng.sample(EXTRA_LINES, 5)]
        return [line or "" for line in [name, *rng.sample(body_lines, len(body_lines))]]

    def random_text() -> str:
        return "".join(
            line + pick(["\n", "\n", "\r\n", "\r", "\n\n"]) for line in random_lines()
        )

    def random_pages() -> list | None:
        ocr_lines = [
            (line, pick([0.99, 0.8, 0.79, None, float("nan")]))
            for line in random_lines()
        ]
        malformed_pages = [
            None,
            (None,),
            ([],),
            ([None, (None, 0.1), ("\nTwo\nlines", 0.5)],),
        ]
        return pick(
            [None, []]
            + [
                [(ocr_lines[:3],), pick(malformed_pages), (ocr_lines[3:],)],
                [pick(malformed_pages), (ocr_lines,)],
            ]
            * 4
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 3)
        return rng.sample(rows, len(rows))

    def dedupe_then_add_duplicates(rows: list[tuple]) -> list[tuple]:
        """Deduplicate on the first two columns, then add exact duplicates of some rows."""
        return add_duplicates(list({row[:2]: row for row in rows}.values()))

    minute = timedelta(minutes=1)
    day = timedelta(days=1)
    week = timedelta(weeks=1)
    texts = [random_text() for _ in range(90)] + [None, "", "\r", "two words"]
    texts += [
        pick(texts[:6]) + pick(["", "", "late", "sent\x1cagain\x85now"])
        for _ in range(24)
    ]
    texts += [f"Statement of charges\n \r{text}" for text in texts[:12]]
    line_items = "Acme\n2 x bolts 1.50 3.00\rnuts (9 at 200.00) $1,800.00\r\nTAX 10% 180.30\nTaxi 5.00"
    texts += [
        f"{line_items}\nTotal {total}"
        for total in ("1,983.30", "-1983.30", "1,983.31", "due")
    ]
    dates = [
        "On 05/06/2023",
        "On 05/31/2023",
        "On 2023.02.30",
        "13-01-2023",
        "01-13-2023",
    ]
    terms = ["NET 0", "due in 1000", "12345 days", "after day 7, or 9 days", "30 days"]
    texts += [f"Acme\r{date}\n{term}" for date, term in zip(dates, terms, strict=True)]
    contents = [text.replace("\n\n", "\f").encode() for text in texts[:30]]
    contents += [b"", b"\xff\xfe", b"\n\f", b"\xef\xbb\xbfAcme Tools"]
    path_templates = ["{}.png", "{} 100%+#,.JPeG", "{}.tiff", "{}.pdf"] * 2
    path_templates += [
        "old/{}.png",
        "_{}.png",
        ".{}.png",
        "{}.txt",
        "{}png",
        "{}.png.csv",
    ]
    locations = [
        None,
        "",
        "op1",
        *(f"https://ocr.example/jobs/op{n}" for n in range(25)),
    ]
    vendor_versions = [random_vendor() for _ in range(5)] + [
        ("Acme Tools", None, None, None)
    ]
    # One vendor switches to a new account, with a null, tied timestamps and one earlier use of it.
    account_change_rows = [
        (1000 + n, at(days=n // 2), "Moved Ltd", None, None, account)
        for n, account in enumerate(["41", "42", "41", " 42", None, "42", "42"])
    ]
    return {
        "invoice_files": [
            (pick(path_templates).format(n), at(days=n % 3), pick(contents))
            for n in range(90)
        ],
        "ocr_submissions": dedupe_then_add_duplicates(
            [
                (rng.randrange(50), random_timestamp(minute, 4), pick(locations))
                for _ in range(120)
            ]
        ),
        "ocr_polls": dedupe_then_add_duplicates(
            [
                (
                    f"op{rng.randrange(28)}",
                    random_timestamp(minute, 6),
                    pick(STATUSES),
                    random_pages(),
                )
                for _ in range(200)
            ]
        ),
        "invoice_texts": add_duplicates(
            [
                (n - 5, random_timestamp(week * 4, 5), text)
                for n, text in enumerate(texts)
            ]
        ),
        "invoice_fields": add_duplicates(
            [(n - 5, random_timestamp(week, 20), *random_fields()) for n in range(400)]
            + account_change_rows
        ),
        "invoice_reviews": [
            (n, pick([True, False, False, None])) for n in range(0, 450, 23)
        ],
        "vendor_master": [
            (n * 3 - 4, *random_vendor()) for n in rng.sample(range(30), 30)
        ]
        + [(1000, "Moved Ltd", "41", None, None)],
        "vendor_changes": add_duplicates(
            [
                (n, pick([-4, 0, rng.randrange(40)]), random_timestamp(week, 20))
                + (
                    pick(["update", "update", "insert", "delete", "DELETE"]),
                    *pick(vendor_versions),
                )
                for n in rng.sample(range(200), 200)
            ]
            + [(1000, 1000, at(weeks=30), "update", "Moved Ltd", "43", None, None)]
        ),
        "verdict_lines": dedupe_then_add_duplicates(
            [
                (rng.randrange(40), random_timestamp(day / 4, 30), line)
                for line in [f"{pick(NAMES)},{pick(CODES)}" for _ in range(300)]
                + [None, "", "-1"]
            ]
        ),
        "audit_log": add_duplicates(
            [
                (rng.randrange(50), pick(NAMES), pick(FLAGS), pick(REMARKS), time)
                for time in [random_timestamp(day / 4, 30) for _ in range(250)]
                + [at(days=9)] * 40
                + [None] * 9
            ]
        ),
        "validation_history": [
            (n, pick(NAMES), pick(FLAGS), pick(REMARKS), time, pick(COSTS))
            for n, time in enumerate(
                [random_timestamp(day, pick([40, 140])) for _ in range(700)]
                + [None] * 20
            )
        ],
        "company_rates": [("Never", 0.0), ("Always", 1.0), ("Often", 0.4)],
    }


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all tables to ``folder`` as Parquet. Tables without rows are written empty."""
    for name, ddl in schemas.TABLES.items():
        row_type = pa.struct(to_arrow_schema(StructType.fromDDL(ddl)))
        table = pa.Table.from_struct_array(
            pa.array(rows_by_table.get(name, []), row_type)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
