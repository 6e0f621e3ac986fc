"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "doc key bits seed count place position word ids blob spans grade block epoch term vector rank "
    "payload content record_id n_tokens evidence fingerprint tokenizer cuts draw"
).split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def make_edge_case_texts(first_id: int) -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, very long and non-Latin text, and duplicate rows and ids."""
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "Two\x0bWORDS",
        "ÄÖ İ 漢字 😀 \x00 end",
        generate_text(-1, 60_000),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 20, generate_text(-2, 70))
    reused_id = first_id + 21
    invalid_id_rows = [
        (reused_id, generate_text(-3, 70)),
        (reused_id, generate_text(-4, 70)),
        (None, generate_text(-5, 70)),
        (None, None),
    ]
    return [*rows, duplicate_row, duplicate_row, *invalid_id_rows]


def _make_word(number: int) -> str:
    return "".join(
        "bdfgklmnrs"[int(digit)] + "aeiou"[i % 5] for i, digit in enumerate(str(number))
    )
