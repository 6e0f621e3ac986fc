"""Readers for plain files from external tools, whose records are identified only by position.

A path may be a single file or a folder. Each file is read by one task, because quoted line breaks
and record numbers cannot be determined when starting from the middle of a file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    url_decode,
)

from billwarden.functions.text import null_if_empty, split_lines
from billwarden.scaling.joins import salted_lookup
from billwarden.sources.handoffs import CSV_DIALECT
from billwarden.sources.storage import escape_glob, materialize_with_stats

# Maps each internal column name to its header in the source CSV.
FIELD_HEADERS = {
    "name": "name",
    "phone": "phonenumber",
    "email": "email",
    "bank_account": "bankAccount",
}


def read_field_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``file_name``, 1-based ``record_number`` and four string fields.

    Empty values become null. All files must have the same header. Raises ``ValueError`` listing any
    missing columns.
    """
    reader = spark.read.options(**CSV_DIALECT, multiLine=True, enforceSchema=False)
    if not spark.read.text(escape_glob(path)).inputFiles():
        reader = reader.schema(
            ", ".join(f"{name} string" for name in FIELD_HEADERS.values())
        )
    raw_df = reader.csv(escape_glob(path))
    actual_columns = {column.lower() for column in raw_df.columns}
    if missing := [
        name for name in FIELD_HEADERS.values() if name.lower() not in actual_columns
    ]:
        raise ValueError(f"the fields in {path} lack {', '.join(missing)}")
    fields = [
        null_if_empty(header).alias(column) for column, header in FIELD_HEADERS.items()
    ]
    row_id = monotonically_increasing_id().alias("place")
    records_df = materialize_with_stats(raw_df.select(row_id, _file_name(), *fields))
    offsets_df = materialize_with_stats(
        records_df.groupBy("file_name").agg(F.min("place").alias("first"))
    )
    record_number = (col("place") - col("first") + 1).alias("record_number")
    return salted_lookup(records_df, offsets_df, ["file_name"]).select(
        "file_name", record_number, *FIELD_HEADERS
    )


def read_verdict_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty ``verdict_line`` with its ``file_name`` and 1-based ``line_number``."""
    files_df = spark.read.text(escape_glob(path), wholetext=True).select(
        _file_name(), "value"
    )
    lines_df = files_df.select("file_name", posexplode(split_lines("value")))
    line_number = (col("pos") + 1).cast("bigint").alias("line_number")
    return lines_df.select("file_name", line_number, col("col").alias("verdict_line"))


def _file_name() -> Column:
    encoded = replace("_metadata.file_name", lit("+"), lit("%2B"))
    return url_decode(encoded).alias("file_name")
