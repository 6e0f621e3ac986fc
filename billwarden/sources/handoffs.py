"""Readers and writers for the intermediate datasets passed between pipeline stages.

A writer's ``mode`` is either ``"error"``, which fails if the path exists, or ``"overwrite"``, which
publishes a new version of the dataset. Downstream stages read the previous version until the new
one is committed. The readers also accept unversioned files or folders written by external tools.
"""

import uuid
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from billwarden import schemas
from billwarden.sources.folders import read_text_folder
from billwarden.sources.storage import escape_glob, exists
from billwarden.sources.vendor_columns import conform_vendors
from billwarden.sources.versions import list_all_versions, get_current_version, publish

SaveMode = Literal["error", "overwrite"]

# RFC 4180 quoting without trimming, so commas, quotes, backslashes and whitespace are preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
_CSV_ROWS_PER_FILE = 1_000_000


def write_texts(texts_df: DataFrame, path: str, mode: SaveMode = "error") -> None:
    """Write one row per invoice as Parquet, preserving document boundaries."""
    _save(texts_df, path, "parquet", mode)


def read_texts(
    spark: SparkSession, path: str, format: str = "parquet", id_type: str = "string"
) -> DataFrame:
    """Read the output of ``write_texts`` or, with ``format="text"``, a folder of text files."""
    if format == "text":
        return read_text_folder(spark, path)
    schema = schemas.with_invoice_id(schemas.TEXT, id_type)
    return spark.read.load(_resolve_committed_path(spark, path), format, schema)


def write_fields(fields_df: DataFrame, path: str, mode: SaveMode = "overwrite") -> None:
    """Write the four extracted fields as CSV with a header."""
    _write_csv(
        fields_df.select("invoice_id", "name", "phone", "email", "bank_account"),
        path,
        mode,
    )


def read_fields(spark: SparkSession, path: str, id_type: str = "string") -> DataFrame:
    """Read the fields CSV. All four fields are strings, so account numbers keep leading zeros."""
    return _read_csv(spark, path, schemas.with_invoice_id(schemas.FIELDS, id_type))


def write_verdicts(
    verdicts_df: DataFrame, path: str, mode: SaveMode = "overwrite"
) -> None:
    """Write each invoice's name and result code as CSV with a header."""
    _write_csv(verdicts_df.select("invoice_id", "name", "result_code"), path, mode)


def read_verdicts(spark: SparkSession, path: str, id_type: str = "string") -> DataFrame:
    """Read the verdict CSV."""
    return _read_csv(spark, path, schemas.with_invoice_id(schemas.VERDICT, id_type))


def write_vendor_snapshot(
    vendors_df: DataFrame, path: str, mode: SaveMode = "error"
) -> None:
    """Write a vendor snapshot as Parquet, leaving the values unchanged."""
    _save(conform_vendors(vendors_df), path, "parquet", mode)


def read_vendor_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a vendor snapshot and conform it to the vendor schema.

    Stored columns are validated first, since an explicit read schema would null-fill missing ones.
    """
    return conform_vendors(spark.read.parquet(_resolve_committed_path(spark, path)))


def _write_csv(rows: DataFrame, path: str, mode: SaveMode) -> None:
    _save(rows, path, "csv", mode, maxRecordsPerFile=_CSV_ROWS_PER_FILE, **CSV_DIALECT)


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    # Use a nullValue that matches no data, so missing values are null and a quoted "" stays empty.
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.csv(_resolve_committed_path(spark, path), schema, enforceSchema=False)


def _save(
    rows: DataFrame, path: str, format: str, mode: SaveMode, **options: object
) -> None:
    if mode != "overwrite" and exists(rows.sparkSession, path):
        raise FileExistsError(
            f"{path} already exists, and replacing it was not asked for"
        )
    publish(rows.sparkSession, path, rows.write.format(format).options(**options).save)


def _resolve_committed_path(spark: SparkSession, path: str) -> str:
    """Return the glob-escaped path of the current version, or of ``path`` itself if unversioned."""
    resolved_path = (
        get_current_version(spark, path) if list_all_versions(spark, path) else path
    )
    if not (resolved_path and exists(spark, resolved_path)):
        raise FileNotFoundError(f"{path} holds no finished hand-off")
    return escape_glob(resolved_path)
