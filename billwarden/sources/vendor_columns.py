"""Conform a vendor table from any source to the canonical schema used by the jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import DoubleType, FloatType

# Maps each canonical vendor column to its name in the SQL database.
SQL_COLUMN_NAMES = {
    "vendor_id": "VendorId",
    "name": "Name",
    "bank_account": "BankAccount",
    "email": "Email",
    "phone": "PhoneNumber",
}
VENDOR_VALUE_COLUMNS = ("name", "bank_account", "email", "phone")


def conform_vendors(vendors: DataFrame) -> DataFrame:
    """Select ``vendor_id`` and the four value columns (as strings) by their canonical or SQL names.

    Fails fast if a value column is missing or floating point. If the table has no id column, a row
    hash is used as the id so that tie-breaking between rows with the same name stays deterministic.
    """
    fields_by_name = {field.name.lower(): field for field in vendors.schema}
    source_fields = {
        name: fields_by_name.get(name) or fields_by_name.get(sql_name.lower())
        for name, sql_name in SQL_COLUMN_NAMES.items()
    }
    if missing := [
        f"{name} ({SQL_COLUMN_NAMES[name]})"
        for name in VENDOR_VALUE_COLUMNS
        if not source_fields[name]
    ]:
        raise ValueError(f"the vendor table lacks these columns: {', '.join(missing)}")
    for name in VENDOR_VALUE_COLUMNS:
        if isinstance(source_fields[name].dataType, FloatType | DoubleType):
            raise ValueError(
                f"vendor column {name} is floating point, which loses digits"
            )

    value_columns = [
        col(source_fields[name].name).cast("string").alias(name)
        for name in VENDOR_VALUE_COLUMNS
    ]
    vendor_id = (
        col(source_fields["vendor_id"].name)
        if source_fields["vendor_id"]
        else xxhash64(*value_columns)
    )
    return vendors.select(vendor_id.cast("bigint").alias("vendor_id"), *value_columns)
