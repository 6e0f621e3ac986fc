"""Extract structured fields from invoice text."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, isnull, lit

from billwarden.functions.fields import FIELD_PATTERNS, extract_first_match
from billwarden.functions.text import DETAIL_FIELDS, name_key


def build_pattern_columns(patterns: Mapping[str, str]) -> dict[str, Column]:
    """Build a column per named Java regex: group 1 of its first match in ``text``, or null."""
    return {
        field: extract_first_match("text", pattern)
        for field, pattern in patterns.items()
    }


def extract_fields(
    texts: DataFrame, patterns: Mapping[str, str] = FIELD_PATTERNS
) -> DataFrame:
    """Replace ``text`` with one column per pattern, row by row and without a shuffle."""
    return texts.withColumns(build_pattern_columns(patterns)).drop("text")


def once_per_invoice(rows: DataFrame) -> DataFrame:
    """Drop the exact duplicate rows caused by redelivered invoices.

    Operators deduplicate as late as possible, once the data has been projected or filtered.
    """
    return rows.distinct()


def compute_field_coverage(texts: DataFrame) -> DataFrame:
    """Count, per sender, the invoices with each detail and those that mention an unextracted IBAN."""
    fields = extract_fields(
        texts.withColumn("mentions_iban", col("text").rlike("(?i)iban"))
    )
    field_flags = fields.select(
        "invoice_id",
        coalesce(name_key("name"), lit("")).alias("name_key"),
        *(isnotnull(detail).alias(detail) for detail in DETAIL_FIELDS),
        (isnull("bank_account") & col("mentions_iban")).alias("missed_account"),
    )
    has_phone = col("phone")
    has_email = col("email")
    has_account = col("bank_account")
    by_sender = once_per_invoice(field_flags).groupBy("name_key")
    return by_sender.agg(
        count("*").alias("invoices"),
        count_if(has_phone).alias("with_phone"),
        count_if(has_email).alias("with_email"),
        count_if(has_account).alias("with_account"),
        count_if(has_phone & has_email & has_account).alias("complete"),
        count_if("missed_account").alias("missed_accounts"),
    )
