"""Billing checks beyond the four validated fields: invoice numbers, totals and standard IBANs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    isnotnull,
    lit,
    replace,
    size,
    struct,
    when,
    zeroifnull,
)

from billwarden.functions.fields import (
    TAX_LABELS,
    bank_account,
    charges,
    has_unparsed_amount,
    is_iban_checksum_valid,
    invoice_number,
    extract_standard_iban,
    total_cost,
    vendor_name,
)
from billwarden.functions.text import name_key, strip
from billwarden.operators.extraction import once_per_invoice, build_pattern_columns
from billwarden.operators.validation import match_vendors
from billwarden.scaling.joins import salted_lookup
from billwarden.sources.storage import materialize, materialize_with_stats


def billing_details(
    texts: DataFrame, extra_patterns: Mapping[str, str] | None = None
) -> DataFrame:
    """Extract each invoice's ``invoice_number`` and ``total_cost``, plus a column per extra pattern."""
    columns = {
        "invoice_number": invoice_number("text"),
        "total_cost": total_cost("text"),
        **build_pattern_columns(extra_patterns or {}),
    }
    return once_per_invoice(texts.withColumns(columns).drop("text"))


def find_reused_invoice_numbers(texts: DataFrame) -> DataFrame:
    """Return the invoices that reuse the number of an earlier invoice from the same sender."""
    key_columns = ["name_key", "invoice_number"]
    extracted = texts.select(
        "invoice_id",
        "received_at",
        name_key(vendor_name("text")).alias("name_key"),
        invoice_number("text").alias("invoice_number"),
        total_cost("text").alias("total_cost"),
        bank_account("text").alias("bank_account"),
    )
    has_key = (col("name_key") != "") & isnotnull("invoice_number")
    invoices = materialize(once_per_invoice(extracted)).where(has_key)
    earliest = F.min(struct("received_at", "invoice_id", "total_cost", "bank_account"))
    originals = (
        invoices.groupBy(*key_columns)
        .agg(earliest.alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    original = col("original")
    return (
        salted_lookup(invoices, materialize_with_stats(originals), key_columns, "inner")
        .where(col("invoice_id") != original["invoice_id"])
        .select(
            "invoice_id",
            original["invoice_id"].alias("original_id"),
            "invoice_number",
            (col("total_cost") == original["total_cost"]).alias("same_total"),
            (~col("bank_account").eqNullSafe(original["bank_account"])).alias(
                "account_changed"
            ),
        )
    )


def find_unbalanced_totals(
    texts: DataFrame, tax_labels: Sequence[str] = TAX_LABELS
) -> DataFrame:
    """Return the invoices whose total is not the sum of line items and tax, with the ``excess``.

    The ``cause`` is ``unreadable_line`` if a line with an amount could not be parsed, in which case
    the original document may be correct. Otherwise it is ``overcharged`` or ``undercharged``. Signs
    are ignored because a credit note negates only its total. Invoices with no total or no charges
    cannot be checked and are excluded.
    """
    money_type = "decimal(22,2)"
    charges_sum = aggregate(
        "charges", lit(0).cast(money_type), lambda acc, x: (acc + x).cast(money_type)
    )
    cause = (
        when((col("lines") == 0) | (zeroifnull("excess") == 0), None)
        .when(has_unparsed_amount("text", tax_labels), "unreadable_line")
        .when(col("excess") > 0, "overcharged")
        .otherwise("undercharged")
    )
    totals = (
        texts.select("invoice_id", "text", total_cost("text").alias("total_cost"))
        .withColumn("charges", charges("text", tax_labels))
        .withColumns({"lines": size("charges"), "charged": charges_sum})
        .withColumn("excess", (F.abs("total_cost") - F.abs("charged")).cast(money_type))
        .withColumn("cause", cause)
    )
    # Materialize before filtering, or predicate pushdown would evaluate the regexes again.
    return once_per_invoice(
        materialize(totals.drop("text", "charges")).dropna(subset="cause")
    )


def validate_standard_ibans(texts: DataFrame, vendors: DataFrame) -> DataFrame:
    """Validate the checksum of each IBAN with a country code and compare it to the vendor's account."""
    accounts = texts.select(
        "invoice_id",
        vendor_name("text").alias("name"),
        extract_standard_iban("text").alias("iban"),
    )
    matched = match_vendors(accounts.where(isnotnull("iban")), vendors)
    vendor_account = replace(strip("vendor.bank_account"), lit(" "))
    validated = matched.select(
        "invoice_id",
        "iban",
        is_iban_checksum_valid("iban").alias("checksum_ok"),
        "vendor_id",
        when(isnotnull("vendor_id"), col("iban").eqNullSafe(vendor_account)).alias(
            "matches_vendor"
        ),
    )
    return once_per_invoice(validated)
