"""Combine all checks to decide which invoices to pay and how much to transfer to each vendor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from billwarden.functions.fields import total_cost
from billwarden.functions.text import strip
from billwarden.functions.verdicts import REJECTED, UNKNOWN_VENDOR, is_failure
from billwarden.operators.billing import (
    find_reused_invoice_numbers,
    find_unbalanced_totals,
)
from billwarden.operators.extraction import extract_fields, once_per_invoice
from billwarden.operators.validation import validate

RELEASED = "released"


def decide_payments(texts: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return each invoice's ``vendor_id``, ``total_cost``, registered ``account`` and ``decision``.

    The decision is the first applicable hold reason, or ``released`` if there is none.
    """
    result_code = col("result_code")
    hold_reason = (
        when(result_code == REJECTED, "rejected")
        .when(result_code == UNKNOWN_VENDOR, "unknown_vendor")
        .when(is_failure(result_code), "failed_validation")
        .when(isnull("bank_account"), "no_account")
        .alias("fault")
    )
    verdicts = validate(
        extract_fields(texts.withColumn("total_cost", total_cost("text"))), vendors
    )
    vendor_account = strip("vendor.bank_account").alias("account")
    invoices = verdicts.select(
        "invoice_id", "vendor_id", "total_cost", vendor_account, hold_reason
    )
    decision = coalesce(
        "fault",
        when(isnotnull("original_id"), "duplicate")
        .when(isnull("total_cost"), "no_total")
        .when(isnotnull("excess"), "unbalanced")
        .otherwise(RELEASED),
    )
    return (
        once_per_invoice(invoices.repartition("invoice_id"))
        .join(
            find_reused_invoice_numbers(texts).select("invoice_id", "original_id"),
            "invoice_id",
            "left",
        )
        .join(
            find_unbalanced_totals(texts).select("invoice_id", "excess"),
            "invoice_id",
            "left",
        )
        .select(
            "invoice_id",
            "vendor_id",
            decision.alias("decision"),
            "total_cost",
            "account",
        )
    )


def build_vendor_transfers(decisions: DataFrame) -> DataFrame:
    """Build one transfer per vendor whose released total, net of credit notes, is positive."""
    return (
        decisions.where(col("decision") == RELEASED)
        .groupBy("vendor_id", col("account").alias("transfer_account"))
        .agg(F.sum("total_cost").alias("transfer_amount"))
        .where("transfer_amount > 0")
    )
