"""Invoice validation against the vendor master.

An invoice matches the vendor whose lower-cased name equals the invoice's stripped, lower-cased
name. If several vendors match, the lowest id is used. Bank account, email and phone are then
compared in that order, and the first mismatch determines the result code.

``match_vendors``, ``validate`` and ``filter_unknown_vendor_invoices`` work row by row and keep
duplicates. The other checks deduplicate invoices that were delivered more than once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from billwarden.functions.text import (
    DETAIL_FIELDS,
    compared,
    name_key,
    normalize_detail_loosely,
    vendor_key,
)
from billwarden.functions.verdicts import (
    PASSED,
    REJECTED,
    UNKNOWN_VENDOR,
    code_to_comment,
    is_failure,
    is_success,
    first_mismatch_code,
)
from billwarden.operators.extraction import once_per_invoice
from billwarden.scaling.joins import salted_lookup
from billwarden.scaling.windows import OrderedGroups, previous
from billwarden.sources.storage import materialize_with_stats
from billwarden.sources.vendor_columns import VENDOR_VALUE_COLUMNS, conform_vendors


def deduplicate_vendors_by_name(vendors: DataFrame) -> DataFrame:
    """Keep the row with the lowest id for each ``vendor_key``, which is the one validation uses.

    ``entries`` counts the rows with that key. ``conflicting`` flags whether their details differ.
    """
    details = struct(*map(compared, DETAIL_FIELDS))
    return (
        conform_vendors(vendors)
        .where(isnotnull("name"))
        .groupBy(vendor_key("name").alias("vendor_key"))
        .agg(
            F.min(struct("vendor_id", *VENDOR_VALUE_COLUMNS)).alias("first"),
            count("*").alias("entries"),
            (F.min(details) != F.max(details)).alias("conflicting"),
        )
        .select("vendor_key", "first.*", "entries", "conflicting")
    )


def build_vendor_lookup(vendors: DataFrame) -> DataFrame:
    """Build the ``(name_key, vendor_id, vendor)`` lookup table that invoices are joined to."""
    return deduplicate_vendors_by_name(vendors).select(
        col("vendor_key").alias("name_key"),
        "vendor_id",
        struct(*DETAIL_FIELDS).alias("vendor"),
    )


def match_vendors(
    fields: DataFrame, vendors: DataFrame, how: str = "left"
) -> DataFrame:
    """Join invoices to vendors, adding ``name_key``, ``vendor_id`` and the ``vendor`` struct."""
    keyed = fields.withColumn("name_key", name_key("name"))
    return salted_lookup(keyed, build_vendor_lookup(vendors), ["name_key"], how)


def differs(detail: str, other: str = "vendor") -> Column:
    """Return whether the invoice's detail differs from the one in the struct column ``other``."""
    actual = col(detail)
    expected = col(other)[detail]
    # Most raw values are already equal, so compare them first to skip the expensive stripping.
    return ~actual.eqNullSafe(expected) & (
        compared(detail, actual) != compared(detail, expected)
    )


def result_code_against(other: str) -> Column:
    """Compute an invoice's result code against the struct ``other``. Requires ``name_key``."""
    return (
        when(isnull("name_key"), REJECTED)
        .when(isnull(other), UNKNOWN_VENDOR)
        .otherwise(first_mismatch_code(lambda detail: differs(detail, other)))
    )


def validate(fields: DataFrame, vendors: DataFrame) -> DataFrame:
    """Apply ``match_vendors`` and add each invoice's ``result_code``."""
    return match_vendors(fields, vendors).withColumn(
        "result_code", result_code_against("vendor")
    )


def filter_unknown_vendor_invoices(fields: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return invoices that pass unchecked because their name matches no vendor.

    The result includes ``name_key``.
    """
    return match_vendors(fields.where(isnotnull("name")), vendors, "left_anti")


def flag_detail_mismatches(fields: DataFrame, vendors: DataFrame) -> DataFrame:
    """Flag every mismatched detail, not just the first. Flags are null if no vendor matches."""
    flags = {
        "bank_differs": "bank_account",
        "email_differs": "email",
        "phone_differs": "phone",
    }
    has_vendor = isnotnull("vendor_id")
    flagged = match_vendors(fields, vendors).select(
        "invoice_id",
        "vendor_id",
        *(
            when(has_vendor, differs(detail)).alias(flag)
            for flag, detail in flags.items()
        ),
    )
    return once_per_invoice(flagged)


def failures(verdicts: DataFrame) -> DataFrame:
    """Return the failed verdicts, which require an alert."""
    return verdicts.where(is_failure("result_code"))


def rejects(verdicts: DataFrame) -> DataFrame:
    """Return invoices that could not be validated, with their ``cause`` and any OCR ``error``."""
    error = col("error") if "error" in verdicts.columns else lit(None).cast("string")
    cause = when(error.isNull(), "no_name").otherwise("ocr_failed")
    return verdicts.where(col("result_code") == REJECTED).select(
        "invoice_id", cause.alias("cause"), error.alias("error")
    )


def explain_verdicts(verdicts: DataFrame) -> DataFrame:
    """Leave out the rejects and add ``validation_success`` and ``comments``.

    A code that has no sentence stops the job, since nothing true could be recorded for it.
    """
    code = col("result_code")
    unknown_code_error = raise_error(format_string("unknown result code %s", code))
    return verdicts.where(~code.eqNullSafe(REJECTED)).withColumns(
        {
            "validation_success": is_success(code),
            "comments": coalesce(code_to_comment(code), unknown_code_error),
        }
    )


def revalidate_ignoring_formatting(fields: DataFrame, vendors: DataFrame) -> DataFrame:
    """Revalidate failed invoices, ignoring formatting, to identify false positives."""

    def differs_ignoring_formatting(detail: str) -> Column:
        actual = col(detail)
        expected = col("vendor")[detail]
        return ~actual.eqNullSafe(expected) & (
            normalize_detail_loosely(detail, actual)
            != normalize_detail_loosely(detail, expected)
        )

    revalidated = failures(validate(fields, vendors)).select(
        "invoice_id",
        "result_code",
        first_mismatch_code(differs_ignoring_formatting).alias("relaxed_code"),
    )
    return once_per_invoice(revalidated).withColumn(
        "false_alarm", col("relaxed_code") == PASSED
    )


def validate_against_previous(fields: DataFrame) -> DataFrame:
    """Validate each invoice against the same sender's previous one, without a vendor master."""
    keyed = fields.select(
        "invoice_id", "received_at", name_key("name").alias("name_key"), *DETAIL_FIELDS
    )
    previous_id = col("previous.invoice_id")
    # Duplicates sort consecutively, so dropping rows that repeat the previous id deduplicates them.
    return (
        OrderedGroups.of(keyed, ["name_key"], ["received_at", "invoice_id"])
        .scan(previous=previous("invoice_id", *DETAIL_FIELDS))
        .rows()
        .where(~previous_id.eqNullSafe(col("invoice_id")))
        .select(
            "invoice_id",
            when(isnotnull("name_key"), previous_id).alias("previous_id"),
            result_code_against("previous").alias("result_code"),
        )
    )


def find_changed_verdicts(
    fields: DataFrame, old_vendors: DataFrame, new_vendors: DataFrame
) -> DataFrame:
    """Return invoices whose result code differs between two snapshots of the vendor master.

    The snapshots are diffed first, so only invoices whose lookup entry changed are revalidated.
    """
    old_lookup = build_vendor_lookup(old_vendors).select(
        "name_key", col("vendor").alias("old")
    )
    new_lookup = build_vendor_lookup(new_vendors).select(
        "name_key", col("vendor").alias("new")
    )
    changed_vendors = old_lookup.join(new_lookup, "name_key", "full").where(
        ~col("old").eqNullSafe(col("new"))
    )
    keyed = fields.withColumn("name_key", name_key("name"))
    codes = salted_lookup(
        keyed, materialize_with_stats(changed_vendors), ["name_key"], "inner"
    ).select(
        "invoice_id",
        result_code_against("old").alias("old_code"),
        result_code_against("new").alias("new_code"),
    )
    failed_before = is_failure("old_code")
    fails_now = is_failure("new_code")
    effect = (
        when(failed_before & ~fails_now, "cleared")
        .when(fails_now & ~failed_before, "newly_failed")
        .otherwise("reclassified")
    )
    changed_verdicts = codes.where(col("old_code") != col("new_code"))
    return once_per_invoice(changed_verdicts).withColumn("effect", effect)
