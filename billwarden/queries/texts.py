"""Queries that extract and analyze data from saved invoice texts."""

from pyspark.sql import DataFrame, SparkSession

from billwarden.operators import billing, near_duplicates
from billwarden.operators.due_dates import compute_due_dates
from billwarden.operators.extraction import compute_field_coverage
from billwarden.plans.payments import PaymentRun
from billwarden.plans.stages import save_fields
from billwarden.sources.storage import new_run_folder
from billwarden.sources.tables import TableReader


def extract_invoice_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each invoice's name, phone, email and bank account to CSV and read them back.

    One row per invoice. Each field is the first match of its pattern, exactly as printed, or null.
    See ``billwarden.functions.fields`` for the patterns.
    """
    return save_fields(
        TableReader(spark, data_dir).texts(), new_run_folder(spark, "fields")
    )


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute field extraction coverage per sender to identify layouts that the patterns miss.

    One row per ``name_key``; invoices without a name are grouped under the empty key.
    ``missed_accounts`` counts texts that mention an IBAN but have no extracted account.
    """
    return compute_field_coverage(TableReader(spark, data_dir).texts())


def extract_standard_ibans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract IBANs with a country code, verify their checksums and compare them to the vendor's.

    Validation extracts only all-digit accounts, so these invoices fail even when correct. One row
    per invoice with such an ``iban``; ``matches_vendor`` is null for an unknown sender.
    """
    tables = TableReader(spark, data_dir)
    return billing.validate_standard_ibans(tables.texts(), tables.vendors())


def extract_billing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each invoice's number and total.

    One row per invoice, so that a validation result can be tied to an amount. Uses the first
    ``Invoice no.`` or ``Invoice #`` line and the last ``Total`` line; either may be missing.
    """
    details = billing.billing_details(TableReader(spark, data_dir).texts())
    return details.select("invoice_id", "invoice_number", "total_cost")


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices resent under the same number and flag changes to the total or account.

    One row per duplicate, with the ``original_id`` of the sender's earliest invoice of that number.
    Duplicates risk double payment, and those with ``account_changed`` also risk payment diversion.
    """
    return billing.find_reused_invoice_numbers(TableReader(spark, data_dir).texts())


def unbalanced_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose total differs from the sum of their line items and tax.

    One row per unbalanced invoice, with the number of charge ``lines``, their sum as ``charged``,
    and the total's ``excess`` over that sum. Vendor checks cannot detect an altered total.
    ``cause`` distinguishes an ``unreadable_line`` from an invoice that is actually ``overcharged``
    or ``undercharged``.
    """
    return billing.find_unbalanced_totals(TableReader(spark, data_dir).texts())


def invoice_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice due dates so that validation failures can be prioritized by urgency.

    One row per invoice, with nulls where it has no valid date or no payment terms. Ambiguous
    day/month order is inferred from other dates with the same format.
    """
    return compute_due_dates(TableReader(spark, data_dir).texts())


def prepare_payment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release or hold each invoice, recording the reason, and prepare one transfer per vendor.

    One row per invoice. ``decision`` is the first match among ``rejected``, ``unknown_vendor``,
    ``failed_validation``, ``no_account``, ``duplicate``, ``no_total``, ``unbalanced`` and
    ``released``. Transfers use the account in the vendor master and are not executed.
    """
    tables = TableReader(spark, data_dir)
    run = PaymentRun(spark, new_run_folder(spark, "payments"))
    return run.prepare(tables.texts(), tables.vendors())


def near_duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all invoice pairs whose three-word shingles have a Jaccard similarity of at least 0.8.

    Detects rescans, reminders and copies with a changed account, regardless of invoice number or
    sender name. ``first_id`` is the lower ID, and ``similarity`` is exact.
    """
    return near_duplicates.find_near_duplicate_pairs(
        TableReader(spark, data_dir).texts()
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate invoices, returning one row per invoice regardless of group size.

    Groups are the connected components of the near-duplicate pairs, and ``group_id`` is the lowest
    invoice ID in the group. Prefer this to the pairwise query when a text may have many copies.
    """
    return near_duplicates.find_near_duplicate_groups(
        TableReader(spark, data_dir).texts()
    )
