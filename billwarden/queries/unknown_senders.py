"""Queries for invoices that skip validation because the sender name matches no vendor."""

from pyspark.sql import DataFrame, SparkSession

from billwarden.operators import unknown_senders
from billwarden.operators.extraction import once_per_invoice
from billwarden.operators.validation import filter_unknown_vendor_invoices
from billwarden.sources.tables import TableReader


def unknown_vendor_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices that skip all checks because their name matches no vendor.

    One row per invoice with code -1. ``name_key`` is the normalized name used as the join key.
    """
    tables = TableReader(spark, data_dir)
    unmatched = filter_unknown_vendor_invoices(tables.fields(), tables.vendors())
    columns = ("invoice_id", "name", "name_key", "bank_account", "received_at")
    return once_per_invoice(unmatched.select(*columns))


def frequent_unknown_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names on at least 0.5% of unmatched invoices, to prioritize enrollment or correction.

    One row per ``name_key``, so names that differ only in case or surrounding whitespace are
    counted together. The counts are exact.
    """
    tables = TableReader(spark, data_dir)
    names = unknown_senders.find_frequent_unknown_names(
        tables.fields(), tables.vendors()
    )
    return names.withColumnRenamed("invoices", "estimated_invoices")


def near_miss_vendor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match unknown names to vendors within edit distance 2 to find OCR errors or spoofing.

    One row per matched ``name_key`` of six or more characters, with the nearest vendor, the edit
    ``distance`` and the number of ``invoices`` that skipped validation under that name.
    """
    tables = TableReader(spark, data_dir)
    return unknown_senders.fuzzy_match_unknown_names(tables.fields(), tables.vendors())


def match_unknown_by_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match invoices from unknown senders to vendors by bank account, email and phone.

    One row per invoice that matches a vendor on at least two fields; placeholders like ``n/a`` are
    ignored. The match is ambiguous if ``candidates`` is greater than 1.
    """
    tables = TableReader(spark, data_dir)
    return unknown_senders.match_by_details(tables.fields(), tables.vendors())


def recover_vendor_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate unmatched invoices whose vendor name appears below a heading.

    One row per unmatched invoice with a later line that matches a vendor name, with that
    ``line_number`` and the result code from validating against that vendor.
    """
    tables = TableReader(spark, data_dir)
    return unknown_senders.recover_vendors_from_text(
        tables.read("invoice_texts"), tables.vendors()
    )
