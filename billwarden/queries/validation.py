"""Queries that validate invoices against the vendor master."""

from pyspark.sql import DataFrame, SparkSession

from billwarden.operators import sampling, validation
from billwarden.operators.extraction import extract_fields
from billwarden.plans.stages import save_verdicts
from billwarden.plans.validation import ValidationTables, run_text_validation
from billwarden.queries.settings import ADDRESSES, CHECKED_AT, SEED
from billwarden.sources.storage import new_run_folder
from billwarden.sources.tables import TableReader


def validate_invoice_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate invoice texts against the vendor master and report the reason for each failure.

    This is the main job. One row per invoice that has a name, with its ``result_code`` and the
    success flag and comment from its audit row. Also writes the audit rows and an alert for each
    failure. Rejects are stored separately.
    """
    tables = TableReader(spark, data_dir)
    output_dir = new_run_folder(spark, "text-validation")
    run = run_text_validation(
        tables.texts(), tables.vendors(), output_dir, ADDRESSES, CHECKED_AT
    )
    return validation.explain_verdicts(run.verdicts).select(
        "invoice_id", "name", "result_code", "validation_success", "comments"
    )


def flag_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate extracted fields against the vendor master, then write and read the verdict CSV.

    One row per invoice, with ``name`` as printed on it. Invoices without a name get code 0 and are
    also written to the rejects table.
    """
    tables = TableReader(spark, data_dir)
    output_dir = new_run_folder(spark, "flagging")
    fields = tables.fields()
    rejects_table = ValidationTables(spark, output_dir, "bigint").rejects
    return save_verdicts(
        fields, tables.vendors(), f"{output_dir}/verdicts", rejects_table
    )


def match_invoice_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each invoice to its vendor and flag every mismatched field.

    One row per invoice. A verdict reports only the first mismatch, but multiple mismatches suggest
    fraud rather than an OCR error. The three flags are null if no vendor matches.
    """
    tables = TableReader(spark, data_dir)
    return validation.flag_detail_mismatches(tables.fields(), tables.vendors())


def formatting_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag failures caused only by punctuation, whitespace or dropped leading zeros.

    One row per failed invoice. ``relaxed_code`` is the result code after stripping formatting from
    both the invoice and vendor values, and ``false_alarm`` is true if that code is a pass.
    """
    tables = TableReader(spark, data_dir)
    return validation.revalidate_ignoring_formatting(tables.fields(), tables.vendors())


def validate_against_past_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each invoice against its sender's previous invoice instead of the vendor master.

    One row per invoice. ``previous_id`` is the preceding invoice in order of receipt, and a
    sender's first invoice gets code -1. This also covers senders that were never enrolled.
    """
    return validation.validate_against_previous(TableReader(spark, data_dir).fields())


def preview_first_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview fields and verdicts for the three invoices with the lowest IDs before a full run.

    Only those three texts are parsed. ``position`` is 1-based, and an invoice without a name is
    included with code 0.
    """
    tables = TableReader(spark, data_dir)
    fields = extract_fields(sampling.take_first_invoices(tables.read("invoice_texts")))
    return validation.validate(fields, tables.vendors()).select(
        "invoice_id",
        "position",
        "name",
        "phone",
        "email",
        "bank_account",
        "result_code",
    )


def sample_invoices_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified random sample of 100 invoices per result code, with sampling weights.

    Rare codes get as much review as common ones. ``weight`` is the number of invoices with the same
    code that each sampled row represents. The sample depends only on the seed and the IDs.
    """
    tables = TableReader(spark, data_dir)
    verdicts = validation.validate(tables.fields(), tables.vendors())
    return sampling.sample_for_review(verdicts, seed=SEED)


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sender and bank account counts, per month and overall.

    One row per ``period``, which is a month of receipt or ``all``. ``invoices`` is exact, and the
    two estimates are typically within 1%.
    """
    return sampling.estimate_distinct_senders(TableReader(spark, data_dir).fields())
