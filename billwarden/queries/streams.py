"""Queries that replay stored tables through the streaming jobs, restarting between runs."""

from pyspark.sql import DataFrame, SparkSession

from billwarden.operators.audit import with_alert_counts
from billwarden.queries.settings import ADDRESSES
from billwarden.services.ocr import PLAIN_TEXT_OCR
from billwarden.sources.storage import new_run_folder
from billwarden.sources.tables import TableReader
from billwarden.sources.vendor_columns import VENDOR_VALUE_COLUMNS
from billwarden.streaming.invoices import BankAccountRegistry, HourlyVerdictCounts
from billwarden.streaming.ocr_logs import OcrCompletionJob
from billwarden.streaming.replay import replay
from billwarden.streaming.scans import FolderValidation
from billwarden.streaming.vendors import VendorUpsertJob
from billwarden.streaming.verdicts import AuditAndAlerts, FailureIncidents


def stream_folder_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate files as they arrive, running OCR only once per file.

    One row per ``path``, with the file's modification time as ``checked_at``. Audit rows, alerts
    and rejects are written in every micro-batch.
    """
    tables = TableReader(spark, data_dir)
    output_dir = new_run_folder(spark, "folder-stream")
    job = FolderValidation(
        spark, output_dir, tables.vendors(), PLAIN_TEXT_OCR, ADDRESSES
    )
    return replay(job, tables.read("invoice_files")).withColumnRenamed(
        "invoice_id", "path"
    )


def stream_ocr_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the OCR submission and poll log streams to get the texts delivered before the timeout.

    One row per successful submission. A poll may arrive before its submission, and either may be
    weeks late.
    """
    job = OcrCompletionJob(spark, new_run_folder(spark, "ocr-stream"))
    return replay(job, *TableReader(spark, data_dir).ocr_logs())


def stream_audit_and_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream verdicts into the audit table and return each row with its outbox alert count.

    One row per invoice and check time; redelivered lines are deduplicated. Malformed lines are
    quarantined, and an interruption between writes causes no data loss or duplicates.
    """
    job = AuditAndAlerts(spark, new_run_folder(spark, "audit-stream"), ADDRESSES)
    audit = replay(job, TableReader(spark, data_dir).read("verdict_lines"))
    return with_alert_counts(audit, job.outbox.read()).select(
        "invoice_id",
        "date_of_check",
        "company",
        "validation_success",
        "comments",
        "alerts",
    )


def stream_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's failures into incidents, with a maximum gap of six hours.

    One row per ``name_key`` and ``started_at``, so a single attack is reported as one incident. A
    late-arriving failure that falls between two incidents can merge them.
    """
    job = FailureIncidents(spark, new_run_folder(spark, "incident-stream"))
    return replay(job, TableReader(spark, data_dir).read("verdict_lines"))


def stream_vendor_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the vendor table, flagging deleted vendors.

    One row per vendor ever seen, with the ``last_change_id`` applied. Deleted vendors are kept as
    tombstones with null values so that a late-arriving older update cannot restore them.
    """
    tables = TableReader(spark, data_dir)
    job = VendorUpsertJob(
        spark, new_run_folder(spark, "vendor-stream"), tables.vendors()
    )
    states = replay(job, tables.read("vendor_changes"))
    return states.select(
        "vendor_id", *VENDOR_VALUE_COLUMNS, "deleted", "last_change_id"
    )


def stream_hourly_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly verdict counts, updating them when late invoices arrive.

    One row per hour of receipt, with a count for each of the six result codes. Invoices are
    deduplicated across micro-batches.
    """
    tables = TableReader(spark, data_dir)
    job = HourlyVerdictCounts(
        spark, new_run_folder(spark, "hourly-stream"), tables.vendors()
    )
    return replay(job, tables.read("invoice_fields"))


def stream_new_bank_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a registry of each sender's bank accounts, flagging all but the first as changes.

    One row per ``name_key`` and account, with the first invoice that used it. An account change is
    the most common sign of payment diversion.
    """
    job = BankAccountRegistry(spark, new_run_folder(spark, "account-stream"))
    return replay(job, TableReader(spark, data_dir).read("invoice_fields"))
