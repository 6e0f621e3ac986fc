"""Post-validation jobs for audit rows, invoice statuses and alerts."""

from pyspark.sql import DataFrame, SparkSession

from billwarden.operators.audit import audit_defects, resolution_times
from billwarden.plans.alerting import Outbox, post_digests, send_alerts
from billwarden.plans.auditing import (
    archive_audit,
    quarantine_table,
    screen_lines,
    upsert_statuses,
)
from billwarden.queries.settings import ADDRESSES
from billwarden.services.mail import recording_transport
from billwarden.sources.storage import new_run_folder
from billwarden.sources.tables import TableReader


def parse_verdict_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``name,code`` lines into typed verdicts and quarantine the malformed ones.

    One row per invoice and check time. A row has either a ``name`` and a ``result_code``, or a
    ``problem``: ``no_comma``, ``no_name`` or ``bad_code``. Malformed lines never fail the job.
    """
    quarantine = quarantine_table(spark, new_run_folder(spark, "quarantine"))
    parsed = screen_lines(
        TableReader(spark, data_dir).read("verdict_lines"), quarantine
    )
    return parsed.select("invoice_id", "checked_at", "name", "result_code", "problem")


def send_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send one email per failed verdict and return the messages the transport recorded.

    One row per invoice and check time. Messages go through an outbox with deterministic ids, so a
    rerun sends only undelivered messages.
    """
    lines = TableReader(spark, data_dir).read("verdict_lines")
    output_path = new_run_folder(spark, "alerts")
    outbox = send_alerts(lines, output_path, ADDRESSES, recording_transport)
    delivered = outbox.courier.recorded().dropDuplicates(["message_id"])
    message_keys = outbox.messages.read().select(
        "message_id", "invoice_id", "checked_at"
    )
    return message_keys.join(delivered, "message_id").drop("message_id")


def daily_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue one digest per sender and day in an outbox, instead of many individual alerts.

    The three failure columns count verdicts, while ``invoices`` counts distinct invoices.
    """
    outbox = Outbox(spark, new_run_folder(spark, "digests"))
    return post_digests(
        TableReader(spark, data_dir).read("verdict_lines"), outbox, ADDRESSES
    )


def compact_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate audit rows repeated by reruns and archive them by month.

    One row per distinct audit row, with its number of ``copies`` and its ``check_month``, read
    back from the archive. The source audit table is not modified.
    """
    audit_log = TableReader(spark, data_dir).read("audit_log")
    return archive_audit(audit_log, new_run_folder(spark, "audit-archive"))


def audit_log_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually edited or corrupt audit rows, which are unreliable as evidence of a check.

    One row per distinct defective row. ``defect`` is the first match among
    ``contradicting_flag``, ``no_outcome``, ``no_date``, ``no_company`` and ``unknown_comment``.
    """
    return audit_defects(TableReader(spark, data_dir).read("audit_log"))


def upsert_invoice_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert verdicts into an invoice status table initialized from the audit log.

    One row per invoice, for use by payment runs. The latest check sets the status regardless of
    arrival order, and a failure takes precedence over a pass with the same timestamp.
    """
    tables = TableReader(spark, data_dir)
    output_path = new_run_folder(spark, "statuses")
    return upsert_statuses(
        tables.read("audit_log"), tables.read("verdict_lines"), output_path
    )


def failure_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each invoice's first failure to its next passing check.

    One row per invoice that ever failed, with the number of ``failed_checks`` before that pass.
    ``resolved_at`` is null for unresolved invoices.
    """
    return resolution_times(TableReader(spark, data_dir).read("audit_log"))
