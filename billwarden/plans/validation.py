"""End-to-end validation of invoice texts or scans, producing audit rows, alerts and rejects."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from billwarden import schemas
from billwarden.functions.times import resolve_run_timestamp
from billwarden.operators.alerts import compose_alerts
from billwarden.operators.audit import AUDIT_KEY, audit_records
from billwarden.operators.extraction import extract_fields, once_per_invoice
from billwarden.operators.files import IMAGE_ENDINGS, scan_invoice_files
from billwarden.operators.ocr_logs import get_latest_ocr_results
from billwarden.operators.recognition import recognize_texts
from billwarden.operators.validation import rejects, validate
from billwarden.plans.alerting import Outbox
from billwarden.services.mail import Addresses, Transport
from billwarden.services.ocr import OcrService
from billwarden.sources.sql_tables import SqlTable, read_vendors
from billwarden.sources.storage import materialize, require_output_outside_input
from billwarden.sources.stores import AppendTable, ParquetTable, VersionedTable


@dataclass(frozen=True)
class Validation:
    """Run outputs: an audit row or a reject for each verdict, plus an alert for each failure."""

    verdicts: DataFrame
    audit: DataFrame
    alerts: DataFrame
    rejects: DataFrame


class ValidationTables:
    """Validation output tables under ``folder``. Pass ``audit_table`` to use an external one."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        id_type: str,
        audit_table: AppendTable | None = None,
    ) -> None:
        def build_table(name: str, schema: str) -> ParquetTable:
            return ParquetTable(
                spark, f"{folder}/{name}", schemas.with_invoice_id(schema, id_type)
            )

        self.audit = audit_table or build_table("audit", schemas.AUDIT)
        self.rejects = build_table("rejects", schemas.REJECT)
        self.outbox = Outbox(
            spark, folder, schemas.with_invoice_id(schemas.ALERT, id_type)
        )

    def add(self, validation: Validation) -> None:
        """Append a run's outputs. Idempotent for the same ``checked_at``."""
        self.audit.append_missing(validation.audit, AUDIT_KEY)
        self.outbox.post(validation.alerts)
        self.rejects.append_missing(validation.rejects, ["invoice_id"])


def validate_texts(
    texts: DataFrame,
    vendors: DataFrame,
    addresses: Addresses,
    checked_at: datetime | None = None,
) -> Validation:
    """Validate ``(invoice_id, text)`` rows. Verdicts are materialized once for all outputs."""
    return _build_validation(extract_fields(texts), vendors, addresses, checked_at)


def run_text_validation(
    texts: DataFrame,
    vendors: SqlTable | DataFrame,
    output_path: str,
    addresses: Addresses,
    checked_at: datetime | None = None,
    audit_table: AppendTable | None = None,
    transport: Transport | None = None,
) -> Validation:
    """Validate texts and write the audit rows, alerts and rejects under ``output_path``.

    Without a ``transport``, alerts stay queued in the outbox.
    """
    validation = validate_texts(texts, read_vendors(vendors), addresses, checked_at)
    tables = ValidationTables(
        texts.sparkSession, output_path, schemas.get_invoice_id_type(texts), audit_table
    )
    tables.add(validation)
    if transport:
        tables.outbox.deliver(transport)
    return validation


def run_folder_validation(
    spark: SparkSession,
    folder: str | DataFrame,
    vendors: SqlTable | DataFrame,
    output_path: str,
    ocr: OcrService,
    transport: Transport,
    addresses: Addresses,
    checked_at: datetime | None = None,
    audit_table: AppendTable | None = None,
    extensions: Sequence[str] = IMAGE_ENDINGS,
) -> Validation:
    """Run OCR, validation, auditing and alerting on a folder of scans, using file paths as ids."""
    if isinstance(folder, str):
        require_output_outside_input(spark, output_path, folder)
    vendor_master = read_vendors(vendors)
    texts = recognize_texts(scan_invoice_files(spark, folder, extensions), ocr)
    # Materialize to shared storage before the join, so that lost shuffle data never reruns OCR.
    fields = materialize(extract_fields(texts))
    validation = _build_validation(fields, vendor_master, addresses, checked_at)
    tables = ValidationTables(spark, output_path, "string", audit_table)
    tables.add(validation)
    tables.outbox.deliver(transport)
    return validation


def run_response_validation(
    submissions: DataFrame,
    polls: DataFrame,
    vendors: SqlTable | DataFrame,
    output_path: str,
) -> DataFrame:
    """Validate the latest successful results in the OCR logs; write and return the verdicts."""
    spark = submissions.sparkSession
    schema = schemas.with_invoice_id(f"operation_id string, {schemas.VERDICT}")
    verdicts_table = VersionedTable(spark, f"{output_path}/verdicts", schema)
    fields = materialize(extract_fields(get_latest_ocr_results(submissions, polls)))
    verdicts_table.publish(validate(fields, read_vendors(vendors)))
    verdicts = verdicts_table.read()
    ValidationTables(spark, output_path, "bigint").rejects.append_missing(
        rejects(verdicts), ["invoice_id"]
    )
    return verdicts


def _build_validation(
    fields: DataFrame,
    vendors: DataFrame,
    addresses: Addresses,
    checked_at: datetime | None,
) -> Validation:
    passthrough_columns = [
        column for column in ("invoice_id", "name", "error") if column in fields.columns
    ]
    result_codes = once_per_invoice(
        validate(fields, vendors).select(*passthrough_columns, "result_code")
    )
    verdicts = materialize(result_codes).withColumn(
        "checked_at", resolve_run_timestamp(checked_at)
    )
    alerts = compose_alerts(verdicts, addresses)
    return Validation(verdicts, audit_records(verdicts), alerts, rejects(verdicts))
