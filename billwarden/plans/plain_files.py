"""Validation and alerting for flat files from other tools, with file- and record-level lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull

from billwarden import schemas
from billwarden.functions.times import resolve_run_timestamp
from billwarden.functions.verdicts import REJECTED
from billwarden.operators.alerts import compose_alerts
from billwarden.operators.validation import validate
from billwarden.operators.verdict_lines import parse_lines, valid_verdicts
from billwarden.plans.alerting import Outbox
from billwarden.services.mail import Addresses, Transport
from billwarden.sources.plain_files import read_field_files, read_verdict_files
from billwarden.sources.sql_tables import SqlTable, read_vendors
from billwarden.sources.storage import (
    materialize_with_stats,
    require_output_outside_input,
)
from billwarden.sources.stores import ParquetTable, VersionedTable

_FIELD_RECORD_SCHEMA = f"file_name string, record_number bigint, {schemas.FIELDS}"
_MALFORMED_LINE_SCHEMA = (
    "file_name string, line_number bigint, checked_at timestamp, "
    "verdict_line string, problem string"
)


class FieldFileValidator:
    """Validates CSVs of invoice fields. Each run overwrites both tables under ``output``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output
        self.verdicts = VersionedTable(
            spark, f"{output}/verdicts", f"{_FIELD_RECORD_SCHEMA}, result_code int"
        )
        self.rejects = VersionedTable(spark, f"{output}/rejects", _FIELD_RECORD_SCHEMA)

    def validate(self, input_path: str, vendors: SqlTable | DataFrame) -> DataFrame:
        """Write and return each record's verdict. Records without a name also go to ``rejects``."""
        require_output_outside_input(self.spark, self.output, input_path)
        vendor_master = read_vendors(vendors)
        self.verdicts.publish(
            validate(read_field_files(self.spark, input_path), vendor_master)
        )
        verdicts = self.verdicts.read()
        self.rejects.publish(verdicts.where(col("result_code") == REJECTED))
        return verdicts


class VerdictFileAlerter:
    """Sends alerts for ``name,code`` files, with outbox and quarantine tables under ``output``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output
        self.outbox = Outbox(
            spark, output, schemas.with_invoice_id(schemas.ALERT, "string")
        )
        self.quarantine = ParquetTable(
            spark, f"{output}/quarantine", _MALFORMED_LINE_SCHEMA
        )

    def alert(
        self,
        input_path: str,
        checked_at: datetime,
        addresses: Addresses,
        transport: Transport,
    ) -> DataFrame:
        """Send an alert for each failed verdict and return all parsed lines.

        ``invoice_id`` is built from the file name and line number. A rerun with the same
        ``checked_at`` sends only undelivered alerts.
        """
        require_output_outside_input(self.spark, self.output, input_path)
        metadata_columns = {
            "invoice_id": concat_ws(":", "file_name", "line_number"),
            "checked_at": resolve_run_timestamp(checked_at),
        }
        parsed = materialize_with_stats(
            parse_lines(read_verdict_files(self.spark, input_path))
        ).withColumns(metadata_columns)
        key_columns = ["file_name", "line_number", "checked_at"]
        self.quarantine.append_missing(parsed.where(isnotnull("problem")), key_columns)
        self.outbox.post(compose_alerts(valid_verdicts(parsed), addresses))
        self.outbox.deliver(transport)
        return parsed
