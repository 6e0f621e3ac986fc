"""Prepare a payment run's transfers and invoice holds. No payments are executed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from billwarden.operators.payments import (
    RELEASED,
    decide_payments,
    build_vendor_transfers,
)
from billwarden.scaling.joins import salted_lookup
from billwarden.sources.sql_tables import SqlTable, read_vendors
from billwarden.sources.stores import VersionedTable
from billwarden.sources.versions import get_current_version

_DECISION_SCHEMA = (
    "invoice_id bigint, vendor_id bigint, decision string, total_cost decimal(12,2)"
)
_TRANSFER_SCHEMA = (
    "vendor_id bigint, transfer_account string, transfer_amount decimal(22,2)"
)


class PaymentRun:
    """An idempotent payment run, identified by its ``folder``.

    Decisions are written first, and the other tables are derived from them. Each table is written
    once, so a restart completes the run without duplicating or changing a transfer that was already
    sent downstream.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema_with_account = f"{_DECISION_SCHEMA}, account string"
        self.decisions = VersionedTable(
            spark, f"{folder}/decisions", schema_with_account
        )
        self.transfers = VersionedTable(spark, f"{folder}/transfers", _TRANSFER_SCHEMA)
        self.holds = VersionedTable(spark, f"{folder}/holds", _DECISION_SCHEMA)

    def prepare(self, texts: DataFrame, vendors: SqlTable | DataFrame) -> DataFrame:
        """Write the run's tables and return each invoice's decision with its transfer, if any."""
        if not get_current_version(texts.sparkSession, self.decisions.path):
            self.decisions.publish(decide_payments(texts, read_vendors(vendors)))
        decisions = self.decisions.read()
        is_released = col("decision") == RELEASED
        self.transfers.start_with(build_vendor_transfers(decisions))
        self.holds.start_with(decisions.where(~is_released))
        joined = salted_lookup(
            decisions.drop("account"), self.transfers.read(), ["vendor_id"]
        )
        transfer_columns = ("transfer_account", "transfer_amount")
        return joined.withColumns(
            {name: when(is_released, col(name)) for name in transfer_columns}
        )
