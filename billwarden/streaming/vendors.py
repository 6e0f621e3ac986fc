"""Streaming job that applies change data capture (CDC) events to the vendor master."""

from pyspark.sql import DataFrame, SparkSession

from billwarden import schemas
from billwarden.operators.vendor_history import (
    changes_to_states,
    build_initial_states,
    latest_states,
)
from billwarden.sources.stores import UpsertTable
from billwarden.sources.vendor_columns import conform_vendors
from billwarden.streaming.job import StreamJob


class VendorUpsertJob(StreamJob):
    """Upserts each vendor's latest state, handling out-of-order changes.

    The table is initialized from ``vendors`` on the first run and is not reinitialized on restart.
    """

    def __init__(self, spark: SparkSession, output: str, vendors: DataFrame) -> None:
        super().__init__(spark, output)
        self.states = UpsertTable(
            spark, f"{output}/vendors", schemas.VENDOR_STATES, latest_states
        )
        self.states.start_with(build_initial_states(conform_vendors(vendors)))

    def transform(self, changes: DataFrame) -> DataFrame:
        return changes_to_states(changes)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.states.write(batch, batch_id)

    def read(self) -> DataFrame:
        return self.states.read()
