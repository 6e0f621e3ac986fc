"""Base class for streaming jobs: checkpointing, state store settings and foreachBatch sinks."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from billwarden.session import temporary_settings
from billwarden.sources.storage import exists, scratch_scope, touch

# Default state store settings. Values set on the session take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With version 3, a stream-stream join uses one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


class StreamJob(ABC):
    """A streaming job whose tables and checkpoint are stored under ``output``.

    Spark replays an interrupted micro-batch with the same batch id, so ``store`` must be
    idempotent, as writes to ``BatchTable`` and ``UpsertTable`` are.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the job's input streams."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the latest committed micro-batch."""

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        Triggers every ``interval`` (e.g. ``"1 minute"``), or uses ``availableNow`` if omitted.
        The number of state ``partitions`` is fixed on the first start and defaults to the
        session's shuffle partitions.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.foreachBatch(self._run)
            .trigger(**trigger)
        )
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in STATE_DEFAULTS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        # The query clones the session on start, so the caller's settings can be restored at once.
        with temporary_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.output}/progress")

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, partitions=partitions).awaitTermination()

    def _run(self, batch: DataFrame, batch_id: int) -> None:
        start_marker = f"{self.output}/progress/begun/{batch_id}"
        if exists(self.spark, start_marker):
            # ``store`` may skip a replayed batch, but Spark only commits state for a batch that
            # was fully consumed, so force evaluation with a noop write.
            batch.write.format("noop").mode("append").save()
        touch(self.spark, start_marker)
        with scratch_scope(self.spark):
            self.store(batch, batch_id)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the context so that multiple sinks do not recompute it."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
