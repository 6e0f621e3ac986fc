"""Streaming job over the OCR service's submission and poll logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, isnotnull, isnull, last, struct

from billwarden.functions.ocr_pages import has_succeeded
from billwarden.functions.times import elapsed_units, to_microseconds
from billwarden.operators.ocr_logs import (
    DEADLINE,
    SUBMISSION_COLUMNS,
    select_terminal_polls,
    poll_time_buckets,
    submission_time_bucket,
    add_operation_id,
)
from billwarden.sources.stores import BatchTable, UpsertTable
from billwarden.streaming.job import StreamJob

_POLL_RESULT_SCHEMA = "finished_at timestamp, status string, text string"
_JOIN_KEYS = ["operation_id", "slot"]


class OcrCompletionJob(StreamJob):
    """Matches submissions to polls and keeps the OCR texts that completed within the deadline.

    Both streams are appended to one event table, which also buffers unmatched rows. Each batch
    sorts only the operations and time buckets it affects, so a reused operation id does not cause a
    join explosion. Failed results are stored too, because a late-arriving failure can predate a
    success and so invalidate it.
    """

    def __init__(
        self, spark: SparkSession, output: str, deadline: timedelta = DEADLINE
    ) -> None:
        super().__init__(spark, output)
        self.deadline = deadline
        event_schema = (
            "operation_id string, slot bigint, time timestamp, invoice_id bigint"
        )
        self.events = BatchTable(
            spark,
            f"{output}/events",
            f"{event_schema}, answer struct<{_POLL_RESULT_SCHEMA}>",
        )
        answered = f"invoice_id bigint, submitted_at timestamp, operation_id string, {_POLL_RESULT_SCHEMA}"
        self.answers = UpsertTable(
            spark, f"{output}/answers", answered, _get_earliest_results
        )

    def transform(self, submissions: DataFrame, polls: DataFrame) -> DataFrame:
        """Union accepted submissions and terminal polls, keyed by operation id and time bucket."""
        submission_events = (
            add_operation_id(submissions)
            .where(isnotnull("operation_id"))
            .withColumn("slot", submission_time_bucket(self.deadline))
            .withColumnRenamed("submitted_at", "time")
        )
        poll_events = select_terminal_polls(polls).select(
            "operation_id",
            explode(poll_time_buckets(self.deadline)).alias("slot"),
            col("polled_at").alias("time"),
            struct(col("polled_at").alias("finished_at"), "status", "text").alias(
                "answer"
            ),
        )
        return submission_events.unionByName(poll_events, allowMissingColumns=True)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_keys = self.events.write(batch, batch_id).select(*_JOIN_KEYS)
        # Filter on the batch's bucket range so that Parquet predicate pushdown skips other events.
        in_batch_range = col("slot").between(
            *batch_keys.agg(F.min("slot"), F.max("slot")).first()
        )
        events = (
            self.events.read()
            .where(in_batch_range)
            .join(batch_keys.distinct(), _JOIN_KEYS, "left_semi")
        )
        time_desc_window = (
            Window.partitionBy(*_JOIN_KEYS)
            .orderBy(desc("time"), isnull("answer"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        answered = (
            events.withColumn(
                "next", last("answer", ignorenulls=True).over(time_desc_window)
            )
            .where(isnull("answer"))
            .where(
                elapsed_units("time", "next.finished_at")
                <= to_microseconds(self.deadline)
            )
            .select(
                "invoice_id",
                col("time").alias("submitted_at"),
                "operation_id",
                "next.*",
            )
        )
        self.answers.write(answered, batch_id)

    def read(self) -> DataFrame:
        return self.answers.read().where(has_succeeded("status")).drop("status")


def _get_earliest_results(answered: DataFrame) -> DataFrame:
    earliest = F.min(struct("finished_at", "status", "text")).alias("first")
    return (
        answered.groupBy(*SUBMISSION_COLUMNS)
        .agg(earliest)
        .select(*SUBMISSION_COLUMNS, "first.*")
    )
