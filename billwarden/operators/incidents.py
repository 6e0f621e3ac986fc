"""Sessionize each sender's validation failures into incidents."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from billwarden.functions.text import name_key
from billwarden.functions.times import elapsed_units, to_microseconds, time_bucket
from billwarden.functions.verdicts import BANK_MISMATCH
from billwarden.operators.validation import failures


def failures_to_incidents(verdicts: DataFrame) -> DataFrame:
    """Convert each failed verdict into a single-failure incident."""
    return failures(verdicts).select(
        name_key("name").alias("name_key"),
        col("checked_at").alias("started_at"),
        col("checked_at").alias("last_failed_at"),
        lit(1).cast("bigint").alias("failures"),
        (col("result_code") == BANK_MISMATCH).cast("bigint").alias("bank_failures"),
    )


def merge_incidents(incidents: DataFrame, gap: timedelta) -> DataFrame:
    """Merge a sender's incidents that overlap or are at most ``gap`` apart.

    Incidents that start in the same ``gap``-sized time bucket always merge, so they are
    pre-aggregated. This limits the window to one row per sender and bucket, however often it fails.
    """
    bucketed = _aggregate_incidents(
        incidents, time_bucket("started_at", max(gap, timedelta.resolution))
    )
    sender_window = Window.partitionBy("name_key").orderBy("started_at")
    preceding_window = sender_window.rowsBetween(Window.unboundedPreceding, -1)
    time_since_failure = elapsed_units(
        F.max("last_failed_at").over(preceding_window), "started_at"
    )
    flagged = bucketed.withColumn("opens", time_since_failure > to_microseconds(gap))
    return _aggregate_incidents(flagged, count_if("opens").over(sender_window))


def _aggregate_incidents(incidents: DataFrame, group_key: Column) -> DataFrame:
    return (
        incidents.withColumn("group", group_key)
        .groupBy("name_key", "group")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.sum("failures").alias("failures"),
            F.sum("bank_failures").alias("bank_failures"),
        )
        .drop("group")
    )
