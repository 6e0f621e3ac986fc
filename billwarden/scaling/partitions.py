"""Helpers for inspecting and choosing partition counts."""

import re

from pyspark.sql import DataFrame


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def count_scan_splits(df: DataFrame) -> int | None:
    """Return the number of input splits of a DataFrame that is read directly from storage.

    Returns ``None`` if the plan contains a shuffle, broadcast or Python UDF, since inspecting the
    partition count must not trigger their execution.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    if re.search(r"(?m)^\W*(\w*Exchange|MapIn\w+|\w+EvalPython)\b", plan):
        return None
    return df.rdd.getNumPartitions()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle. Skip larger scans."""
    num_splits = count_scan_splits(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if num_splits and num_splits * 2 <= num_cores else df
    )


def choose_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count, reduced for scans too small to need that many."""
    shuffle_partitions = get_shuffle_partitions(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = count_scan_splits(df)
    return (
        shuffle_partitions
        if num_splits is None
        else min(shuffle_partitions, max(num_splits, num_cores))
    )
