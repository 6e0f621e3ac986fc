"""Skew-tolerant many-to-one joins, used for all lookups.

Neither join forces a broadcast. Spark broadcasts the lookup table if it is under the session's
threshold, in which case skew is not an issue. They differ in how they split hot keys when the
table is larger.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from billwarden.scaling.partitions import count_scan_splits

# Join hint for exploded rows. Spark estimates their size from before the explode, and might
# otherwise broadcast far more data than its threshold allows.
SORT_MERGE_HINT = "merge"

# Hot keys are detected in a fixed-size sample drawn from splits across the input. A key is hot at
# 0.2% of the sample or more. Salting brings even a key with a third of all rows below that share.
_SAMPLE_ROWS = 20_000
_SAMPLE_SPLITS = 100
_HOT_KEY_MIN_ROWS = 40
_SALT_BUCKETS = 256

# An input with at most this many splits is too small for skew to matter.
_SMALL_SCAN_SPLITS = 4

_SALT_COLUMN = "_salt"


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits skewed partitions. If it is disabled, hot keys are salted
    instead. Two consecutive lookups on the same keys would share one shuffle, which Spark cannot
    split, so join the two lookup tables to each other first.
    """
    join_fn = _null_safe_join if _is_skew_join_enabled(rows) else salted_lookup
    return join_fn(rows, table, keys, how)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    origin: DataFrame | None = None,
    exploded: bool = False,
) -> DataFrame:
    """Like ``lookup_join``, but salt hot keys regardless of the session config.

    Hot keys are detected by sampling, which is cheap if ``rows`` is read directly from storage.
    Otherwise, pass the stored DataFrame it derives from as ``origin``, or this falls back to a plain
    ``lookup_join``. The sample only affects partitioning, never the join result.

    Set ``exploded`` if ``rows`` comes from an explode. Spark underestimates its size in that case,
    so neither side is broadcast.
    """
    if exploded:
        table = table.hint(SORT_MERGE_HINT)
    elif rows.isStreaming or _fits_broadcast(table):
        return _null_safe_join(rows, table, keys, how)
    # Equal keys of different types, such as int and bigint, must have the same hash.
    key_hash = xxhash64(*(col(key).try_cast(dict(rows.dtypes)[key]) for key in keys))
    if not (
        hot_key_hashes := _sample_hot_keys(rows if origin is None else origin, key_hash)
    ):
        return _null_safe_join(rows, table, keys, how)
    num_salts = when(key_hash.isin(hot_key_hashes), _SALT_BUCKETS).otherwise(1)
    # The first column distinguishes most rows, and the partition id distinguishes duplicates.
    salt = pmod(F.hash(rows.columns[0], spark_partition_id()), num_salts)
    salted_table = table.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return _null_safe_join(
        rows.withColumn(_SALT_COLUMN, salt), salted_table, [*keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def _null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Spark only splits a skewed join that has its own shuffle. A null-safe join always does, as it
    # never shares one with an upstream or downstream aggregation on the same keys.
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = [
        col(left_key).eqNullSafe(col(right_key))
        for left_key, right_key in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _sample_hot_keys(rows: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of the hot keys in ``rows``. Unlike ``sample``, this skips most splits."""
    num_splits = (
        count_scan_splits(rows)
        if _is_skew_join_enabled(rows)
        else rows.rdd.getNumPartitions()
    )
    if num_splits is None or num_splits <= _SMALL_SCAN_SPLITS:
        return []
    sampled_splits = list(range(0, num_splits, math.ceil(num_splits / _SAMPLE_SPLITS)))
    offset_in_split = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    sample_rdd = (
        rows.where(offset_in_split < _SAMPLE_ROWS // len(sampled_splits))
        .select(key_hash)
        .rdd
    )
    counts = Counter(sample_rdd.context.runJob(sample_rdd.keys(), list, sampled_splits))
    return [
        hash_value for hash_value, count in counts.items() if count >= _HOT_KEY_MIN_ROWS
    ]


def _is_skew_join_enabled(rows: DataFrame) -> bool:
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(
        rows.sparkSession.conf.get(name).lower() == "true" for name in config_keys
    )


def _fits_broadcast(table: DataFrame) -> bool:
    plan = table._jdf.queryExecution().optimizedPlan()
    threshold = (
        table._jdf.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    return plan.stats().sizeInBytes() <= threshold
