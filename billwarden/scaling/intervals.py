"""Point-in-time lookups over overlapping validity periods.

Periods are half-open intervals, ``[valid_from, valid_to)``. A null bound is unbounded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    call_function,
    col,
    collect_list,
    explode,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from billwarden.scaling.joins import lookup_join, salted_lookup
from billwarden.scaling.windows import OrderedGroups, forward_fill, running_sum
from billwarden.sources.storage import materialize, materialize_with_stats


def join_min_active_value(
    df: DataFrame,
    time_col: str,
    periods: DataFrame,
    key_col: str,
    value_col: str,
    max_array_size: int = 32,
) -> DataFrame:
    """Add to each row the minimum ``value_col`` among its key's periods active at ``time_col``.

    Most keys have at most ``max_array_size`` periods, which are collected into an array and
    filtered per row. The remaining hot keys use an as-of join against a timeline instead, which
    gives the same result for any number of periods.
    """

    def is_active(period: Column) -> Column:
        is_outside = (col(time_col) < period["valid_from"]) | (
            col(time_col) >= period["valid_to"]
        )
        return ~is_outside.eqNullSafe(True)

    hot_keys = materialize_with_stats(
        periods.groupBy(key_col).count().where(col("count") > max_array_size)
    )
    period_list = collect_list(struct(value_col, "valid_from", "valid_to")).alias(
        "periods"
    )
    periods_by_key = (
        lookup_join(periods, hot_keys, [key_col], "left_anti")
        .groupBy(key_col)
        .agg(period_list)
    )
    array_lookup_df = (
        salted_lookup(
            df,
            periods_by_key.unionByName(hot_keys, allowMissingColumns=True),
            [key_col],
        )
        .where(isnull("count"))
        .select(
            *df.columns,
            array_min(F.filter("periods", is_active)[value_col]).alias(value_col)
        )
    )
    if hot_keys.isEmpty():
        return array_lookup_df
    timeline = build_min_value_timeline(
        lookup_join(periods, hot_keys, [key_col], "left_semi"), key_col, value_col
    )
    as_of_df = as_of_join(
        lookup_join(df, hot_keys, [key_col], "left_semi"),
        time_col,
        timeline,
        key_col,
        value_col,
    )
    return array_lookup_df.unionByName(as_of_df)


def build_min_value_timeline(
    periods: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Compute each key's minimum active ``value_col`` at every timestamp where it may change.

    Returns the key, ``since`` (null for an unbounded start) and the value, which is null while no
    period is active.

    Avoids pairwise comparison of periods, in the manner of a segment tree. A key's endpoints are
    numbered in time order as steps, each period is decomposed into aligned blocks of 1, 2, 4, ...
    steps, and each step takes the minimum over the blocks that contain it. A key with n periods
    produces O(n log n) rows, distributed across tasks.
    """
    period = struct("valid_from", "valid_to", value_col).alias("period")
    endpoints = periods.select(
        key_col,
        period,
        posexplode(array("valid_from", "valid_to")).alias("side", "since"),
    )
    ordered_endpoints = OrderedGroups.of(
        endpoints.withColumn("never", (col("side") == 1) & isnull("since")),
        [key_col],
        ["never", "since", "period", "side"],
    )
    steps = materialize(ordered_endpoints.scan(step=running_sum(lit(1))).rows())

    step_ranges = steps.groupBy(key_col, "period").agg(
        F.min("step").alias("a"), F.max("step").alias("b")
    )
    block_minimums = (
        step_ranges.withColumn("level", _explode_levels(col("b") - col("a")))
        .withColumn("block", explode(_boundary_blocks(col("a"), col("b"))))
        .groupBy(key_col, "level", "block")
        .agg(F.min(col("period")[value_col]).alias(value_col))
    )
    change_points = (
        steps.where(~col("never"))
        .groupBy(key_col, "since")
        .agg(F.max("step").alias("step"))
    )
    enclosing_blocks = change_points.withColumn("level", _explode_levels(col("step")))
    enclosing_blocks = enclosing_blocks.withColumn("block", _block_index(col("step")))
    return (
        lookup_join(enclosing_blocks, block_minimums, [key_col, "level", "block"])
        .groupBy(key_col, "since")
        .agg(F.min(value_col).alias(value_col))
    )


def as_of_join(
    df: DataFrame, time_col: str, timeline: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Add to each row the ``value_col`` of its key's latest entry with ``since <= time_col``.

    Rows and timeline entries are sorted together and the value is forward-filled, so the cost is
    linear.
    """
    entries = timeline.select(
        key_col, col("since").alias(time_col), struct(value_col).alias("entry")
    )
    # Entries have a null ``is_row``, so they sort before rows with the same timestamp.
    events = df.withColumn("is_row", lit(True)).unionByName(
        entries, allowMissingColumns=True
    )
    return (
        OrderedGroups.of(events, [key_col], [time_col, "is_row"])
        .scan(current=forward_fill("entry"))
        .rows()
        .where("is_row")
        .select(*df.columns, col("current")[value_col].alias(value_col))
    )


def _explode_levels(num_steps: Column) -> Column:
    """Generate one row per level whose block size, ``2**level``, fits in ``num_steps``."""
    return explode(sequence(lit(0), length(F.bin(num_steps)) - 1))


def _block_index(step: Column) -> Column:
    return call_function("shiftright", step, col("level"))


def _boundary_blocks(start: Column, end: Column) -> Column:
    """Return this level's blocks that lie inside ``[start, end)`` while their parent does not."""
    first = _block_index(start - 1) + 1
    last = _block_index(end) - 1
    boundaries = array(when(first % 2 == 1, first), when(last % 2 == 0, last))
    return when(first <= last, array_compact(boundaries))
