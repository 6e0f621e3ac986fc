"""Ordered window functions that scale to groups of any size.

A standard window processes each group in a single task. Here the rows are range-partitioned by
group keys and sort order, which splits a large group into consecutive slices. The window function
runs on each slice independently, and one summary row per slice carries the result across slice
boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from billwarden.scaling.partitions import get_shuffle_partitions
from billwarden.sources.storage import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed into the steps needed to evaluate it across slices."""

    within: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def previous(*columns: Column | str) -> WindowScan:
    """Return a scan for the previous row's ``columns`` as a struct; null on a group's first row."""
    value = struct(*columns)
    return WindowScan(
        within=lambda window: lag(value).over(window),
        summarize=lambda sort_key: max_by(value, sort_key),
        carry=lambda summary, window: lag(summary).over(window),
    )


def lead_struct(*columns: Column | str) -> WindowScan:
    """Return a scan for the next row's ``columns`` as a struct; null on a group's last row."""
    value = struct(*columns)
    return WindowScan(
        within=lambda window: lead(value).over(window),
        summarize=lambda sort_key: min_by(value, sort_key),
        carry=lambda summary, window: lead(summary).over(window),
    )


def forward_fill(value: Column | str) -> WindowScan:
    """Return a scan for the last non-null value up to and including the current row."""
    return WindowScan(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window, 0)
        ),
        summarize=lambda sort_key: max_by(value, when(isnotnull(value), sort_key)),
        carry=lambda summary, window: last(summary, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
    )


def running_sum(value: Column | str) -> WindowScan:
    """Return a scan for the sum of a non-null value up to and including the current row."""
    return WindowScan(
        within=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        summarize=lambda _: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=lambda slice_sum, prior_sum: slice_sum + coalesce(prior_sum, lit(0)),
    )


def running_max(value: Column | str) -> WindowScan:
    """Return a scan for the maximum non-null value up to and including the current row."""
    return WindowScan(
        within=lambda window: F.max(value).over(_cumulative_frame(window, 0)),
        summarize=lambda _: F.max(value),
        carry=lambda summary, window: F.max(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=greatest,
    )


def group_sum(value: Column | str) -> WindowScan:
    """Return a scan for the sum of a non-null value over the entire group."""
    end = Window.unboundedFollowing
    return WindowScan(
        within=lambda window: F.sum(value).over(_cumulative_frame(window, end)),
        summarize=lambda _: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, end)
        ),
        combine=lambda slice_sum, group_total: coalesce(group_total, slice_sum),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame range-partitioned into slices, reusable across multiple scans and filters."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Partition ``df`` into slices. Empty ``keys`` means one group; tie order is undefined."""
        # Break ties by source partition ID, so that heavily duplicated sort keys are split too.
        tagged_df = df.withColumn(_SLICE_COLUMN, spark_partition_id())
        partitioned_df = tagged_df.repartitionByRange(*keys, *order, _SLICE_COLUMN)
        # Range bounds are sampled, so materialize the slices to keep them stable across reads.
        sliced_df = materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id())
        )
        return cls(
            sliced_df.repartitionById(get_shuffle_partitions(df), _SLICE_COLUMN),
            keys,
            order,
        )

    def scan(self, **scans: WindowScan) -> Self:
        """Add one column per scan."""
        join_key = struct(_SLICE_COLUMN, *self.keys)
        window = Window.partitionBy(_SLICE_COLUMN, *self.keys).orderBy(*self.order)
        local_df = self.sliced.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
        carry_df = self._carries(scans).select(
            join_key.alias("_part"), struct(*scans).alias("_carry")
        )
        # Safe to broadcast: a boundary splits at most one group, so each partition has at most
        # two carry rows.
        joined_df = local_df.join(broadcast(carry_df), join_key == col("_part"), "left")
        combined_cols = {
            name: scan.combine(col(name), col("_carry")[name])
            for name, scan in scans.items()
        }
        return replace(
            self, sliced=joined_df.withColumns(combined_cols).drop("_part", "_carry")
        )

    def where(self, condition: Column) -> Self:
        """Filter the rows that subsequent scans operate on."""
        return replace(self, sliced=self.sliced.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with the scan result columns."""
        return self.sliced.drop(_SLICE_COLUMN)

    def _carries(self, scans: dict[str, WindowScan]) -> DataFrame:
        sort_key = struct(*self.order)
        summary_df = self.sliced.groupBy(_SLICE_COLUMN, *self.keys).agg(
            *(scan.summarize(sort_key).alias(name) for name, scan in scans.items())
        )
        # This window has one row per slice of a group, so it stays small even without keys.
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_cols = {
            name: scan.carry(col(name), slice_window) for name, scan in scans.items()
        }
        is_split = (
            count("*").over(_cumulative_frame(slice_window, Window.unboundedFollowing))
            > 1
        )
        return summary_df.withColumns({**carry_cols, "_divided": is_split}).where(
            "_divided"
        )


def with_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number over a unique ordering, avoiding a single-task window."""
    return OrderedGroups.of(df, [], order).scan(**{name: running_sum(lit(1))}).rows()


def compute_lower_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return each key's group ``size`` and exact ``median``, at position ceiling(size/2)."""
    histogram_df = df.groupBy(key, value).agg(count("*").alias("copies"))
    cumulative_counts = OrderedGroups.of(histogram_df, [key], [value]).scan(
        reached=running_sum("copies"), size=group_sum("copies")
    )
    preceding_count = col("reached") - col("copies")
    return (
        cumulative_counts.rows()
        .where(
            (preceding_count * 2 < col("size")) & (col("reached") * 2 >= col("size"))
        )
        .select(key, "size", col(value).alias("median"))
    )


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)
