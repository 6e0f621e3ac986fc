"""Exact edit-distance join that uses blocking keys to prune candidate pairs.

Each target is split into segments. Two edits affect at most two segments, so the remaining ones
occur unchanged in the probe, and their hash (the ``rest`` column) serves as the blocking key. The
number of keys per string does not depend on its length.

If too many targets share a key, as with names that differ only in a branch number, that block is
not compared with the probes directly. Instead, the search is repeated on just the edited segments
(the ``touched`` column).
"""

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    inline,
    isnull,
    length,
    levenshtein,
    lit,
    substr,
    when,
    xxhash64,
)

from billwarden.scaling.joins import SORT_MERGE_HINT, lookup_join
from billwarden.scaling.partitions import get_shuffle_partitions
from billwarden.sources.storage import materialize, materialize_with_stats

_NUM_SEGMENTS = 6

# The indices of the two edited segments, and the probe's length delta in each. For adjacent
# segments only the sum of the deltas matters, which also covers two edits within one segment.
_SegmentAlignment = tuple[int, int, int, int]
_TARGET_ALIGNMENTS = [(*pair, 0, 0) for pair in combinations(range(_NUM_SEGMENTS), 2)]
_PROBE_ALIGNMENTS = [
    (i, j, *deltas)
    for i, j in combinations(range(_NUM_SEGMENTS), 2)
    for deltas in (
        product([0], range(-2, 3)) if j == i + 1 else product([-1, 0, 1], repeat=2)
    )
]


def join_within_two_edits(
    probes: DataFrame, targets: DataFrame, max_block_size: int = 100
) -> DataFrame:
    """Return ``(probe, target, distance)`` for all pairs with a Levenshtein distance of at most 2.

    Each input has a single string column. A probe is compared with at most ``max_block_size``
    targets per blocking key. This only affects performance.
    """
    probe_keys = _whole(probes)
    target_keys = _whole(targets)
    candidate_dfs = []
    while True:
        probe_keys = _build_blocking_keys(probe_keys, _PROBE_ALIGNMENTS)
        target_keys = _build_blocking_keys(target_keys, _TARGET_ALIGNMENTS)
        # Two characters cannot be split any further, and targets that close are true matches.
        splittable_blocks = (
            target_keys.where(length("touched") > 2).groupBy("rest").count()
        )
        oversized_blocks = materialize_with_stats(
            splittable_blocks.where(col("count") > max_block_size).select("rest")
        )
        is_last_pass = oversized_blocks.isEmpty()
        joinable_targets = (
            target_keys
            if is_last_pass
            else lookup_join(target_keys, oversized_blocks, ["rest"], "left_anti")
        )
        candidate_dfs.append(
            _select_join_side(probe_keys, "probe").join(
                _select_join_side(joinable_targets, "target").hint(SORT_MERGE_HINT),
                "rest",
            )
        )
        if is_last_pass:
            break
        probe_keys = materialize(
            lookup_join(probe_keys, oversized_blocks, ["rest"], "left_semi")
        )
        target_keys = materialize(
            lookup_join(target_keys, oversized_blocks, ["rest"], "left_semi")
        )
    candidates = reduce(DataFrame.unionByName, candidate_dfs)
    distance = levenshtein("probe", "target", 2).alias("distance")
    return (
        candidates.select("probe", "target", distance)
        .where(col("distance") >= 0)
        .distinct()
    )


def _whole(strings: DataFrame) -> DataFrame:
    """Initialize the blocking columns, treating the whole string as possibly edited."""
    initial_cols = {
        "rest": lit(0),
        "touched": col("text"),
        "growth": lit(None).cast("int"),
    }
    return strings.toDF("text").withColumns(initial_cols)


def _select_join_side(keyed_df: DataFrame, text_alias: str) -> DataFrame:
    return keyed_df.select("rest", col("text").alias(text_alias))


def _build_blocking_keys(
    strings: DataFrame, alignments: list[_SegmentAlignment]
) -> DataFrame:
    """Generate a blocking key for each string and alignment.

    Narrows ``touched`` to the two edited segments and hashes the other segments into ``rest``.
    """
    alignments_sql = ", ".join(f"struct{alignment}" for alignment in alignments)
    alignment_cols = inline(expr(f"array({alignments_sql})")).alias(
        "one", "two", "growth_one", "growth_two"
    )
    first_index = col("one")
    second_index = col("two")
    first_delta = col("growth_one")
    length_delta = first_delta + col("growth_two")
    target_length = col("length") - length_delta

    def segment_start(index: Column) -> Column:
        return (target_length * index / _NUM_SEGMENTS).cast("int")

    def substring(start: Column, end: Column) -> Column:
        return substr("touched", start + 1, end - start)

    first_span = (
        segment_start(first_index),
        segment_start(first_index + 1) + first_delta,
    )
    second_span = (
        segment_start(second_index) + first_delta,
        segment_start(second_index + 1) + length_delta,
    )
    unedited_spans = [
        (lit(0), first_span[0]),
        (first_span[1], second_span[0]),
        (second_span[1], col("length")),
    ]
    blocking_key = xxhash64(
        "rest",
        target_length,
        first_index,
        second_index,
        *(substring(*span) for span in unedited_spans),
    )
    edited_text = when(
        second_index == first_index + 1, substring(first_span[0], second_span[1])
    ).otherwise(concat(substring(*first_span), substring(*second_span)))
    return (
        strings.repartition(get_shuffle_partitions(strings))
        .select("*", length("touched").alias("length"), alignment_cols)
        # The first pass fixes the probe's length delta, and later passes must match it.
        .where(isnull("growth") | (col("growth") == length_delta))
        .select(
            "text",
            blocking_key.alias("rest"),
            edited_text.alias("touched"),
            length_delta.alias("growth"),
        )
    )
