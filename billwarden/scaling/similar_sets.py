"""Exact Jaccard similarity join that uses prefix and positional filtering to prune candidates.

Items are ranked from rare to common. Two similar sets must share one of their few rarest items, at
a position early enough to still reach the required overlap (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection"). Each set is therefore assigned to one *bucket* per prefix
item, and common items such as boilerplate never generate candidates. In a large corpus, even rare
items can produce oversized buckets. These are split recursively by the next item that their sets
would have to share.

Sets of equal size that differ only in items that no other set has are interchangeable. They form
an equivalence class, or *family*, that is searched once, so many duplicates cost no more than a
single set.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from billwarden.scaling.graphs import connected_components
from billwarden.scaling.joins import SORT_MERGE_HINT, lookup_join, salted_lookup
from billwarden.scaling.partitions import get_shuffle_partitions
from billwarden.sources.storage import materialize, materialize_with_stats

# Tolerance that keeps floating-point error from raising bounds such as 0.8 * 15.
_EPSILON = 1e-9

# A bucket that is still oversized after this many items holds genuinely similar sets, so they are
# compared without further splitting.
_MAX_BUCKET_ITEMS = 5


@dataclass(frozen=True)
class SimilarSets:
    """The result of a set similarity join, stored per family.

    ``members`` is ``(id, family)``, and ``matches`` is ``(family_a, family_b, similarity)``. A
    family whose members are similar to each other matches itself.
    """

    members: DataFrame
    matches: DataFrame

    def pairs(self) -> DataFrame:
        """Return each pair of similar sets once, as ``(first_id, second_id, similarity)``.

        One side is hashed into blocks so that the pairs of a large family are generated in parallel.
        """
        num_partitions = get_shuffle_partitions(self.members)
        side_a, side_b = (self.members.toDF(side, f"family_{side}") for side in "ab")
        side_b = side_b.withColumn(
            "block", pmod(xxhash64("b"), lit(num_partitions * 8))
        )
        pairs = (
            self.matches.join(side_b.drop("b").distinct(), "family_b")
            .join(side_a, "family_a")
            .repartition(num_partitions, "family_b", "block")
            .join(side_b.hint(SORT_MERGE_HINT), ["family_b", "block"])
        )
        is_canonical_pair = (col("family_a") != col("family_b")) | (col("a") < col("b"))
        first_id = least("a", "b").alias("first_id")
        second_id = greatest("a", "b").alias("second_id")
        return pairs.where(is_canonical_pair).select(first_id, second_id, "similarity")

    def groups(self) -> DataFrame:
        """Return connected components of similar sets as ``(id, group_id)``, without listing pairs."""
        edges = materialize(self.matches.select("family_a", "family_b"))
        matched_families = edges.select(
            explode(array("family_a", "family_b")).alias("family")
        )
        components = connected_components(edges).toDF("family", "component")
        family_components = matched_families.distinct().join(
            components, "family", "left"
        )
        return salted_lookup(
            self.members, family_components, ["family"], "inner"
        ).select("id", coalesce("component", "family").alias("group_id"))


def find_similar_sets(
    sets: DataFrame, threshold: float, split_factor: int = 20
) -> SimilarSets:
    """Find all pairs of ``(id, items)`` rows with a Jaccard similarity of at least ``threshold``.

    Duplicate rows count once. ``sets`` is read twice, so materialize it if it is costly to compute.
    A bucket is split if it needs more than ``split_factor`` comparisons per bucket entry that
    splitting would create. This only affects performance.
    """
    ranked_sets = materialize(_rank_shared_items(sets, threshold))
    families = materialize(
        ranked_sets.groupBy("fingerprint", "size", "shared").agg(
            F.min("id").alias("family"), count("*").alias("sets")
        )
    )
    members = salted_lookup(
        ranked_sets.select("id", "fingerprint"), families, ["fingerprint"], "inner"
    )
    cross_family_pairs = _with_similarity(
        _generate_candidate_pairs(families, threshold, split_factor), families
    )
    within_family_similarity = _jaccard(size("shared"), col("size") * 2)
    within_family_pairs = families.where(col("sets") > 1).select(
        "family", "family", within_family_similarity
    )
    matches = cross_family_pairs.union(within_family_pairs).where(
        col("similarity") >= threshold
    )
    return SimilarSets(materialize(members.select("id", "family")), matches)


def _rank_shared_items(sets: DataFrame, threshold: float) -> DataFrame:
    """Collect each set's items that also occur in other sets into ``shared``, rarest first.

    Sets with too few shared items to reach ``threshold`` are dropped.
    """
    sets_with_size = sets.withColumn("size", size("items"))
    occurrences = sets_with_size.select("id", "size", explode("items").alias("item"))
    # Encode each item as log2 of its frequency followed by its hash, so that ids sort by rarity.
    frequency_bits = shiftleft(floor(log2(count("*"))), 57)
    item_id = frequency_bits + shiftrightunsigned(xxhash64("item"), 7)
    item_ids = materialize(
        occurrences.groupBy("item")
        .agg(when(F.min("id") < F.max("id"), item_id).alias("name"))
        .where(isnotnull("name"))
    )
    fingerprint = struct(xxhash64("size", "shared"), xxhash64("shared", "size"))
    return (
        salted_lookup(occurrences, item_ids, ["item"], "inner", exploded=True)
        .groupBy("id")
        .agg(
            F.max("size").alias("size"), sort_array(collect_set("name")).alias("shared")
        )
        .where(size("shared") >= col("size") * threshold - _EPSILON)
        .withColumn("fingerprint", fingerprint)
    )


def _generate_candidate_pairs(
    families: DataFrame, threshold: float, split_factor: int
) -> DataFrame:
    """Return ``(family_a, family_b)`` for every pair of families that could reach ``threshold``."""
    # Two sets must overlap by this fraction of their combined size, a tighter bound for the smaller.
    overlap_ratio = threshold / (1 + threshold)
    can_be_smaller = col("reach") >= col("size") * 2 * overlap_ratio - _EPSILON
    is_ordered = struct("size_a", "family_a") < struct("size_b", "family_b")
    required_overlap = (col("size_a") + col("size_b")) * overlap_ratio - _EPSILON

    candidate_dfs = []
    pending_families = families.withColumns({"bucket": lit(0), "passed": lit(0)})
    for num_matched in range(_MAX_BUCKET_ITEMS):
        entries = materialize(_extend_buckets(pending_families, num_matched, threshold))
        num_comparisons = count_if(can_be_smaller).cast("double") * count("*")
        is_oversized = (num_comparisons > split_factor * F.sum("choices")).alias(
            "is_crowded"
        )
        oversized_buckets = materialize_with_stats(
            entries.groupBy("bucket").agg(is_oversized).where("is_crowded")
        )
        is_last_pass = (
            num_matched + 1 == _MAX_BUCKET_ITEMS or oversized_buckets.isEmpty()
        )
        joinable_entries = (
            entries
            if is_last_pass
            else lookup_join(entries, oversized_buckets, ["bucket"], "left_anti")
        )
        smaller = _select_join_side(joinable_entries.where(can_be_smaller), "a")
        larger = _select_join_side(joinable_entries, "b")
        candidate_dfs.append(smaller.join(larger.hint(SORT_MERGE_HINT), "bucket"))
        if is_last_pass:
            break
        entries_to_split = lookup_join(
            entries, oversized_buckets, ["bucket"], "left_semi"
        )
        pending_families = lookup_join(
            entries_to_split, families.select("family", "shared"), ["family"]
        )
    return (
        reduce(DataFrame.unionByName, candidate_dfs)
        .where(is_ordered & (least("reach_a", "reach_b") >= required_overlap))
        .select("family_a", "family_b")
        .distinct()
    )


def _extend_buckets(
    families: DataFrame, num_matched: int, threshold: float
) -> DataFrame:
    """Extend each ``bucket`` key of ``num_matched`` items with every possible next common item.

    ``passed`` is the number of a family's shared items already matched or skipped. ``reach`` is the
    maximum overlap, assuming no more are skipped, and ``choices`` is the number of possible next
    items.
    """
    min_overlap = ceil(col("size") * threshold - _EPSILON).cast("int")
    max_overlap = num_matched + size("shared") - col("passed")
    # Very small sets may have no further item in common, so pad all sets with the same sentinel.
    padded_items = concat("shared", array_repeat(lit(-1), num_matched))
    next_items = F.slice(padded_items, col("passed") + 1, max_overlap - min_overlap + 1)
    num_skipped = col("skipped")
    return families.select("*", posexplode(next_items).alias("skipped", "item")).select(
        "family",
        "size",
        xxhash64("bucket", "item").alias("bucket"),
        (col("passed") + num_skipped + 1).alias("passed"),
        (max_overlap - num_skipped).alias("reach"),
        (max_overlap - num_skipped - min_overlap + 1).alias("choices"),
    )


def _select_join_side(entries: DataFrame, side: str) -> DataFrame:
    columns = ("family", "size", "reach")
    return entries.select(
        "bucket", *(col(name).alias(f"{name}_{side}") for name in columns)
    )


def _with_similarity(pairs: DataFrame, families: DataFrame) -> DataFrame:
    for side in "ab":
        family_items = families.select("family", struct("size", "shared"))
        pairs = lookup_join(
            pairs,
            family_items.toDF(f"family_{side}", side),
            [f"family_{side}"],
            "inner",
        )
    intersection_size = size(array_intersect("a.shared", "b.shared"))
    similarity = _jaccard(intersection_size, col("a.size") + col("b.size"))
    return pairs.select("family_a", "family_b", similarity.alias("similarity"))


def _jaccard(intersection_size: Column, combined_size: Column) -> Column:
    return intersection_size / (combined_size - intersection_size)
