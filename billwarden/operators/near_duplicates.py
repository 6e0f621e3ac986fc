"""Detect near-duplicate invoices, such as rescans, reminders and copies with a changed account.

Texts are compared by their sets of three-word shingles, each stored as a 64-bit hash. Case, line
breaks and the type of whitespace are ignored. Texts with fewer than three words are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    lit,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from billwarden.functions.text import words
from billwarden.scaling.joins import lookup_join
from billwarden.scaling.similar_sets import find_similar_sets
from billwarden.sources.storage import materialize


def find_near_duplicate_pairs(texts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all invoice pairs with a shingle similarity of at least ``threshold`` (no false negatives).

    Output size is quadratic in the number of copies of a text; ``find_near_duplicate_groups``
    avoids this.
    """
    return find_similar_sets(_build_shingle_sets(texts), threshold).pairs()


def find_near_duplicate_groups(texts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return one row per invoice that has a near duplicate, with its connected component and its size."""
    members = (
        find_similar_sets(_build_shingle_sets(texts), threshold)
        .groups()
        .toDF("invoice_id", "group_id")
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(members, group_sizes, ["group_id"])


def _build_shingle_sets(texts: DataFrame) -> DataFrame:
    tokens = col("words")
    start_indices = when(size(tokens) >= 3, sequence(lit(0), size(tokens) - 3))
    shingles = transform(
        start_indices, lambda i: xxhash64(tokens[i], tokens[i + 1], tokens[i + 2])
    )
    tokenized = texts.select(
        col("invoice_id").alias("id"), words("text").alias("words")
    )
    return materialize(tokenized.select("id", array_distinct(shingles).alias("items")))
