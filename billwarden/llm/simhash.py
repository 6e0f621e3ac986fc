"""Detect near-duplicate documents using SimHash and bit-sliced Hamming distance counters.

1. Compute a 64-bit fingerprint per document and deduplicate them, so exact copies add no more work.
2. Bucket the fingerprints. Any two within Hamming distance ``r`` match on two of ``r + 2`` bit
   blocks, so they share a bucket. Oversized buckets are split recursively on the remaining bits,
   which preserves every matching pair.
3. Compare the members of each bucket, 64 at a time, and emit a spanning forest of the matches.
4. Group the documents by the connected components of those forests.
"""

from collections.abc import Iterable
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    isnull,
    lit,
    map_from_arrays,
    row_number,
    struct,
)

from billwarden.llm.batches import (
    Batches,
    make_key_change_detector,
    split_batches_by_text_size,
    to_utf8_bytes,
    align_batches_to_groups,
)
from billwarden.llm.documents import (
    KEY_TYPE,
    pack_doc_struct,
    document_key,
    select_keyed_texts,
    unpack_doc_struct,
)
from billwarden.scaling.graphs import connected_components, compute_spanning_stars
from billwarden.scaling.joins import lookup_join, salted_lookup
from billwarden.scaling.partitions import get_shuffle_partitions
from billwarden.services.shipping import register_pickle_by_value
from billwarden.sources.storage import materialize_with_stats

register_pickle_by_value(__name__)

_SEED = 42
_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8


def compute_simhashes(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(key, bits)`` for every row: the document key and its SimHash as a ``bigint``.

    ASCII letters are lowercased. A bit is set if it is set in more than half of the XXH64 hashes of
    the text's shingles. A text shorter than ``shingle_words`` is treated as a single shingle, and a
    null or blank text has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash_fn = partial(_compute_simhash_batches, shingle_words=shingle_words)
    return select_keyed_texts(docs).mapInArrow(
        simhash_fn, f"key {KEY_TYPE}, bits bigint"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_rows: int = 4096
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicate rows.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the lowest
    id in the connected component. Null and blank texts have fingerprint zero and are matched like
    any other. Rows with a null id are grouped too, but are ignored when choosing the lowest id.
    Other columns are ignored. ``bucket_rows`` limits how many rows a task compares at a time and
    does not affect the result.
    """
    fingerprints = materialize_with_stats(compute_simhashes(docs, shingle_words))
    return salted_lookup(
        fingerprints,
        _select_group_representatives(fingerprints, radius, bucket_rows),
        ["bits"],
    ).select(
        col("key.doc_id"),
        format_string("%016x", "bits").alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_rows: int = 4096
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, with all of its columns.

    The row with the lowest id is kept, with nulls sorted last. Ties between rows with the same id
    and text are broken arbitrarily.
    """
    fingerprints = materialize_with_stats(compute_simhashes(docs, shingle_words))
    representative_keys = (
        _select_group_representatives(fingerprints, radius, bucket_rows)
        .where("keeps")
        .select("keeper")
        .toDF("key")
    )
    # Deduplicate before the join. Each task drops its own duplicates before the shuffle, which
    # avoids hot keys.
    row_num = row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = (
        pack_doc_struct(docs, key=document_key())
        .withColumn("place", row_num)
        .where("place = 1")
    )
    return unpack_doc_struct(deduplicated.join(representative_keys, "key"))


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return edges between distinct ``bits`` with the same connectivity as all pairs within ``radius``."""
    if not 0 <= radius <= 8:
        raise ValueError("the radius must be from 0 to 8 bits")
    return (
        _assign_buckets(fingerprints, radius, max(bucket_rows, 2 ** (radius + 2)))
        .repartition("mask", "bucket")
        .sortWithinPartitions("mask", "bucket")
        .mapInArrow(
            partial(_find_bucket_edges, radius=radius), "node bigint, parent bigint"
        )
    )


def _select_group_representatives(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Map each distinct ``bits`` to the key of its group's representative document (``keeper``).

    ``keeps`` is true for the representative's own fingerprint.
    """
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    distinct_fingerprints = materialize_with_stats(
        fingerprints.groupBy("bits").agg(F.min(sort_key).alias("best"))
    )
    edges = find_hamming_edges(
        distinct_fingerprints.select("bits"), radius, bucket_rows
    )
    parallelism = min(
        get_shuffle_partitions(edges),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    components = connected_components(edges, min_tasks=parallelism).toDF(
        "bits", "component"
    )
    with_components = materialize_with_stats(
        distinct_fingerprints.join(components, "bits", "left").withColumn(
            "component", coalesce("component", "bits")
        )
    )
    representatives = with_components.groupBy("component").agg(
        F.min("best")["key"].alias("keeper")
    )
    return materialize_with_stats(
        salted_lookup(with_components, representatives, ["component"]).select(
            "bits", "keeper", (col("keeper") == col("best.key")).alias("keeps")
        )
    )


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return ``(bits, mask, bucket)``, where all members of a bucket match on the masked bits."""
    rows_to_split, masks, assigned_dfs = (
        fingerprints.withColumn("mask", _signed_long_literal(0)),
        [0],
        [],
    )
    while masks:
        refined_masks = map_from_arrays(
            array(*map(_signed_long_literal, masks)),
            array(
                *(
                    array(*map(_signed_long_literal, _refine_mask(mask, radius)))
                    for mask in masks
                )
            ),
        )
        members = rows_to_split.select(
            "bits", explode(refined_masks[col("mask")]).alias("mask")
        )
        # Deduplicate, since different oversized buckets can produce the same sub-bucket.
        members = members.distinct() if assigned_dfs else members
        members = members.withColumn("bucket", col("bits").bitwiseAND(col("mask")))
        bucket_sizes = members.groupBy("mask", "bucket").count()
        oversized_buckets = materialize_with_stats(
            bucket_sizes.where(col("count") > bucket_rows).drop("count")
        )
        # Safe to collect: the number of masks depends on the radius and depth, not the data size.
        masks = [
            mask for (mask,) in oversized_buckets.select("mask").distinct().collect()
        ]
        if masks:
            rows_to_split = materialize_with_stats(
                lookup_join(members, oversized_buckets, ["mask", "bucket"], "left_semi")
            )
            members = lookup_join(
                members, oversized_buckets, ["mask", "bucket"], "left_anti"
            )
        assigned_dfs.append(members)
    return reduce(DataFrame.unionByName, assigned_dfs)


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the unset bits of ``mask`` into ``radius + 2`` blocks and extend it with each block pair."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    blocks = [sum(free_bits[offset :: radius + 2]) for offset in range(radius + 2)]
    return [mask | block_a | block_b for block_a, block_b in combinations(blocks, 2)]


def _signed_long_literal(bits: int) -> Column:
    return lit((bits + 2**63) % 2**64 - 2**63).cast("bigint")


def _compute_simhash_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in split_batches_by_text_size(batches):
        packed = b"".join(
            _compute_simhash(text, shingle_words)
            for text in to_utf8_bytes(batch["text"])
        )
        yield pa.record_batch(
            {"key": batch["key"], "bits": np.frombuffer(packed, "<i8")}
        )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = _unpack_bits(hashes).sum(axis=0, dtype=np.uint32)
    return np.packbits(bit_counts > len(hashes) // 2, bitorder="little").tobytes()


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def _find_bucket_edges(batches: Batches, radius: int) -> Batches:
    for batch, bounds in align_batches_to_groups(
        batches, make_key_change_detector("mask", "bucket")
    ):
        bits = batch["bits"].to_numpy()
        left, right = find_close_pairs(bits.view(np.uint64), bounds, radius)
        yield compute_spanning_stars(bits[left], bits[right])


def find_close_pairs(
    bits: np.ndarray, bounds: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs ``i < j`` that share a bucket and are within Hamming distance ``radius``.

    Each block of 64 fingerprints is transposed into 64 bit planes: one 64-bit word per bit position,
    with one lane per fingerprint. A probe fingerprint is compared with a block plane by plane. The
    64 distances accumulate in bit-sliced counters that overflow when a distance exceeds the radius.
    The comparison stops early once all lanes in the block have overflowed.
    """
    padded = np.append(bits, np.zeros(-len(bits) % 64, np.uint64))
    bit_planes = np.packbits(
        _unpack_bits(padded).T.copy(), axis=1, bitorder="little"
    ).view(np.uint64)
    probe_idx, block_idx, active_lanes = _build_block_probes(bounds)
    counter_width = max(1, radius.bit_length())
    initial_count = 2**counter_width - 1 - radius
    counter = [
        np.full_like(active_lanes, _ALL_LANES if initial_count >> i & 1 else 0)
        for i in range(counter_width)
    ]
    for first_plane in range(0, 64, _PLANES_BETWEEN_CHECKS):
        probe_bits = bits[probe_idx]
        diff_planes = [
            bit_planes[bit, block_idx] ^ (probe_bits >> bit & 1) * _ALL_LANES
            for bit in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS)
        ]
        active_lanes &= ~_add_to_vertical_counter(
            counter, zip(diff_planes[::2], diff_planes[1::2], strict=True)
        )
        has_active_lanes = active_lanes != 0
        probe_idx, block_idx, active_lanes, *counter = (
            arr[has_active_lanes]
            for arr in (probe_idx, block_idx, active_lanes, *counter)
        )
    pair_idx, lane = np.nonzero(_unpack_bits(active_lanes))
    return probe_idx[pair_idx], block_idx[pair_idx] * 64 + lane


def _add_to_vertical_counter(
    counter: list[np.ndarray], plane_pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Add bit planes to a vertical counter in place, two per carry-save step. Return the overflow mask."""
    overflow = np.zeros_like(counter[0])
    for plane_a, plane_b in plane_pairs:
        partial_sum = plane_a ^ plane_b
        carry = plane_a & plane_b | partial_sum & counter[0]
        counter[0] ^= partial_sum
        for digit in range(1, len(counter)):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        overflow |= carry
    return overflow


def _build_block_probes(
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each row with every block that contains later rows of the same bucket.

    Return the row indices, the block indices, and lane masks that select those later rows.
    """
    bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
    row_idx = np.flatnonzero(np.arange(len(bucket_ends)) + 1 < bucket_ends)
    first_block = (row_idx + 1) // 64
    block_counts = (bucket_ends[row_idx] - 1) // 64 - first_block + 1
    probe_idx = np.repeat(row_idx, block_counts)
    block_idx = np.arange(len(probe_idx)) + np.repeat(
        first_block - np.cumsum(block_counts) + block_counts, block_counts
    )
    skipped_low = np.maximum(probe_idx + 1 - block_idx * 64, 0).astype(np.uint64)
    skipped_high = np.maximum(block_idx * 64 + 64 - bucket_ends[probe_idx], 0).astype(
        np.uint64
    )
    return (
        probe_idx,
        block_idx,
        (_ALL_LANES << skipped_low) & (_ALL_LANES >> skipped_high),
    )
