"""Find repeated passages in a corpus using a sparse suffix array.

A *window* is a sequence of ``min_words`` words, and a *seed* is a shorter word n-gram. Each window
is anchored at its minimizer, the seed in it with the lowest hash. Minimizers depend only on content,
so identical windows are anchored at the same offset, yet only one word in twenty is an anchor.

1. Find the anchors in one pass, and drop those with a unique seed before shuffling any text.
2. Sort the suffixes at the remaining anchors, each truncated to the text its windows cover.
3. Compute the longest common prefix (LCP) of adjacent suffixes and extend the matches to the left.
4. Merge each document's repeated windows into passages.

To handle skew, the suffixes of a hot seed are salted into several parts. Each part emits a 128-bit
hash per distinct window, and the hashes are matched across parts so that no repeat is missed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    collect_set,
    expr,
    lead,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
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
    WORD_PATTERN,
    pack_doc_struct,
    document_key,
    select_keyed_texts,
    unpack_doc_struct,
)
from billwarden.scaling.joins import salted_lookup
from billwarden.services.shipping import register_pickle_by_value
from billwarden.sources.storage import materialize_with_stats

register_pickle_by_value(__name__)

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BATCH = 1 << 16

_ANCHORS_SCHEMA = f"key {KEY_TYPE}, seed bigint, position int, before int, after int"
_SUFFIXES_SCHEMA = f"key {KEY_TYPE}, seed bigint, parts int, position int, before int, lead string, suffix string"
_MATCHES_SCHEMA = (
    f"key {KEY_TYPE}, start int, end int, copied boolean, window_hash binary"
)


def find_repeats(
    docs: DataFrame, min_words: int = 50, seed_words: int = 12, part_rows: int = 2048
) -> DataFrame:
    """Return ``(doc_id, first_word, n_words, copied_words)`` for each repeated passage.

    A word belongs to a passage if a window of ``min_words`` words containing it also occurs
    elsewhere, in the same document or another. Word positions are zero-based, and words are compared
    exactly, ignoring the whitespace between them. ``copied_words`` counts the words that duplicate
    an earlier occurrence, ordered by id and position; these are the words ``remove_repeats`` removes.

    Null, empty and short texts produce no rows. Rows with the same id and text are treated as one
    document, null ids sort first, and other columns are ignored. ``seed_words`` and ``part_rows``
    (the number of suffixes compared at a time) are tuning parameters and do not affect the result.
    """
    matches = _find_repeated_ranges(
        docs, _SparseSuffixMatcher(min_words, seed_words), part_rows
    )
    ranges = matches.groupBy("key").agg(
        _collect_ranges().alias("all"), _collect_ranges("copied").alias("copied")
    )
    return ranges.select("key.doc_id", "all", "copied").mapInArrow(
        _build_passages, "doc_id bigint, first_word int, n_words int, copied_words int"
    )


def remove_repeats(
    docs: DataFrame, min_words: int = 50, seed_words: int = 12, part_rows: int = 2048
) -> DataFrame:
    """Remove the copied words found by ``find_repeats`` from ``text``, keeping all rows and columns.

    Each word is removed along with its trailing whitespace. Null texts and texts with no copied
    words are unchanged.
    """
    matches = _find_repeated_ranges(
        docs, _SparseSuffixMatcher(min_words, seed_words), part_rows
    )
    copied_ranges = (
        matches.where("copied").groupBy("key").agg(_collect_ranges().alias("cuts"))
    )
    joined = pack_doc_struct(docs, key=document_key()).join(
        copied_ranges, "key", "left"
    )
    return unpack_doc_struct(
        joined, text=arrow_udf(_remove_word_ranges, "string")("doc.text", "cuts")
    )


@dataclass(frozen=True)
class _SparseSuffixMatcher:
    """Executor-side stages of sparse suffix matching.

    An anchor is located at word index ``position``. Its windows cover ``before`` words to its left
    (the ``lead``) and ``after`` words starting at the anchor (the ``suffix``).
    """

    min_words: int
    seed_words: int

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("seed_words must be from 1 to min_words")

    @property
    def seeds_per_window(self) -> int:
        return self.min_words - self.seed_words + 1

    def anchor(self, batches: Batches) -> Batches:
        for batch in split_batches_by_text_size(batches):
            anchors_by_doc = [
                self._anchors(text.split()) for text in to_utf8_bytes(batch["text"])
            ]
            seeds, *location_cols = np.concatenate(anchors_by_doc, axis=1)
            doc_indices = np.repeat(
                np.arange(len(anchors_by_doc)),
                [anchors.shape[1] for anchors in anchors_by_doc],
            )
            columns = [
                batch["key"].take(doc_indices),
                seeds,
                *(col.astype(np.int32) for col in location_cols),
            ]
            yield pa.record_batch(
                columns, names=["key", "seed", "position", "before", "after"]
            )

    def _anchors(self, words: list[bytes]) -> np.ndarray:
        if len(words) < self.min_words:
            return np.empty((4, 0), np.int64)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        powers = np.cumprod(np.full(self.seed_words, _HASH_MULTIPLIER))
        seeds = np.correlate(hashes, powers).view(np.int64)
        windows = sliding_window_view(seeds, self.seeds_per_window)
        offsets = [
            windows[start : start + _WINDOWS_PER_BATCH].argmin(axis=1)
            for start in range(0, len(windows), _WINDOWS_PER_BATCH)
        ]
        minimizer_positions = np.concatenate(offsets) + np.arange(len(windows))
        position, first_window, window_count = np.unique(
            minimizer_positions, return_index=True, return_counts=True
        )
        after = first_window + window_count - 1 + self.min_words - position
        return np.stack([seeds[position], position, position - first_window, after])

    def cut_suffixes(self, batches: Batches) -> Batches:
        for batch in split_batches_by_text_size(batches):
            anchors = pa.RecordBatch.from_struct_array(batch["anchors"].flatten())
            doc_indices = pc.list_parent_indices(batch["anchors"])
            words = [text.split() for text in to_utf8_bytes(batch["text"])]
            location_cols = (
                doc_indices,
                anchors["position"],
                anchors["before"],
                anchors["after"],
            )
            leads, suffixes = [], []
            for doc_idx, pos, before, after in zip(
                *(col.to_pylist() for col in location_cols), strict=True
            ):
                # Terminate every word with a space so that bytewise sorting keeps equal words adjacent.
                leads.append(
                    b" ".join([*reversed(words[doc_idx][pos - before : pos]), b""])
                )
                suffixes.append(b" ".join([*words[doc_idx][pos : pos + after], b""]))
            yield pa.record_batch(
                {
                    "key": batch["key"].take(doc_indices),
                    **{
                        name: anchors[name]
                        for name in ("seed", "parts", "position", "before")
                    },
                    "lead": pa.array(leads, pa.string()),
                    "suffix": pa.array(suffixes, pa.string()),
                }
            )

    def compare(self, batches: Batches) -> Batches:
        for batch, bounds in align_batches_to_groups(
            batches, make_key_change_detector("seed", "part")
        ):
            class_ids = self._window_classes(batch, bounds)
            row_idx, shift = np.nonzero(class_ids >= 0)
            window_id = class_ids[row_idx, shift] * self.seeds_per_window + shift
            start = batch["position"].to_numpy()[row_idx] - shift
            rank = _rank_by_corpus_order(batch)[row_idx]
            min_rank = np.full(class_ids.size, len(batch))
            np.minimum.at(min_rank, window_id, rank)
            is_copy = rank > min_rank[window_id]
            is_repeated = np.bincount(window_id)[window_id] > 1
            yield self._stretches(
                batch, row_idx[is_repeated], start[is_repeated], copied=False
            )
            yield self._stretches(batch, row_idx[is_copy], start[is_copy], copied=True)
            needs_cross_part_check = ~is_copy & (batch["parts"].to_numpy()[row_idx] > 1)
            yield self._hashed_windows(
                batch, row_idx[needs_cross_part_check], start[needs_cross_part_check]
            )

    def _window_classes(self, batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
        """Return the equivalence class id of the window starting ``shift`` words before each anchor.

        The result has one row per anchor and one column per shift. Within a column, identical
        windows share an id. The id is -1 if the anchor has no window at that shift.
        """
        suffix_ids = _encode_word_ids(batch["suffix"], self.min_words)
        lead_ids = _encode_word_ids(batch["lead"], self.seeds_per_window)
        before = batch["before"].to_numpy()
        after = (suffix_ids > 0).sum(axis=1)
        prefix_mask = np.logical_and.accumulate(
            (suffix_ids[1:] == suffix_ids[:-1]) & (suffix_ids[1:] > 0), axis=1
        )
        lcp = np.append(0, prefix_mask.sum(axis=1))
        lcp[bounds[:-1]] = 0
        class_ids = np.empty((len(batch), self.seeds_per_window), np.int64)
        left_class = np.zeros(len(batch), np.int64)
        for shift in range(self.seeds_per_window):
            right_class = np.cumsum(lcp < self.min_words - shift)
            has_window = (before >= shift) & (after >= self.min_words - shift)
            class_ids[:, shift] = np.where(
                has_window, _factorize_pairs(left_class, right_class), -1
            )
            left_class = _factorize_pairs(left_class, lead_ids[:, shift])
        return class_ids

    def _stretches(
        self,
        batch: pa.RecordBatch,
        row_idx: np.ndarray,
        start: np.ndarray,
        copied: bool,
    ) -> pa.RecordBatch:
        """Merge each anchor's windows into one range. They all overlap, so the outermost two suffice."""
        row_idx, rightmost, count = np.unique(
            row_idx, return_index=True, return_counts=True
        )
        range_start = start[rightmost + count - 1]
        range_end = start[rightmost] + self.min_words
        return _build_match_batch(
            batch["key"].take(row_idx),
            range_start,
            range_end,
            copied,
            [None] * len(row_idx),
        )

    def _hashed_windows(
        self, batch: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray
    ) -> pa.RecordBatch:
        leads = to_utf8_bytes(batch["lead"])
        suffixes = to_utf8_bytes(batch["suffix"])
        words = {
            i: leads[i].split()[::-1] + suffixes[i].split()
            for i in set(row_idx.tolist())
        }
        offsets = (
            start - (batch["position"].to_numpy() - batch["before"].to_numpy())[row_idx]
        )
        hashes = [
            xxhash.xxh3_128_digest(
                b" ".join(words[i][offset : offset + self.min_words])
            )
            for i, offset in zip(row_idx.tolist(), offsets.tolist(), strict=True)
        ]
        return _build_match_batch(
            batch["key"].take(row_idx), start, start + self.min_words, False, hashes
        )


def _find_repeated_ranges(
    docs: DataFrame, matcher: _SparseSuffixMatcher, part_rows: int
) -> DataFrame:
    """Return ``(key, start, end, copied)`` for each repeated word range. Ranges may overlap."""
    texts = select_keyed_texts(docs)
    anchors = materialize_with_stats(texts.mapInArrow(matcher.anchor, _ANCHORS_SCHEMA))
    num_parts = ceil(F.col("count") / part_rows).cast("int").alias("parts")
    repeated_seeds = materialize_with_stats(
        anchors.groupBy("seed").count().where("count > 1").select("seed", num_parts)
    )
    anchor_struct = struct("seed", "parts", "position", "before", "after")
    anchors_by_key = (
        salted_lookup(anchors, repeated_seeds, ["seed"], "inner")
        .repartition("key")
        .groupBy("key")
    )
    # A sort-merge join sorts both sides by key, which the deduplication below needs anyway.
    texts_with_anchors = texts.join(
        anchors_by_key.agg(collect_set(anchor_struct).alias("anchors")).hint("merge"),
        "key",
    )
    row_num = row_number().over(Window.partitionBy("key").orderBy("key"))
    matches = materialize_with_stats(
        texts_with_anchors.withColumn("copy", row_num)
        .where("copy = 1")
        .mapInArrow(matcher.cut_suffixes, _SUFFIXES_SCHEMA)
        .withColumn("part", pmod(xxhash64("key", "position"), F.col("parts")))
        .repartition("seed", "part")
        .sortWithinPartitions("seed", "part", "suffix")
        .mapInArrow(matcher.compare, _MATCHES_SCHEMA)
    )
    # Each part emits a hash only once, so a window partition has at most one row per part.
    hash_window_spec = Window.partitionBy("window_hash").orderBy("key", "start")
    cross_part_matches = (
        matches.where("window_hash IS NOT NULL")
        .withColumn("copied", row_number().over(hash_window_spec) > 1)
        .withColumn("next", lead("start").over(hash_window_spec))
        .where("copied OR next IS NOT NULL")
    )
    return matches.where("window_hash IS NULL").unionByName(
        cross_part_matches.drop("next")
    )


def _collect_ranges(condition: str = "true") -> Column:
    return collect_set(when(expr(condition), array("start", "end")))


def _encode_word_ids(texts: pa.Array, width: int) -> np.ndarray:
    """Dictionary-encode each text as a zero-padded row of positive word ids."""
    words = pc.split_pattern(texts, " ")
    flat_words = words.flatten()
    word_ids = (
        flat_words.filter(pc.not_equal(flat_words, ""))
        .dictionary_encode()
        .indices.to_numpy()
        + 1
    )
    matrix = np.zeros((len(texts), width), np.int32)
    matrix[np.arange(width) < words.value_lengths().to_numpy()[:, None] - 1] = word_ids
    return matrix


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.unique(left << 32 | right, return_inverse=True)[1]


def _rank_by_corpus_order(batch: pa.RecordBatch) -> np.ndarray:
    """Rank each suffix by document key and position, matching Spark's sort order."""
    locations = pa.RecordBatch.from_struct_array(batch["key"]).append_column(
        "at", batch["position"]
    )
    sort_keys = [(name, "ascending") for name in locations.column_names]
    return np.argsort(
        pc.sort_indices(locations, sort_keys, null_placement="at_start").to_numpy()
    )


def _build_match_batch(
    keys: pa.Array,
    start: np.ndarray,
    end: np.ndarray,
    copied: bool,
    hashes: list[bytes | None],
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": keys,
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
            "copied": np.full(len(start), copied),
            "window_hash": pa.array(hashes, pa.binary()),
        }
    )


def _merge_ranges(ranges: list[list[int]]) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent ranges."""
    if not ranges:
        return
    (merged_start, merged_end), *remaining = sorted(ranges)
    for start, end in remaining:
        if start > merged_end:
            yield merged_start, merged_end
            merged_start = start
        merged_end = max(merged_end, end)
    yield merged_start, merged_end


def _build_passages(batches: Batches) -> Batches:
    fields = {"doc_id": pa.int64()} | dict.fromkeys(
        ("first_word", "n_words", "copied_words"), pa.int32()
    )
    for batch in batches:
        passages = []
        for doc_id, repeated_ranges, copied_ranges in zip(*batch.columns, strict=True):
            merged_ranges = list(_merge_ranges(repeated_ranges.as_py()))
            is_copy = np.zeros(merged_ranges[-1][1], bool)
            for start, end in _merge_ranges(copied_ranges.as_py()):
                is_copy[start:end] = True
            passages += [
                (doc_id.as_py(), start, end - start, is_copy[start:end].sum())
                for start, end in merged_ranges
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(passages, pa.struct(fields)))


def _remove_word_ranges(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    def remove_ranges(text: str, ranges: list[list[int]]) -> str:
        word_starts = [match.start() for match in re.finditer(WORD_PATTERN, text)] + [
            len(text)
        ]
        boundaries = [
            0,
            *(
                word_starts[i]
                for word_range in _merge_ranges(ranges)
                for i in word_range
            ),
            len(text),
        ]
        return "".join(
            text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )

    rows = (
        (text.as_py(), ranges.as_py()) for text, ranges in zip(texts, cuts, strict=True)
    )
    cleaned_texts = (
        remove_ranges(text, ranges) if ranges else text for text, ranges in rows
    )
    return pa.array(cleaned_texts, pa.string())
