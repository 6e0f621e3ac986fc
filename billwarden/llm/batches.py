"""Helpers for re-batching a task's Arrow record batches to bound memory usage."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from billwarden.services.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 1 << 20


def split_batches_by_text_size(batches: Batches, column: str = "text") -> Batches:
    """Split batches into slices of about 1 MiB of text. Individual values are never split."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        _, starts, counts = np.unique(
            np.cumsum(byte_lengths) // _SLICE_BYTES,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts, strict=True):
            yield batch.slice(start, count)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow string array to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_pylist()


def align_batches_to_groups(
    batches: Batches, is_group_start: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield ``(batch, group_offsets)`` pairs, with no group of consecutive rows spanning batches.

    Only the trailing incomplete group is buffered, so a task never loads its whole partition.
    """

    def concat_with_offsets(
        slices: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(slices)
        return combined, np.append(
            np.flatnonzero(is_group_start(combined)), combined.num_rows
        )

    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        # Skip the first row: whether it starts a group may depend on the previous batch.
        group_starts = np.flatnonzero(is_group_start(batch)[1:]) + 1
        if group_starts.size:
            yield concat_with_offsets([*buffered, batch.slice(0, group_starts[-1])])
            buffered = []
            batch = batch.slice(group_starts[-1])
        buffered.append(batch)
    if buffered:
        yield concat_with_offsets(buffered)


def make_key_change_detector(*columns: str) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Build an ``align_batches_to_groups`` predicate that flags changes in numeric key columns."""

    def is_group_start(batch: pa.RecordBatch) -> np.ndarray:
        keys = np.stack([batch[name].to_numpy() for name in columns])
        return np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))

    return is_group_start
