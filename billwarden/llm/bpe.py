"""Byte-level BPE encoding and decoding using a lookup table of distinct words.

Spark splits the texts into words. Each distinct word is tokenized once, and its token ids are
joined back to the word's positions. Decoding joins token ids to their bytes in the vocabulary.

Shuffling every word of a corpus would move many times its size, and stop words would be hot keys.
The most frequent words, up to a fixed byte budget, therefore use a broadcast join. Only occurrences
of the remaining words, a few percent of the total, are shuffled.
"""

import json
import re
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from tokenizers import Tokenizer

from billwarden.llm.batches import Batches, align_batches_to_groups
from billwarden.llm.documents import (
    pack_doc_struct,
    select_keyed_texts,
    unpack_doc_struct,
)
from billwarden.scaling.joins import SORT_MERGE_HINT
from billwarden.services.shipping import register_pickle_by_value
from billwarden.sources.storage import materialize_with_stats, scratch_table

register_pickle_by_value(__name__)

# Per-row overhead of a broadcast hash table, excluding the word and its token ids.
_ROW_OVERHEAD_BYTES = 80
# Sample size for estimating word frequencies. It only affects which join strategy a word uses.
_SAMPLE_DOCUMENTS = 30_000
# Sending a row to Python costs as much as dozens of joins, so each row holds a chunk of positions
# (a "strip"). Larger chunks would make the generated code too long for the JVM to compile.
_CHUNK_SIZE = 16

_PACKED_ID = np.dtype("<i4")
# Placeholder for a rare word among the packed token ids of the common words.
_MISSING_ID_SENTINEL = np.array(-1, _PACKED_ID)

# Special tokens must start with punctuation and contain no whitespace, so no word ends inside one.
_SPECIAL_TOKEN = re.compile(r"[^\w\s]\S*")


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer, built from a ``tokenizers`` library JSON ``definition``."""

    definition: str
    special_tokens: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a tokenizer. Only the driver needs the file; its contents ship with the tasks."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _supports_word_level_encoding(config):
            raise ValueError(
                f"{path} is not a byte-level BPE that encodes each word on its own"
            )
        return cls(
            definition, tuple(token["content"] for token in config["added_tokens"])
        )

    def words(self, text: Column | str) -> Column:
        """Split text into words, only at boundaries where the tokenizer is guaranteed to split.

        A word is a run of letters, or otherwise everything up to the next whitespace, which the
        tokenizer splits further. This holds even for letters newer than the JVM's Unicode tables.
        Empty text yields one empty word.
        """
        space_before_special = "".join(
            rf"\s++(?=\Q{token}\E)|" for token in self.special_tokens
        )
        pattern = rf"(?U) ?\p{{L}}++(?!\p{{Cn}})| ?\S++|{space_before_special}\s+(?!\S)|\s|\A\z"
        return regexp_extract_all(text, lit(pattern), 0)

    def word_table(self, words_df: DataFrame) -> DataFrame:
        """Build a lookup table from each distinct ``word`` to its token ``ids``."""
        encode_fn = partial(_encode_words, definition=self.definition)
        return (
            words_df.select("word")
            .distinct()
            .mapInArrow(encode_fn, "word string, ids array<int>")
        )

    def encode(
        self, docs_df: DataFrame, broadcast_bytes: int = 48 << 20, packed: bool = False
    ) -> DataFrame:
        """Tokenize every row into ``(doc_id, n_tokens, ids)``, keeping duplicates and null doc ids.

        The full text is encoded without truncation, padding or added special tokens. A special
        token that appears literally in the text maps to its id. Null and empty texts produce no
        tokens. Other columns are ignored, and ``broadcast_bytes`` never changes the result.

        If ``packed`` is true, an extra ``packed`` column holds the ids as little-endian 32-bit
        integers, the format used by training shards.
        """
        texts_df = select_keyed_texts(docs_df)
        words = self.words("text")
        sample_df = texts_df.sample(
            _SAMPLE_DOCUMENTS / max(docs_df.count(), _SAMPLE_DOCUMENTS), seed=0
        )
        sample_words_df = sample_df.select(explode(words).alias("word"))
        with scratch_table(sample_words_df.groupBy("word").count()) as counts_df:
            common_df = materialize_with_stats(
                self._common_words(counts_df, broadcast_bytes)
            )

        occurrences_df = texts_df.select(
            "key", posexplode(words).alias("position", "word")
        )
        ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
        with scratch_table(
            occurrences_df.join(broadcast(common_df), "word", "left_anti")
        ) as rare_df:
            rare_ids_df = materialize_with_stats(
                rare_df.join(self.word_table(rare_df).hint(SORT_MERGE_HINT), "word")
                .repartition("key")
                .groupBy("key")
                .agg(
                    flatten(ordered_ids).alias("ids"),
                    transform(ordered_ids, size).alias("sizes"),
                )
            )

        joined_df = texts_df.join(rare_ids_df, "key", "left").withColumn(
            "elements", words
        )
        # Padding slots in a document's last chunk also get the sentinel, but expand to zero ids.
        padding = array_repeat(lit(0), pmod(-size("elements"), lit(_CHUNK_SIZE)))
        joined_df = joined_df.withColumn(
            "sizes", concat(coalesce("sizes", array()), padding)
        )
        # Use empty arrays instead of nulls: the Arrow writer is very slow on long runs of nulls.
        rare_cols = (
            coalesce(_value_if_first_chunk(c), array()).alias(c)
            for c in ("ids", "sizes")
        )
        chunks_df = _broadcast_join_elements(
            joined_df, common_df, missing=_MISSING_ID_SENTINEL.tobytes()
        )
        chunks_df = chunks_df.select("key.doc_id", "strip", "values", *rare_cols)
        schema = (
            "doc_id bigint, n_tokens bigint, ids array<int>"
            + ", packed binary" * packed
        )
        return chunks_df.mapInArrow(partial(_assemble_token_ids, packed=packed), schema)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each row's ``ids`` into ``text``, dropping ``ids`` and any existing ``text``.

        Special tokens are kept in the output. Null and unknown ids are skipped, and a null array
        decodes to an empty string. Invalid UTF-8 bytes become the replacement character.
        """
        docs_df = pack_doc_struct(
            encoded_df.withColumn("text", lit("")), elements=coalesce("ids", array())
        )
        docs_df = docs_df.withColumn("doc", col("doc").dropFields("ids"))
        vocab_df = materialize_with_stats(self.pieces(encoded_df.sparkSession))
        chunks_df = _broadcast_join_elements(docs_df, vocab_df, missing=b"")
        chunks_df = chunks_df.select(
            "strip", "values", _value_if_first_chunk("doc").alias("doc")
        )
        schema = chunks_df.select("doc", lit("").alias("text")).schema
        return unpack_doc_struct(
            chunks_df.mapInArrow(_assemble_decoded_texts, schema), text=col("text")
        )

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as ``(id, piece)`` rows, where ``piece`` is the token's bytes."""
        emit_fn = partial(_emit_vocabulary, definition=self.definition)
        return spark.range(1, numPartitions=1).mapInArrow(
            emit_fn, "id int, piece binary"
        )

    def _common_words(self, counts_df: DataFrame, budget_bytes: int) -> DataFrame:
        """Return the most frequent words that fit the budget, with their ``packed`` token ids."""
        # Sort by frequency so that most lookups hit the CPU cache.
        words_df = (
            _select_most_frequent_words(counts_df, budget_bytes)
            .orderBy(desc("count"), "word")
            .select("word")
        )
        encode_fn = partial(_encode_and_pack_words, definition=self.definition)
        return words_df.mapInArrow(encode_fn, "word string, packed binary")


def _emit_vocabulary(batches: Batches, definition: str) -> Batches:
    char_to_byte = _build_byte_alphabet()
    vocabulary = Tokenizer.from_str(definition).get_vocab()
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocabulary
    ]
    for _ in batches:
        yield pa.record_batch(
            {"id": pa.array(vocabulary.values(), pa.int32()), "piece": pieces}
        )


def _encode_words(batches: Batches, definition: str) -> Batches:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for batch in batches:
        words = batch["word"].to_pylist()
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        ids = pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))
        yield batch.append_column("ids", ids)


def _encode_and_pack_words(batches: Batches, definition: str) -> Batches:
    for batch in _encode_words(batches, definition):
        yield pa.record_batch(
            {"word": batch["word"], "packed": _pack_ids(batch["ids"])}
        )


def _pack_ids(id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.values.to_numpy().astype(_PACKED_ID, copy=False)
    offsets = id_lists.offsets.to_numpy() * _PACKED_ID.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)


def _supports_word_level_encoding(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        model["type"] == "BPE"
        and not model.get("dropout")
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            _SPECIAL_TOKEN.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _build_byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible bytes keep their code point; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _select_most_frequent_words(counts_df: DataFrame, budget_bytes: int) -> DataFrame:
    """Select the most frequent words that fit in ``budget_bytes``, even at one token per byte."""
    row_bytes = _ROW_OVERHEAD_BYTES + 6 * octet_length("word").cast("bigint")
    # A histogram of at most a few thousand buckets. The hash splits up words with similar counts.
    bucket = 16 * floor(4 * log2("count")) + pmod(F.hash("word"), lit(16))
    for bucket_id, bucket_bytes in sorted(
        counts_df.groupBy(bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        if (budget_bytes := budget_bytes - bucket_bytes) < 0:
            return counts_df.where(bucket > bucket_id)
    return counts_df


def _broadcast_join_elements(
    df: DataFrame, lookup_df: DataFrame, missing: bytes
) -> DataFrame:
    """Broadcast join each item in ``elements`` to a two-column ``(key, bytes)`` lookup table.

    Each row is exploded into one or more chunks, indexed by ``strip``, whose ``values`` column
    concatenates the lookup results. Unmatched elements and padding in the last chunk get
    ``missing``.
    """
    last_chunk = greatest(ceil(size("elements") / _CHUNK_SIZE).cast("int") - 1, lit(0))
    chunks_df = df.withColumn("strip", explode(sequence(lit(0), last_chunk)))
    chunk_start = col("strip") * _CHUNK_SIZE
    values = []
    for slot in range(_CHUNK_SIZE):
        slot_lookup_df = broadcast(lookup_df).toDF(f"key{slot}", f"value{slot}")
        chunks_df = chunks_df.join(
            slot_lookup_df,
            get("elements", chunk_start + slot) == col(f"key{slot}"),
            "left",
        )
        values.append(coalesce(f"value{slot}", lit(missing)))
    return chunks_df.withColumn("values", concat(*values))


def _value_if_first_chunk(column: str) -> Column:
    return when(col("strip") == 0, col(column))


def _is_first_chunk(strips: pa.RecordBatch) -> np.ndarray:
    """Flag each document's first chunk, checking that the broadcast join preserved chunk order."""
    chunk_indices = strips["strip"].to_numpy()
    if ((chunk_indices[1:] != chunk_indices[:-1] + 1) & (chunk_indices[1:] != 0)).any():
        raise RuntimeError("the strips of a document were separated")
    return chunk_indices == 0


def _assemble_token_ids(batches: Batches, packed: bool) -> Batches:
    """Concatenate each document's token ids, replacing sentinels with the rare words' ids."""
    for chunks, offsets in align_batches_to_groups(batches, _is_first_chunk):
        packed_docs = _concat_chunk_values(chunks, offsets)
        common_ids = np.frombuffer(b"".join(packed_docs), _PACKED_ID)
        sentinel_indices = np.flatnonzero(common_ids == _MISSING_ID_SENTINEL)
        sizes = chunks["sizes"].flatten().to_numpy()
        merged_ids = np.insert(
            common_ids, sentinel_indices.repeat(sizes), chunks["ids"].flatten()
        )
        doc_offsets = np.cumsum([0, *map(len, packed_docs)]) // _PACKED_ID.itemsize
        offset_shifts = np.append(0, np.cumsum(sizes - 1))[
            np.searchsorted(sentinel_indices, doc_offsets)
        ]
        ids = pa.ListArray.from_arrays(
            doc_offsets + offset_shifts, merged_ids[merged_ids != _MISSING_ID_SENTINEL]
        )
        columns = {
            "doc_id": chunks["doc_id"].take(offsets[:-1]),
            "n_tokens": np.diff(doc_offsets + offset_shifts),
            "ids": ids,
        }
        yield pa.record_batch(columns | ({"packed": _pack_ids(ids)} if packed else {}))


def _assemble_decoded_texts(batches: Batches) -> Batches:
    for chunks, offsets in align_batches_to_groups(batches, _is_first_chunk):
        texts = [
            text.decode(errors="replace")
            for text in _concat_chunk_values(chunks, offsets)
        ]
        yield pa.record_batch({"doc": chunks["doc"].take(offsets[:-1]), "text": texts})


def _concat_chunk_values(strips: pa.RecordBatch, offsets: np.ndarray) -> list[bytes]:
    """Concatenate the ``values`` of each document's chunks."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, strips["values"]), b""
    ).to_pylist()
