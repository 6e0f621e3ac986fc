"""Incrementally maintain token totals by source, language and tokenizer version.

A ledger stores signed deltas. An insert adds a document's counts, a delete adds their negation, and
an update does both. Because the totals are additive, each batch only applies its own entries and no
text is tokenized twice. A batch's entries, totals and id are committed atomically.
"""

import base64
import hashlib
import posixpath
import re
from collections.abc import Callable, Sized
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from billwarden.llm.batches import Batches, split_batches_by_text_size
from billwarden.llm.documents import text_or_empty
from billwarden.services.shipping import register_pickle_by_value
from billwarden.sources.storage import (
    escape_glob,
    glob_paths,
    materialize_with_stats,
    scratch_scope,
    touch,
)
from billwarden.sources.versions import list_committed_versions, publish

register_pickle_by_value(__name__)

# Pre-tokenization regex for the byte-level vocabularies in ``.tiktoken`` rank files.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s"
)
# The regex above overflows the stack on a very long whitespace run, unless the run ends the text.
_SAFE_LENGTH = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]{100,}")

_GROUP_COLUMNS = ("source", "lang", "tokenizer")
_METRIC_COLUMNS = ("n_docs", "n_tokens", "n_bytes")
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint, n_bytes bigint"
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a ``.json``, ``.tiktoken`` or SentencePiece ``.model`` vocabulary file."""

    file_name: str
    content: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a vocabulary. The file is only needed on the driver; its content ships with the tasks."""
        if Path(path).suffix not in (".json", ".tiktoken", ".model"):
            raise ValueError(f"{path} is of no known kind of vocabulary file")
        return cls(Path(path).name, Path(path).read_bytes())

    @property
    def version(self) -> str:
        """Identifier that changes with the vocabulary, so incompatible counts are never summed."""
        return f"{self.file_name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def count(self, docs: DataFrame) -> DataFrame:
        """Return a positive ledger entry for each ``(doc_id, source, lang, text)`` row.

        Null text is treated as empty, and special tokens are encoded as ordinary text. Other columns
        are ignored.
        """
        entries = docs.select(
            col("doc_id").cast("bigint"),
            col("source").cast("string"),
            col("lang").cast("string"),
            lit(self.version).alias("tokenizer"),
            lit(1).cast("bigint").alias("n_docs"),
            text_or_empty().alias("text"),
            octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        )
        count_fn = partial(
            _count_tokens, file_name=self.file_name, content=self.content
        )
        return entries.mapInArrow(count_fn, _ENTRIES_SCHEMA)


@dataclass(frozen=True)
class TokenLedger:
    """Ledger of token counts, stored under ``path``. Concurrent writers are not supported.

    Every ``fold_every`` batches, the ledger is compacted into a snapshot of per-document balances,
    so later batches do not need to read the earlier entries.
    """

    spark: SparkSession
    path: str
    fold_every: int = 20

    def totals(self) -> DataFrame:
        """Return the last committed document, token and byte totals per source, language and tokenizer.

        A null source or language forms its own group. Groups with no documents are omitted.
        """
        latest = list_committed_versions(self.spark, self.path)[-1:]
        return self._read(_TOTALS_SCHEMA, [f"{version}/totals" for version in latest])

    def commit(
        self,
        batch_id: str | int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return True if applied, or False if its id was already committed.

        First, each ``doc_id`` in ``deleted`` is removed for all tokenizers; unknown ids are ignored.
        Then the ``counts`` from a ``TokenCounter`` are upserted by document and tokenizer. Rows that
        share an id within a batch are all counted. Rows with a null id are counted too, but can
        never be updated or deleted.
        """
        marker = f"batch-{hashlib.sha256(str(batch_id).encode()).hexdigest()}"
        if self._committed(marker):
            return False
        empty_df = self._read(_ENTRIES_SCHEMA, [])
        with scratch_scope(self.spark):
            upserts = (
                empty_df
                if counts is None
                else materialize_with_stats(counts.select(empty_df.columns))
            )
            deleted_ids = (empty_df if deleted is None else deleted).select("doc_id")
            entries = upserts.unionByName(self._reversals(upserts, deleted_ids))
            publish(
                self.spark,
                self.path,
                partial(self._write, entries=entries, marker=marker),
            )
        return True

    def _reversals(self, upserts: DataFrame, deleted: DataFrame) -> DataFrame:
        """Return entries that negate the current balances of the upserted and deleted documents."""
        # Deletes get a null tokenizer, which matches all tokenizers.
        affected_keys = upserts.select("doc_id", "tokenizer").unionByName(
            deleted, allowMissingColumns=True
        )
        affected_keys = affected_keys.toDF("touched_id", "touched_tokenizer").distinct()
        join_condition = (col("doc_id") == col("touched_id")) & (
            col("tokenizer") == coalesce("touched_tokenizer", "tokenizer")
        )
        balances = _sum_entries(
            self._entries().join(affected_keys, join_condition, "left_semi"), "doc_id"
        )
        return balances.withColumns(
            {metric: -col(metric) for metric in _METRIC_COLUMNS}
        )

    def _write(self, version: str, entries: DataFrame, marker: str) -> None:
        entries.write.parquet(f"{version}/entries")
        entries = self._read(_ENTRIES_SCHEMA, [f"{version}/entries"])
        totals = _sum_entries(self.totals().unionByName(entries.drop("doc_id")))
        totals.write.parquet(f"{version}/totals")
        if (
            len(list_committed_versions(self.spark, self.path)) + 1
        ) % self.fold_every == 0:
            balances = _sum_entries(self._entries().unionByName(entries), "doc_id")
            balances.write.parquet(f"{version}/balances")
        touch(self.spark, f"{version}/{marker}")

    def _entries(self) -> DataFrame:
        """Read the latest balance snapshot and the entries of all later batches."""
        latest_snapshot = self._committed("balances")[-1:]
        delta_versions = [
            version
            for version in self._committed("entries")
            if [version] > latest_snapshot
        ]
        paths = [f"{v}/balances" for v in latest_snapshot] + [
            f"{v}/entries" for v in delta_versions
        ]
        return self._read(_ENTRIES_SCHEMA, paths)

    def _committed(self, name: str) -> list[str]:
        """List the committed versions that contain a file or directory called ``name``."""
        version_dirs = set(
            map(posixpath.dirname, glob_paths(self.spark, self.path, f"*/{name}"))
        )
        return sorted(
            version_dirs.intersection(list_committed_versions(self.spark, self.path))
        )

    def _read(self, schema: str, paths: list[str]) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*map(escape_glob, paths))
        return df if paths else df.limit(0)


def _sum_entries(entries: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS)
    return entries.groupBy(*keys, *_GROUP_COLUMNS).agg(*sums).where("n_docs != 0")


def _count_tokens(batches: Batches, file_name: str, content: bytes) -> Batches:
    encode = _load_encoder(file_name, content)
    for batch in split_batches_by_text_size(batches):
        counts = pa.array(
            [len(encode(text)) for text in batch["text"].to_pylist()], pa.int64()
        )
        yield batch.set_column(batch.column_names.index("text"), "n_tokens", counts)


def _load_encoder(file_name: str, content: bytes) -> Callable[[str], Sized]:
    if file_name.endswith(".model"):
        return SentencePieceProcessor(model_proto=content).encode
    if file_name.endswith(".tiktoken"):
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = Encoding(
            file_name,
            pat_str=RANK_FILE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return lambda text: list(
            chain.from_iterable(map(encoding.encode_ordinary, _parts(text)))
        )
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return partial(tokenizer.encode, add_special_tokens=False)


def _parts(text: str) -> list[str]:
    """Split a long text before the last character of each long whitespace run, as the tokenizer would."""
    whitespace_runs = (
        _LONG_WHITESPACE_PATTERN.finditer(text) if len(text) > _SAFE_LENGTH else ()
    )
    split_points = [
        match.end() - 1 for match in whitespace_runs if match.end() < len(text)
    ]
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]
