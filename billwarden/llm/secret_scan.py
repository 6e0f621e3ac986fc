"""Incrementally scan every version of every document for credentials.

A *blob* is a text identified by its SHA-256, and each rule is versioned by a hash of its definition.
A ledger records which (blob, rule version) pairs have been scanned, along with their findings. Each
run scans only the missing pairs: new blobs with all rules, and existing blobs with the rules that
have changed. The findings are then joined back to every path that contains the blob.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from billwarden.llm.batches import Batches, split_batches_by_text_size
from billwarden.llm.documents import pack_doc_struct, text_or_empty, unpack_doc_struct
from billwarden.scaling.joins import salted_lookup
from billwarden.services.shipping import register_pickle_by_value
from billwarden.sources.storage import materialize_with_stats, scratch_scope
from billwarden.sources.stores import ParquetTable

register_pickle_by_value(__name__)

REDACTION_MASK = "[REDACTED]"

_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"
# Matches the stored type, so the join key needs no cast and its partitioning is preserved.
_LOCATION_TYPE = "struct<blob: binary, locator: int>"
_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class SecretRule:
    """Detects one ``kind`` of secret as the leftmost non-overlapping matches of a regex.

    A match is dropped if its last capture group (or the whole match, if there are no groups) is
    shorter than ``min_length``.
    """

    kind: str
    pattern: str
    min_length: int = 1

    @property
    def version(self) -> str:
        """Identifier that changes whenever the rule definition changes."""
        definition = f"{self.min_length} {self.pattern}".encode()
        return f"{self.kind}@{hashlib.sha256(definition).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end of each match, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[match.lastindex or 0]) >= self.min_length:
                yield match.span()


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credentials identified by their published format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{16,})*+"
        r"(?:\s*+[A-Za-z0-9+/=]*+\s*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/=-]{20,}"),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]++@"),
)


@dataclass(frozen=True)
class BlobLedger:
    """Ledger of scanned blobs, stored under ``path``. Concurrent writers are not supported.

    Its methods take document versions: rows with a ``text`` column and the ``locators`` columns,
    which identify the document's location and revision. Null text is treated as empty. Duplicate
    rows and null locators are allowed.
    """

    spark: SparkSession
    path: str
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES
    locators: Sequence[str] = ("doc_id",)

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the ``rules`` applied and their ``findings``."""
        return ParquetTable(self.spark, self.path, _LEDGER_SCHEMA).read()

    def update(self, docs: DataFrame) -> int:
        """Scan pending blobs, append the results atomically, and return the number of blobs scanned."""
        # Scan each blob at one location only. Joining on the location keeps its duplicates from
        # creating a hot key.
        location = struct(_content_hash(), F.hash(*self.locators)).cast(_LOCATION_TYPE)
        texts = docs.select(location.alias("place"), text_or_empty().alias("text"))
        scan_fn = partial(
            _scan_batches, rules={rule.version: rule for rule in self.rules}
        )
        with scratch_scope(self.spark):
            pending = materialize_with_stats(self._pending(texts.select("place.*")))
            if pending_count := pending.count():
                row_num = row_number().over(
                    Window.partitionBy("place").orderBy("place")
                )
                deduplicated = (
                    texts.join(pending, "place")
                    .withColumn("copy", row_num)
                    .where("copy = 1")
                )
                scanned = deduplicated.select("place.blob", "rules", "text").mapInArrow(
                    scan_fn, _LEDGER_SCHEMA
                )
                ParquetTable(self.spark, self.path, _LEDGER_SCHEMA).append(scanned)
        return pending_count

    def scan(self, docs: DataFrame) -> DataFrame:
        """Update the ledger and return every row with a ``spans`` column, replacing any existing one.

        Spans are ``(kind, start, end)`` in code points, sorted by start and then by rule order.
        """
        return unpack_doc_struct(self._with_spans(docs), spans=col("spans"))

    def redact(self, docs: DataFrame, mask: str = REDACTION_MASK) -> DataFrame:
        """Update the ledger and return every row with its secrets replaced by ``mask``.

        Overlapping spans share one mask. Null texts and texts without secrets are unchanged.
        """
        redact_udf = arrow_udf(
            lambda texts, spans: _redact_spans(texts, spans, mask), "string"
        )
        text_with_secrets = when(size("spans") > 0, col("doc.text"))
        redacted_text = coalesce(redact_udf(text_with_secrets, "spans"), "doc.text")
        return unpack_doc_struct(self._with_spans(docs), text=redacted_text)

    def _pending(self, locations: DataFrame) -> DataFrame:
        """Return one location (``place``) and the pending ``rules`` for each blob that needs a scan."""
        blobs = materialize_with_stats(
            locations.groupBy("blob").agg(F.min("locator").alias("locator"))
        )
        existing_entries = self.entries().join(blobs, "blob", "left_semi")
        applied_rules = existing_entries.groupBy("blob").agg(
            flatten(collect_set("rules")).alias("seen")
        )
        pending_rules = array_except(
            self._each_rule("version"), coalesce("seen", array())
        )
        return (
            blobs.join(applied_rules, "blob", "left")
            .select(
                struct("blob", "locator").alias("place"), pending_rules.alias("rules")
            )
            .where(size("rules") > 0)
        )

    def _with_spans(self, docs: DataFrame) -> DataFrame:
        self.update(docs)
        # Findings from outdated rule versions stay in the ledger but are not reported.
        rule_rank = array_position(self._each_rule("version"), col("rule")).cast("int")
        current_findings = (
            self.entries().select("blob", inline("findings")).where(rule_rank > 0)
        )
        sorted_findings = sort_array(
            collect_set(struct("start", rule_rank.alias("rank"), "end"))
        )

        def to_span(finding: Column) -> Column:
            kind = element_at(self._each_rule("kind"), finding["rank"]).alias("kind")
            return struct(
                kind, finding["start"].alias("start"), finding["end"].alias("end")
            )

        spans_by_blob = materialize_with_stats(
            current_findings.groupBy("blob").agg(
                transform(sorted_findings, to_span).alias("spans")
            )
        )
        packed_docs = pack_doc_struct(
            docs, locator=F.hash(*self.locators), blob=_content_hash()
        )
        joined = salted_lookup(packed_docs, spans_by_blob, ["blob"])
        return joined.withColumn("spans", coalesce("spans", array()))

    def _each_rule(self, attribute: str) -> Column:
        return lit([getattr(rule, attribute) for rule in self.rules]).cast(
            "array<string>"
        )


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _scan_batches(batches: Batches, rules: Mapping[str, SecretRule]) -> Batches:
    for batch in split_batches_by_text_size(batches):
        rows = zip(batch["rules"].to_pylist(), batch["text"].to_pylist(), strict=True)
        findings = [
            [
                (version, *span)
                for version in rule_versions
                for span in rules[version].spans(text)
            ]
            for rule_versions, text in rows
        ]
        yield batch.drop_columns("text").append_column(
            "findings", pa.array(findings, _FINDINGS_TYPE)
        )


def _redact_spans(texts: pa.Array, spans: pa.Array, mask: str) -> pa.Array:
    def split_around_spans(text: str, text_spans: list[dict]) -> Iterator[str]:
        offset = 0
        for span in text_spans:
            if span["start"] >= offset:
                yield text[offset : span["start"]]
            offset = max(offset, span["end"])
        yield text[offset:]

    rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            text and mask.join(split_around_spans(text, text_spans))
            for text, text_spans in rows
        ],
        pa.string(),
    )
