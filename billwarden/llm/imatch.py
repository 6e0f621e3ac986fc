"""I-Match document fingerprinting, implemented with DataFrame operations only.

The lexicon contains terms with mid-range inverse document frequency (IDF): stop words carry no
signal, and the rarest terms are typos and serial numbers. A signature is the hash of a document's
sorted, distinct lexicon terms. Changing a single term changes the signature, so a fingerprint also
includes signatures over random subsets of the lexicon. Smaller subsets tolerate larger edits.

Terms are represented as 64-bit hashes throughout.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    first,
    isnotnull,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from billwarden.llm.documents import text_or_empty
from billwarden.scaling.joins import SORT_MERGE_HINT
from billwarden.sources.storage import materialize_with_stats

_TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"

# Keep terms that occur in between 1 in 5 and 1 in 20,000 distinct texts.
IDF_BAND = (math.log(5), math.log(20_000))
# Each random draw samples one subset of the lexicon at each of these fractions.
SUBSET_FRACTIONS = (2 / 3, 1 / 4, 1 / 16, 1 / 64, 1 / 256, 1 / 1024)


@dataclass(frozen=True)
class Lexicon:
    """The ``term`` hashes used for fingerprinting, and the settings for sampling subsets of them.

    Uses a broadcast join if ``size`` is at most ``broadcast_terms``, otherwise a sort-merge join.
    """

    terms: DataFrame
    size: int
    draws: int = 8
    shares: Sequence[float] = SUBSET_FRACTIONS
    broadcast_terms: int = 1_000_000

    @classmethod
    def of(cls, docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> Self:
        """Build a lexicon of terms whose ``ln(texts / texts with the term)`` is in ``idf_band``.

        Duplicate texts count once. Terms are lowercased runs of letters and digits. Null text is
        treated as empty.
        """
        texts = docs.select(text_or_empty().alias("text"))
        idf = log(lit(texts.select(xxhash64("text")).distinct().count()) / col("count"))
        doc_freqs = (
            texts.distinct()
            .select(explode(_term_hashes()).alias("term"))
            .groupBy("term")
            .count()
        )
        terms = materialize_with_stats(
            doc_freqs.where(idf.between(*idf_band)).select("term")
        )
        return cls(terms, terms.count())

    def fingerprint(
        self,
        docs: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Return the ``keys``, ``carry`` columns, ``n_terms`` and ``fingerprint`` of each text.

        A fingerprint is a dot-separated list of signatures, with an empty entry for each subset
        that contains none of the text's terms. The first signature covers the full lexicon. It
        falls back to a hash of all the text's terms if none is in the lexicon, and to a hash of the
        raw text if there are no terms at all. Null text is treated as empty. Rows are deduplicated
        on keys and text using null-safe equality.
        """
        # Use a separate projection, or Spark would rehash the full text for every exploded term.
        texts = docs.select(
            xxhash64(text_or_empty()).alias("text_hash"),
            *(col(key).alias(f"key{i}") for i, key in enumerate(keys)),
            struct(lit(0).alias("_"), *carry).alias("carried"),
            _term_hashes().alias("terms"),
        )
        all_terms_hash = when(F.size("terms") > 0, xxhash64(sort_array("terms")))
        texts = texts.withColumn("fallback", coalesce(all_terms_hash, "text_hash"))
        exploded_df = texts.select(
            "*", posexplode_outer("terms").alias("place", "term")
        ).drop("terms")
        lexicon = self.terms.select(col("term").alias("known"))
        can_broadcast = self.size <= self.broadcast_terms
        lexicon = lexicon.hint("broadcast" if can_broadcast else SORT_MERGE_HINT)
        # Keep each text's first row even if its term is unmatched, so no document is dropped.
        is_first = coalesce("place", lit(0)) == 0
        doc_terms_df = (
            exploded_df.withColumn("carried", when(is_first, col("carried")))
            .join(lexicon, col("term") == col("known"), "left")
            .where(is_first | isnotnull("known"))
            .groupBy(exploded_df.columns[: len(keys) + 1])
            .agg(
                first("carried", ignorenulls=True).alias("carried"),
                first("fallback").alias("fallback"),
                sort_array(collect_set("known")).alias("terms"),
            )
        )
        return self._signed(doc_terms_df).select(
            *(col(f"key{i}").alias(key) for i, key in enumerate(keys)),
            *(col("carried")[name].alias(name) for name in carry),
            F.size("terms").alias("n_terms"),
            array_join("signatures", ".", "").alias("fingerprint"),
        )

    def _signed(self, df: DataFrame) -> DataFrame:
        """Add ``signatures``. A draw's subsets are nested, so each filters the previous one."""
        full_signature = coalesce(_compute_signature(col("terms")), F.hex("fallback"))
        subsets = array_repeat("terms", self.draws)
        df = df.withColumns({"signatures": array(full_signature), "subsets": subsets})
        for fraction in sorted(self.shares, reverse=True):
            df = df.withColumn("subsets", _subsample_terms(col("subsets"), fraction))
            signatures = concat("signatures", transform("subsets", _compute_signature))
            df = df.withColumn("signatures", signatures)
        return df


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching signatures, ignoring those empty on both sides."""
    matches = zip_with(
        split(left, r"\."),
        split(right, r"\."),
        lambda left_sig, right_sig: when(
            (left_sig != "") | (right_sig != ""), left_sig == right_sig
        ),
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        array_compact(matches)
    )


def _term_hashes() -> Column:
    words = regexp_extract_all(lower(text_or_empty()), lit(_TERM_PATTERN), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _subsample_terms(subsets: Column, fraction: float) -> Column:
    """Keep the terms whose per-draw hash falls in the lowest ``fraction`` of the hash range."""
    threshold = min(round(fraction * 2**64), 2**64 - 1) - 2**63
    return transform(
        subsets,
        lambda terms, draw: F.filter(
            terms, lambda term: xxhash64(term, draw) <= threshold
        ),
    )


def _compute_signature(terms: Column) -> Column:
    return when(F.size(terms) > 0, F.hex(xxhash64(terms)))
