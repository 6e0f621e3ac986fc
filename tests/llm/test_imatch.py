import math
from collections import Counter
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql.functions import avg, col

from billwarden.llm.imatch import SUBSET_FRACTIONS, Lexicon, fingerprint_similarity
from tests.llm.corpus import (
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, rows

CORPUS = [
    (i, f"The {generate_text(i, 150, vocabulary=3000)}, serial{i}") for i in range(200)
]
IDF_RANGE = (math.log(2.1), math.log(70))


@pytest.fixture(scope="module")
def lexicon(spark) -> Lexicon:
    return Lexicon.of(with_conflicting_columns(table(spark, CORPUS)), IDF_RANGE)


def chained_xxhash64(*values: bytes) -> int:
    """Reproduce Spark's multi-column ``xxhash64``, where each hash seeds the next."""
    result = 42
    for value in values:
        result = xxhash.xxh64_intdigest(value, result)
    return (result + 2**63) % 2**64 - 2**63


def reference_fingerprint(terms: set[str]) -> str:
    hashes = sorted(chained_xxhash64(term.encode()) for term in terms)
    packed = [value.to_bytes(8, "little", signed=True) for value in hashes]
    subsets = [
        [
            t
            for t in packed
            if chained_xxhash64(t, seed.to_bytes(4, "little")) / 2**64 + 0.5 <= fraction
        ]
        for fraction in SUBSET_FRACTIONS
        for seed in range(8)
    ]
    return ".".join(
        f"{chained_xxhash64(*s) % 2**64:X}" if s else "" for s in [packed, *subsets]
    )


@pytest.mark.parametrize("broadcast_terms", [0, 10_000])
def test_fingerprints_match_reference(spark, lexicon, as_if_large, broadcast_terms):
    terms_by_doc = {i: set(text.lower().replace(",", "").split()) for i, text in CORPUS}
    doc_freqs = Counter(term for terms in terms_by_doc.values() for term in terms)
    lexicon_terms = {
        term
        for term, n in doc_freqs.items()
        if IDF_RANGE[0] <= math.log(200 / n) <= IDF_RANGE[1]
    }
    assert lexicon.size == len(lexicon_terms) and not {"the", "serial1"} & lexicon_terms
    actual = replace(lexicon, broadcast_terms=broadcast_terms).fingerprint(
        table(spark, CORPUS)
    )
    expected_terms = {i: terms & lexicon_terms for i, terms in terms_by_doc.items()}
    assert_rows_equal(
        actual,
        [
            (i, len(terms), reference_fingerprint(terms))
            for i, terms in expected_terms.items()
        ],
    )
    plan = get_executed_plan(actual)
    assert ("Broadcast" in plan) == bool(broadcast_terms)
    assert "Python" not in plan and "Arrow" not in plan


def test_similarity_decreases_with_edit_size(spark, lexicon):
    def make_variants(text: str, unrelated_text: str) -> list[str]:
        words = text.split()
        reworded = " ".join(reversed(words)).upper() + " the typpo"
        half_replaced = " ".join(words[:75] + unrelated_text.split()[:75])
        return [text, reworded, " ".join(words[5:]), half_replaced, unrelated_text]

    texts = [
        (i, n, t)
        for i in range(20)
        for n, t in enumerate(make_variants(CORPUS[i][1], CORPUS[~i][1]))
    ]
    variants = table(spark, texts, "id int, edit int, text string")
    fingerprints = lexicon.fingerprint(variants, ["id", "edit"])
    originals = fingerprints.where("edit = 0").select(
        "id", col("fingerprint").alias("original")
    )
    by_edit = fingerprints.join(originals, "id").groupBy("edit")
    mean_similarities = by_edit.agg(
        avg(fingerprint_similarity("fingerprint", "original"))
    )
    identical, reworded, trimmed, half_replaced, unrelated = (
        mean for _, mean in rows(mean_similarities)
    )
    assert 1 == identical == reworded > trimmed > 0.4 > half_replaced > 3 * unrelated


def test_duplicate_documents_do_not_change_lexicon(spark, lexicon):
    duplicates = [(1000 + i, CORPUS[0][1]) for i in range(300)]
    assert rows(Lexicon.of(table(spark, CORPUS + duplicates), IDF_RANGE).terms) == rows(
        lexicon.terms
    )


def test_fingerprint_falls_back_to_all_terms_without_lexicon_match(spark, lexicon):
    docs = table(
        spark, enumerate(["The serial1", " SERIAL1,\tthe  the", "The serial2"])
    )
    _, n_terms, (original, reformatted, different) = zip(
        *rows(lexicon.fingerprint(docs)), strict=True
    )
    assert n_terms == (0, 0, 0) and original == reformatted != different
    assert (
        original.split(".")[0]
        == reference_fingerprint({"the", "serial1"}).split(".")[0]
    )


def test_fingerprints_edge_case_rows(spark, lexicon):
    docs = with_conflicting_columns(table(spark, make_edge_case_texts(0)))
    actual = rows(lexicon.fingerprint(docs, carry=["text", "term"]))
    assert [row[:2] for row in actual] == rows(set(make_edge_case_texts(0)))
    by_text = {text: fingerprint for _, text, _, _, fingerprint in actual}
    assert (
        by_text[None] == by_text[""] and len(set(by_text.values())) == len(by_text) - 1
    )


def test_empty_input_produces_empty_lexicon(spark):
    empty_lexicon = Lexicon.of(table(spark, []))
    assert (
        empty_lexicon.size == 0
        and rows(empty_lexicon.fingerprint(table(spark, []))) == []
    )
