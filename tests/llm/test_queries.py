"""Check the corpus queries on the sample tables against reference results computed without Spark."""

import hashlib
import struct

import pytest
from tokenizers import Tokenizer

from billwarden.llm import queries
from billwarden.llm.queries_sql import PAGE_RECORDS_SQL
from tests.llm import plain
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_dir,
    records,
    rows,
    read_table_rows,
)


@pytest.fixture(scope="module")
def docs(office_dir) -> list[plain.Document]:
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(office_dir, "documents")
    ]


def test_simhash_groups(spark, office_dir, docs):
    assert_rows_equal(
        queries.simhash_groups(spark, office_dir), plain.group_by_simhash(docs)
    )


def test_repeated_passages(spark, office_dir, docs):
    assert_rows_equal(
        queries.repeated_passages(spark, office_dir),
        plain.find_repeated_spans(docs, 50),
    )


def test_toxicity_scores_on_holdout_labels(spark, tmp_path):
    data_dir = get_data_dir("sf0.1")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    labels_df = queries.read_table(spark, data_dir, "labels")
    labels_df.where("doc_id % 4 != 0").write.parquet(str(tmp_path / "labels.parquet"))
    scores_df = queries.toxicity_scores(spark, str(tmp_path))
    predictions = dict(rows(scores_df.select("doc_id", "is_toxic")))
    holdout = rows(labels_df.where("doc_id % 4 = 0").select("doc_id", "toxic"))
    toxic_preds, clean_preds = (
        [predictions[i] for i, label in holdout if label == target] for target in (1, 0)
    )
    assert len(predictions) == len(read_table_rows(data_dir, "documents"))
    assert sum(toxic_preds) > 0.75 * len(toxic_preds) and sum(clean_preds) < 0.01 * len(
        clean_preds
    )


def test_temperature_mix_samples_balanced_sources_once(spark, office_dir, docs):
    sampled_df = queries.temperature_mix(spark, office_dir).select(
        "doc_id", "epoch", "n_tokens"
    )
    assert_rows_equal(
        sampled_df, [(doc_id, 0, len(plain.words(text))) for doc_id, text in docs]
    )


def test_nearest_embeddings(spark):
    data_dir = get_data_dir("sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(data_dir, "embeddings")
    }
    expected = plain.nearest(vectors, [i for i in vectors if i % 100 == 0])
    actual = rows(queries.nearest_embeddings(spark, data_dir))
    hits = {(q, i, score) for q, _, i, score in actual} & {
        (q, i, score) for q, _, i, score in expected
    }
    assert len(actual) == len(expected) and len(hits) >= 0.98 * len(expected)


def test_archived_pages(spark, office_dir):
    assert_matches_sql(
        queries.archived_pages(spark, office_dir), office_dir, PAGE_RECORDS_SQL
    )


def test_secret_findings(spark, office_dir, docs):
    findings = {
        row["doc_id"]: row
        for row in records(queries.secret_findings(spark, office_dir))
    }
    assert len(findings) == len(docs) and any(
        row["n_assign"] for row in findings.values()
    )
    for doc_id, text in docs:
        base_spans, row = [
            ":".join(map(str, span)) for span in plain.find_baseline_secrets(text)
        ], findings[doc_id]
        assert row["base_sha256"] == plain.sha256(",".join(base_spans))
        assert set(base_spans) <= set(row["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)


def test_bpe_round_trip(spark, office_dir, docs):
    tokenizer = Tokenizer.from_file(
        str(queries.resolve_vocabulary_path(queries.BPE_FILE))
    )

    def compute_count_and_digests(text: str) -> tuple:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        decoded = tokenizer.decode(token_ids, False)
        return len(token_ids), hashlib.sha256(packed).hexdigest(), plain.sha256(decoded)

    expected = [(doc_id, *compute_count_and_digests(text)) for doc_id, text in docs]
    assert_rows_equal(queries.bpe_round_trip(spark, office_dir), expected)
