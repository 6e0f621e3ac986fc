"""End-to-end corpus pipeline tests. The toxic term and the password in the test data are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

import corpus_pipeline
from billwarden.llm.queries import BPE_FILE, read_table, resolve_vocabulary_path
from billwarden.sources.storage import materialize_with_stats
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import records, rows

TOXIC = range(100, 130)
COPIES = range(130, 140)
LEAKY = 140


def write_corpus(
    spark: SparkSession, folder: Path, docs: list[tuple], labels: list[tuple]
) -> str:
    docs_df = with_conflicting_columns(table(spark, docs, DOCUMENT_SCHEMA))
    docs_df.write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> list[list[dict]]:
    """Return the input documents followed by the output of each pipeline stage."""
    texts = {i: generate_text(i, 400) for i in range(100, 400)}
    texts |= {i: f"{texts[i]} wuzzock" for i in TOXIC} | dict.fromkeys(
        COPIES, generate_text(0, 400)
    )
    texts[LEAKY] = "é password=madeupmadeup1 end"
    texts_with_source = [
        (i, text, "small" if i < 200 else "large") for i, text in texts.items()
    ]
    docs = [(i, text, "en", source, len(text)) for i, text, source in texts_with_source]
    docs += [
        (*doc, None, "large" if doc[0] else None, None)
        for doc in make_edge_case_texts(0)
    ]
    labels = [(i, int(i in TOXIC)) for i in range(110, 300)]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), docs, labels)
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize_with_stats(stage(spark, stage_dfs[-1], data_dir)))
    return list(map(records, stage_dfs))


def ids(docs: list[dict]) -> Counter:
    return Counter(doc["doc_id"] for doc in docs)


def test_first_stage_drops_only_toxic_documents(stages):
    assert ids(stages[0]) - ids(stages[1]) == Counter(TOXIC)


def test_deduplication_keeps_one_document_per_group(stages):
    blank_and_duplicate_ids = [1, 2, None, 20]
    assert ids(stages[1]) - ids(stages[2]) == Counter(
        [*COPIES[1:], *blank_and_duplicate_ids]
    )


def test_redaction_changes_only_documents_with_secrets(stages):
    [redacted_doc] = [doc for doc in stages[3] if doc not in stages[2]]
    assert (redacted_doc["text"], redacted_doc["n_chars"]) == ("é [REDACTED] end", 16)
    assert ids(stages[2]) == ids(stages[3])


def test_mixing_upsamples_small_source(stages):
    counts_before, counts_after = (
        Counter(doc["source"] for doc in docs) for docs in stages[3:5]
    )
    assert (
        counts_after["small"] > counts_before["small"]
        and counts_after["large"] < counts_before["large"]
    )
    assert all(doc in stages[3] for doc in stages[4])


def test_every_sampled_document_is_tokenized(stages):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(BPE_FILE)))
    decoded = [(row["doc_id"], tokenizer.decode(row["ids"])) for row in stages[5]]
    assert rows(decoded) == rows(
        (doc["doc_id"], doc["text"] or "") for doc in stages[4]
    )
    assert [row["decoded_sha256"] for row in stages[5]] == [
        plain.sha256(text) for _, text in decoded
    ]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
        and rows(result_df) == []
    )
