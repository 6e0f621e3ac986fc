from collections import defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from billwarden.llm import token_counts
from billwarden.llm.queries import BPE_FILE, resolve_vocabulary_path
from billwarden.llm.token_counts import TokenCounter, TokenLedger
from tests.llm.corpus import (
    TEXT_SCHEMA,
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows

DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, source string, lang string"


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter.from_file(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(BPE_FILE)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def compute_expected_token_counts(
    docs: list[tuple], version: str, encode
) -> list[tuple]:
    texts_by_group = defaultdict(list)
    for _, text, source, lang in docs:
        texts_by_group[source, lang].append(text or "")
    return [
        (
            *group_key,
            version,
            len(texts),
            sum(map(len, map(encode, texts))),
            len("".join(texts).encode()),
        )
        for group_key, texts in texts_by_group.items()
    ]


@pytest.mark.parametrize("name", [BPE_FILE, "byte_bpe_50k.tiktoken"])
def test_counts_match_reference_tokenizer_on_edge_cases(spark, library, tmp_path, name):
    texts = [
        *make_edge_case_texts(0),
        (50, "a<|endoftext|>"),
        (51, "a" + "\n" * 1_100_000 + "b"),
    ]
    docs = [
        (*doc, "a" if i % 2 else None, "en" if i % 3 else None)
        for i, doc in enumerate(texts)
    ]
    counter = TokenCounter.from_file(resolve_vocabulary_path(name))
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.commit(
        "all",
        counter.count(with_conflicting_columns(table(spark, docs, DOCUMENT_SCHEMA))),
    )
    assert_rows_equal(
        ledger.totals(),
        compute_expected_token_counts(docs, counter.version, library.encode),
    )


def test_totals_reflect_inserts_updates_and_deletes(spark, counter, library, tmp_path):
    spm_counter = TokenCounter.from_file(resolve_vocabulary_path("piece_bpe_32k.model"))
    spm_encode = SentencePieceProcessor(model_proto=spm_counter.content).encode
    initial_docs = [(i, generate_text(i, 20), f"s{i % 3}", "en") for i in range(9)]
    updated_docs = [
        (0, "now much shorter", "s0", "en"),
        (1, initial_docs[1][1], "moved", "de"),
    ]
    ledger = TokenLedger(spark, str(tmp_path), fold_every=2)
    docs_df = table(spark, initial_docs, DOCUMENT_SCHEMA)
    ledger.commit(1, counter.count(docs_df).union(spm_counter.count(docs_df)))
    ledger.commit(2, counter.count(table(spark, updated_docs, DOCUMENT_SCHEMA)))
    assert_rows_equal(
        ledger.totals(),
        compute_expected_token_counts(
            [*updated_docs, *initial_docs[2:]], counter.version, library.encode
        )
        + compute_expected_token_counts(initial_docs, spm_counter.version, spm_encode),
    )
    deleted_df = table(spark, zip([1, 2, 2, 5, 8, 99, None]), "doc_id bigint")
    ledger.commit(
        3, counter.count(table(spark, initial_docs[1:2], DOCUMENT_SCHEMA)), deleted_df
    )
    ledger.commit(4, deleted=deleted_df)
    unchanged_docs = [initial_docs[i] for i in (3, 4, 6, 7)]
    assert_rows_equal(
        ledger.totals(),
        compute_expected_token_counts(
            [updated_docs[0], *unchanged_docs], counter.version, library.encode
        )
        + compute_expected_token_counts(
            [initial_docs[0], *unchanged_docs], spm_counter.version, spm_encode
        ),
    )


def test_batch_commit_is_idempotent_across_retries(
    spark, counter, tmp_path, monkeypatch
):
    def simulate_crash(*_: object) -> None:
        raise InterruptedError

    ledger = TokenLedger(spark, str(tmp_path))
    counts_df = counter.count(
        table(spark, [(None, "one two", "s", "en")], DOCUMENT_SCHEMA)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(token_counts, "touch", simulate_crash)
        ledger.commit("day/1*", counts_df)
    assert rows(ledger.totals()) == []
    assert [ledger.commit("day/1*", counts_df) for _ in range(2)] == [True, False]
    assert rows(ledger.totals()) == [("s", "en", counter.version, 1, 2, 7)]


def test_empty_batch_produces_no_totals(spark, counter, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert (
        ledger.commit(0, counter.count(table(spark, [], DOCUMENT_SCHEMA)))
        and rows(ledger.totals()) == []
    )
