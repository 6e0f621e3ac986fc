import random
import re
import sys
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from billwarden.llm.bpe import ByteBpe
from billwarden.llm.queries import BPE_FILE, resolve_vocabulary_path
from billwarden.session import temporary_settings
from tests.llm.corpus import (
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows

FRAGMENTS = [
    *("a", "word", "\xe9", "é", "漢", "\N{GRINNING FACE}", "\U00011f04", "\U0001e4f1"),
    *(
        "7",
        "\xb2",
        ".",
        "!?",
        "_",
        "'s",
        "'ll",
        "'",
        "'S",
        "<|endoftext|>",
        "<|",
        "\x00",
        "﻿",
    ),
    *(" ", " ", "  ", "\n", "\n\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "᠎", " "),
]


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe.from_file(resolve_vocabulary_path(BPE_FILE))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path(BPE_FILE)))


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000, 1 << 26])
def test_encode_matches_reference_on_edge_cases(
    spark, as_if_large, bpe, library, broadcast_bytes
):
    docs = [
        (i, "".join(random.Random(i).choices(FRAGMENTS, k=i % 40)))
        for i in range(100, 1500)
    ]
    docs += [
        *make_edge_case_texts(0),
        (50, "ab" * 50_000),
        (51, "x" + "\n" * 50_000 + "y"),
    ]
    encoded = bpe.encode(with_conflicting_columns(table(spark, docs)), broadcast_bytes)
    expected = [
        (i, library.encode(text or "", add_special_tokens=False).ids)
        for i, text in docs
    ]
    assert_rows_equal(
        encoded, [(i, len(token_ids), token_ids) for i, token_ids in expected]
    )


def test_word_boundaries_align_with_reference_for_every_code_point(spark, bpe, library):
    code_points = (
        c for c in range(sys.maxunicode + 1) if c < 0x33500 or 0xE0000 <= c < 0xE0200
    )
    samples = [
        f"a{chr(c)}a\n\n{chr(c)}" for c in code_points if not 0xD800 <= c <= 0xDFFF
    ]
    texts = [
        (start, "".join(samples[start : start + 500]))
        for start in range(0, len(samples), 500)
    ]
    for text, words in table(spark, texts).select("text", bpe.words("text")).collect():
        boundaries = {
            end for _, (_, end) in library.pre_tokenizer.pre_tokenize_str(text)
        }
        assert "".join(words) == text and set(accumulate(map(len, words))) <= boundaries


def test_word_table_deduplicates_words(spark, bpe, library):
    words = ["to", " be", "", " unheardofword", " be", "<|endoftext|>'s", "to"]
    actual = bpe.word_table(table(spark, zip(words), "word string"))
    assert_rows_equal(actual, [(word, library.encode(word).ids) for word in set(words)])


def test_encode_decode_round_trip(spark, bpe):
    docs = [*make_edge_case_texts(0), (50, f"{generate_text(1, 20)}<|endoftext|>\n")]
    decoded = bpe.decode(with_conflicting_columns(bpe.encode(table(spark, docs))))
    assert_rows_equal(
        decoded.select("doc_id", "text", "doc"),
        [(i, t or "", "extra") for i, t in docs],
    )


def test_documents_spanning_arrow_batches_round_trip(spark, bpe, library):
    docs = [
        (i, generate_text(i, n_words))
        for i, n_words in enumerate([0, 1, 15, 16, 17, 48, 49, 700] * 3)
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        encoded = bpe.encode(
            table(spark, docs).coalesce(1), broadcast_bytes=30_000, packed=True
        )
        actual = rows(bpe.decode(encoded).select("doc_id", "text", "packed"))
    assert actual == [
        (i, t, np.array(library.encode(t).ids, "<u4").tobytes()) for i, t in docs
    ]


def test_decode_matches_reference_on_arbitrary_ids(spark, bpe, library):
    known_and_unknown_ids = [*range(256), 30_000, 50_256, 60_000]
    id_lists = [random.Random(i).choices(known_and_unknown_ids, k=i) for i in range(99)]
    expected = [(library.decode(ids, skip_special_tokens=False),) for ids in id_lists]
    input_df = table(spark, zip([*id_lists, None, [None, 64]]), "ids array<int>")
    assert_rows_equal(bpe.decode(input_df), [*expected, ("",), ("a",)])


def test_join_codegen_stays_below_jit_method_size_limit(
    spark, as_if_large, bpe, capsys
):
    docs = table(spark, [(i, generate_text(i, 40)) for i in range(20)])
    decoded = bpe.decode(bpe.encode(docs, broadcast_bytes=20_000))
    decoded.collect()
    decoded.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_empty_input_returns_no_rows(spark, bpe):
    assert rows(bpe.decode(bpe.encode(table(spark, [])))) == []


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(resolve_vocabulary_path("word_bpe_49k.json"))
