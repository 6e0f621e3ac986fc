import random

import pytest

from billwarden.llm.repeats import find_repeats, remove_repeats
from billwarden.session import temporary_settings
from tests.llm import plain
from tests.llm.corpus import (
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows


@pytest.mark.parametrize(("seed_words", "part_rows"), [(3, 10_000), (2, 25), (9, 3)])
def test_repeats_in_random_texts_match_brute_force(
    spark, as_if_large, seed_words, part_rows
):
    docs = [
        (i, generate_text(i, random.Random(i).randrange(150), vocabulary=3))
        for i in range(60)
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        repeats_df = find_repeats(table(spark, docs), 9, seed_words, part_rows)
    assert_rows_equal(repeats_df, plain.find_repeated_spans(docs, 9))


def test_finds_exact_word_spans_with_edge_case_rows(spark):
    at_threshold = generate_text(1, 50)
    below_threshold = generate_text(2, 49)
    intra_doc_repeat = generate_text(3, 60)
    docs = [
        (1, f"a b {at_threshold} c {below_threshold} d"),
        (2, f"e\n{at_threshold.replace(' ', '  ')}\tf {below_threshold}"),
        (3, f"{intra_doc_repeat} g {intra_doc_repeat}"),
        (4, "la " * 300),
        (None, f"h {at_threshold}"),
        *make_edge_case_texts(10),
    ]
    assert_rows_equal(
        find_repeats(with_conflicting_columns(table(spark, docs))),
        [
            (None, 1, 50, 0),
            (1, 2, 50, 50),
            (2, 1, 50, 50),
            (3, 0, 60, 0),
            (3, 61, 60, 60),
            (4, 0, 300, 299),
        ],
    )


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    passage = generate_text(1, 80)
    docs = [(i, f"é{i}\n{passage}\n\nend{i}") for i in range(90)]
    input_df = with_conflicting_columns(
        table(spark, [*docs, (90, None), (91, ""), (92, passage)])
    )
    deduped_df = remove_repeats(input_df, part_rows=8)
    assert deduped_df.columns == input_df.columns
    trimmed_docs = [(i, f"é{i}\nend{i}") for i in range(1, 90)]
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [docs[0], *trimmed_docs, (90, None), (91, ""), (92, "")],
    )


def test_empty_table_has_no_repeats(spark):
    assert rows(find_repeats(table(spark, []))) == []
