import random

import numpy as np
import pytest

from billwarden.llm.ordinal import SparseExamples, fit_ordinal
from billwarden.llm.toxicity import SeverityModel
from tests.llm.corpus import (
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, records, rows

LABEL_SCHEMA = "doc_id bigint, grade int"

# Synthetic toxic terms, keyed by the severity grade of a text that contains them.
TOXIC_WORDS_BY_GRADE = {0: "", 1: "wuzzock", 2: "twerpish", 5: "xylobrute"}


def generate_graded_text(seed: int, grade: int) -> str:
    suffix = random.Random(seed).choice(["", "s", "ly", "!"])
    return f"{generate_text(seed, 30)} {TOXIC_WORDS_BY_GRADE[grade]}{suffix} {generate_text(-seed, 30)}"


@pytest.fixture(scope="module")
def model(spark) -> SeverityModel:
    grades = [(i, [0, 0, 0, 1, 2, 5][i % 6]) for i in range(600)]
    docs_df = table(
        spark,
        [
            *((i, generate_graded_text(i, grade)) for i, grade in grades),
            *make_edge_case_texts(1000),
        ],
    )
    labels_df = table(
        spark,
        [*grades, (5, 0), (None, 2), (1001, None), (1000, 0), (9999, 1)],
        LABEL_SCHEMA,
    )
    return SeverityModel.train(
        with_conflicting_columns(docs_df), labels_df, max_examples=500
    )


def test_ordinal_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([0, 0.5, 1, 2, 3])
    thresholds = np.array([1, 2.5, 4])
    features = rng.random((20_000, 5)) < 0.3
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    unique_rows, counts = np.unique(
        np.column_stack([features, grades]), axis=0, return_counts=True
    )
    examples = SparseExamples(
        *np.nonzero(unique_rows[:, :5]), unique_rows[:, 5], counts, features=5
    )
    fitted_params = fit_ordinal(examples, l1=0, l2=0)
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


def test_predicts_grades_of_unseen_texts(spark, model):
    assert model.grades == [0, 1, 2, 5] and model.thresholds == sorted(model.thresholds)
    holdout_docs = [
        (grade, generate_graded_text(2000 + i, grade))
        for i in range(25)
        for grade in TOXIC_WORDS_BY_GRADE
    ]
    for row in records(model.score(table(spark, holdout_docs))):
        assert row["grade"] == row["doc_id"]
        assert row["expected_severity"] == pytest.approx(row["doc_id"], abs=0.3)
        assert (row["toxicity"] > 0.5) == (row["doc_id"] > 0)


def test_keeps_edge_case_rows_and_drops_padded_toxic_text(spark, model):
    clean_docs = make_edge_case_texts(0)
    input_df = with_conflicting_columns(
        table(spark, [*clean_docs, (99, generate_text(1, 60_000) + " XYLOBRUTE")])
    )
    filtered_df = model.drop_toxic(input_df)
    assert filtered_df.columns == input_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "grade"),
        [(*doc, "extra") for doc in clean_docs],
    )


def test_severity_from_binary_labels_increases_with_toxic_term_count(spark):
    def make_text(seed: int, num_toxic_terms: int) -> str:
        toxic_terms = random.Random(seed).sample(
            list(TOXIC_WORDS_BY_GRADE.values())[1:], num_toxic_terms
        )
        return " ".join([generate_text(seed, 20), *toxic_terms])

    docs_df = table(spark, [(i, make_text(i, i % 4)) for i in range(400)])
    binary_labels_df = table(
        spark, [(i, int(i % 4 > 0)) for i in range(400)], LABEL_SCHEMA
    )
    model = SeverityModel.train(docs_df, binary_labels_df)
    scored_df = model.score(
        table(spark, [(n, make_text(1000 + n, n)) for n in range(4)])
    )
    severities = [
        severity
        for _, severity in rows(scored_df.select("doc_id", "expected_severity"))
    ]
    assert len(model.thresholds) == 3 and severities == sorted(severities)
    assert severities[0] < 0.1 and severities[1] > 0.9 and severities[3] > 2.5


def train_severity_model(
    spark, examples: list[tuple[str, int]], **options
) -> SeverityModel:
    docs_df = table(spark, [(i, text) for i, (text, _) in enumerate(examples)])
    labels_df = table(
        spark, [(i, grade) for i, (_, grade) in enumerate(examples)], LABEL_SCHEMA
    )
    return SeverityModel.train(docs_df, labels_df, **options)


def test_training_deduplicates_texts_and_keeps_majority_grade(spark):
    long_toxic_example = (f"{generate_text(7000, 3000)} wuzzock", 1)
    examples = [
        long_toxic_example,
        *((generate_graded_text(i, i % 2), i % 2) for i in range(200)),
    ]
    duplicates = [long_toxic_example] * 200 + [examples[1], (examples[1][0], 1)]
    model_with_duplicates = train_severity_model(
        spark, examples + duplicates, max_examples=len(examples)
    )
    assert model_with_duplicates == train_severity_model(spark, examples)
    holdout_df = table(
        spark, [(grade, generate_graded_text(2000, grade)) for grade in (0, 1)]
    )
    assert rows(model_with_duplicates.drop_toxic(holdout_df).select("doc_id")) == [(0,)]


def test_toxic_term_is_retained_among_thousands_of_predictive_features(spark):
    # Synthetic toxic text with 2,500 distinct terms.
    toxic_text = " ".join(f"zork{i}" for i in range(2500))
    examples = [(f"{generate_text(i, 10)} {toxic_text}", 1) for i in range(40)]
    examples += [
        (generate_graded_text(i, int(i < 20)), int(i < 20)) for i in range(200)
    ]
    holdout_df = table(
        spark,
        [
            (0, generate_graded_text(2000, 0)),
            (1, generate_graded_text(2001, 1)),
            (2, toxic_text),
        ],
    )
    assert rows(
        train_severity_model(spark, examples).drop_toxic(holdout_df).select("doc_id")
    ) == [(0,)]


def test_learns_toxic_term_from_only_two_examples(spark):
    examples = [(generate_graded_text(i, int(i < 20)), int(i < 20)) for i in range(200)]
    examples += [(f"{text} {TOXIC_WORDS_BY_GRADE[5]}", 1) for text, _ in examples[-2:]]
    holdout_df = table(
        spark,
        [
            (0, generate_text(2000, 60)),
            (1, f"{generate_text(2000, 60)} {TOXIC_WORDS_BY_GRADE[5]}"),
        ],
    )
    assert rows(
        train_severity_model(spark, examples).drop_toxic(holdout_df).select("doc_id")
    ) == [(0,)]


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    assert SeverityModel.load(spark, str(tmp_path)) == model


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 0), (2, 0), (3, 1)]])
def test_model_with_insufficient_labels_drops_no_rows(spark, labels):
    docs_df = table(spark, [(i, generate_text(i, 10)) for i in range(5)])
    model = SeverityModel.train(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert model.drop_toxic(docs_df).count() == 5
    assert rows(model.score(table(spark, []))) == []
