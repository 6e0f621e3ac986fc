"""Tests that evaluate the ML jobs on holdout data."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean

import pytest
from pyspark.sql.functions import col, regexp_replace, when

from billwarden.models import attribution, failure_risk, fraud
from billwarden.models.forecast import forecast_failures
from billwarden.queries import learned
from billwarden.queries.settings import (
    HISTORY_CUTOFF,
    INVOICE_CUTOFF,
    LAST_TRAINING_DAY,
)
from billwarden.sources.tables import TableReader
from tests import plain
from tests.support import assert_rows_equal, at, records, rows, read_table_rows


def compute_roc_auc(scores, labels):
    positives, negatives = (
        [scores[n] for n in scores if labels.get(n) is label] for label in (True, False)
    )
    return mean((a > b) + (a == b) / 2 for a in positives for b in negatives)


def load_fraud_labels(data_dir):
    return {
        row["invoice_id"]: row["is_fraud"]
        for row in read_table_rows(data_dir, "invoice_reviews")
    }


def get_holdout_invoices(invoices):
    return {
        n: row for n, row in invoices.items() if row["received_at"] >= INVOICE_CUTOFF
    }


def test_fraud_model_beats_bank_check_baseline_without_label_leakage(
    spark, office_dir, tmp_path
):
    holdout = get_holdout_invoices(plain.invoices(office_dir))
    labels = load_fraud_labels(office_dir)
    scores = dict(rows(learned.score_invoice_fraud(spark, office_dir)))
    baseline_auc = compute_roc_auc(
        {n: row["code"] == 2 for n, row in holdout.items()}, labels
    )
    assert scores.keys() == holdout.keys()
    assert compute_roc_auc(scores, labels) > max(0.9, baseline_auc)

    tables = TableReader(spark, office_dir)
    model_path = str(tmp_path / "model")
    fields_df = tables.fields()
    vendors_df = tables.vendors()
    is_holdout = col("invoice_id").isin(*holdout.keys() & labels)
    train_reviews_df = tables.read("invoice_reviews").where(~is_holdout)
    retrained_scores_df = fraud.train_and_score(
        fields_df, vendors_df, train_reviews_df, INVOICE_CUTOFF, model_path
    )
    assert dict(rows(retrained_scores_df)) == scores
    reloaded_scores = dict(
        rows(fraud.score(fraud.build_fraud_features(fields_df, vendors_df), model_path))
    )
    assert scores.items() <= reloaded_scores.items()


def test_anomaly_scores_detect_fraud_without_labels(spark, office_dir):
    scores = dict(rows(learned.score_unusual_invoices(spark, office_dir)))
    assert compute_roc_auc(scores, load_fraud_labels(office_dir)) > 0.9


def test_anomaly_scores_are_equal_for_identical_invoices(spark, awkward_dir):
    invoices = plain.invoices(awkward_dir)
    result = rows(learned.score_unusual_invoices(spark, awkward_dir))
    assert [invoice_id for invoice_id, _ in result] == sorted(invoices)
    score_by_content = {}
    for invoice_id, score in result:
        content = tuple(
            invoices[invoice_id][field] for field in ("key", *plain.DETAIL_FIELDS)
        )
        assert 0 <= score <= 1 and score_by_content.setdefault(content, score) == score


def test_failure_risk_beats_base_rate_without_label_leakage(
    spark, office_dir, tmp_path
):
    dated_rows = [
        row
        for row in read_table_rows(office_dir, "validation_history")
        if row["date_of_check"]
    ]
    holdout_ids = {
        row["row_id"] for row in dated_rows if row["date_of_check"] >= HISTORY_CUTOFF
    }
    success_flags = {row["row_id"]: row["validation_success"] for row in dated_rows}
    failure_labels = {
        row_id: not success
        for row_id, success in success_flags.items()
        if success is not None
    }
    base_rate = mean(
        failed for row_id, failed in failure_labels.items() if row_id not in holdout_ids
    )
    scores = dict(rows(learned.predict_validation_failure(spark, office_dir)))

    def log_loss(predict):
        likelihoods = (
            predict(n) if failure_labels[n] else 1 - predict(n)
            for n in holdout_ids & set(failure_labels)
        )
        return -mean(map(math.log, likelihoods))

    assert scores.keys() == holdout_ids
    assert compute_roc_auc(scores, failure_labels) > 0.75
    assert log_loss(scores.get) < 0.9 * log_loss(lambda _: base_rate)

    masked_label = when(
        col("date_of_check") < HISTORY_CUTOFF, col("validation_success")
    )
    masked_df = (
        TableReader(spark, office_dir)
        .history()
        .withColumn("validation_success", masked_label)
    )
    failure_risk.train_and_score(masked_df, HISTORY_CUTOFF, str(tmp_path))
    reloaded_scores_df = failure_risk.FailureModel.load(spark, str(tmp_path)).score(
        masked_df.drop("comments")
    )
    assert scores.items() <= dict(rows(reloaded_scores_df)).items()


def test_attribution_predicts_vendor_regardless_of_name_line(spark, office_dir):
    invoices = plain.invoices(office_dir, "invoice_texts")
    holdout = {
        n: row for n, row in get_holdout_invoices(invoices).items() if row["code"]
    }
    labels = {
        n: row["vendor"]["vendor_id"] for n, row in invoices.items() if row["code"] == 1
    }
    train_counts = Counter(
        vendor_id
        for invoice_id, vendor_id in labels.items()
        if invoice_id not in holdout
    )
    result = rows(learned.attribute_vendor_from_text(spark, office_dir))
    assert [row[0] for row in result] == sorted(holdout)
    for _, prediction, score in result:
        assert (prediction, score) == (None, None) or (
            prediction in train_counts and 0 < score < 1
        )
    assert (
        mean(
            prediction == labels[n]
            for n, prediction, _ in result
            if train_counts[labels.get(n)] > 1
        )
        > 0.97
    )

    tables = TableReader(spark, office_dir)
    renamed_text = regexp_replace("text", r"\A([^\n\r]+)", "Someone Else Ltd")
    text_col = when(col("received_at") >= INVOICE_CUTOFF, renamed_text).otherwise(
        col("text")
    )
    texts_df = tables.texts().withColumn("text", text_col)
    assert_rows_equal(
        attribution.train_and_attribute(texts_df, tables.vendors(), INVOICE_CUTOFF),
        result,
    )


def test_forecast_beats_mean_baseline(spark, office_dir):
    checks = [
        row
        for row in read_table_rows(office_dir, "validation_history")
        if row["date_of_check"]
    ]
    failed_checks = (row for row in checks if row["validation_success"] is False)
    daily_failures = Counter(row["date_of_check"].date() for row in failed_checks)
    training_days = (
        LAST_TRAINING_DAY - min(r["date_of_check"] for r in checks).date()
    ).days + 1
    baseline = (
        sum(n for day, n in daily_failures.items() if day <= LAST_TRAINING_DAY)
        / training_days
    )
    forecast = dict(rows(learned.forecast_daily_failures(spark, office_dir)))
    assert list(forecast) == [date(2023, 10, day) for day in range(1, 29)]
    mae = mean(
        abs(predicted - daily_failures[day]) for day, predicted in forecast.items()
    )
    assert mae < 0.7 * mean(abs(baseline - daily_failures[day]) for day in forecast)


def test_forecast_includes_zero_failure_days_and_ignores_future_rows(spark):
    checks = [(at(days=0), False)] * 6 + [
        (at(days=2), True),
        (at(days=3), False),
        (None, False),
    ]
    history_df = spark.createDataFrame(
        checks, "date_of_check timestamp, validation_success boolean"
    )
    last_day = at(days=2).date()
    forecast_df = forecast_failures(
        history_df, last_day, horizon=7, half_life_days=math.inf
    )
    expected = [2.0, 2.0, 2.0, 2.0, 6.0, 0.0, 0.0]
    assert_rows_equal(
        forecast_df,
        [(last_day + timedelta(n), e) for n, e in enumerate(expected, start=1)],
    )


def test_learned_field_extraction_beats_regex_baseline(spark, office_dir):
    invoices = plain.invoices(office_dir, "invoice_texts")
    vendors_by_key = {
        row["key"]: row["vendor"] for row in invoices.values() if row["vendor"]
    }
    extracted = {
        r["invoice_id"]: r
        for r in records(learned.learn_field_extraction(spark, office_dir))
    }
    assert extracted.keys() == invoices.keys()

    matches = defaultdict(list)
    for invoice_id, invoice in get_holdout_invoices(invoices).items():
        keys = (line.strip().lower() for line in (invoice["text"] or "").splitlines())
        if vendor := next(filter(None, map(vendors_by_key.get, keys)), None):
            for field in filter(vendor.get, plain.PATTERNS):
                for method, row in (
                    ("fixed", invoice),
                    ("learned", extracted[invoice_id]),
                ):
                    values = (
                        str(record[field]).strip().lower() for record in (row, vendor)
                    )
                    matches[field, method].append(len(set(values)) == 1)
    for field in plain.PATTERNS:
        assert mean(matches[field, "learned"]) > max(
            0.75, mean(matches[field, "fixed"])
        )


def test_layout_clusters_match_closing_line_templates(spark, office_dir):
    invoices = plain.invoices(office_dir, "invoice_texts")
    result = records(learned.cluster_invoice_layouts(spark, office_dir))
    assert sorted(row["invoice_id"] for row in result) == sorted(invoices)
    counts_by_closing_line = defaultdict(Counter)
    for row in result:
        closing_line = (
            (invoices[row["invoice_id"]]["text"] or "").strip().rpartition("\n")[2]
        )
        counts_by_closing_line[re.sub(r"\d+", "", closing_line)][row["layout_id"]] += 1
    template_counts = [
        counts for counts in counts_by_closing_line.values() if counts.total() >= 100
    ]
    top_layouts = [counts.most_common(1)[0] for counts in template_counts]
    assert len({layout_id for layout_id, _ in top_layouts}) == len(template_counts) > 3
    assert sum(count for _, count in top_layouts) > 0.97 * sum(
        counts.total() for counts in template_counts
    )
    assert 0 < mean(row["layout_changed"] for row in result) < 0.2


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "column", "nullable"),
    [
        (learned.score_invoice_fraud, "fraud_probability", False),
        (learned.predict_validation_failure, "failure_probability", False),
        (learned.attribute_vendor_from_text, "score", True),
        (learned.learn_field_extraction, "name_confidence", True),
        (learned.cluster_invoice_layouts, "layout_coverage", True),
    ],
)
def test_models_handle_edge_cases_and_empty_input(
    spark, request, folder, query, column, nullable
):
    result_df = query(spark, request.getfixturevalue(folder))
    scores = rows(result_df.select(result_df.columns[0], column))
    assert len(dict(scores)) == len(scores) and bool(scores) == (
        folder == "awkward_dir"
    )
    assert all(nullable if score is None else 0 <= score <= 1 for _, score in scores)
