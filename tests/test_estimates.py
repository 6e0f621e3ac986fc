"""Tests for the error bounds and reproducibility of estimates, samples and generated data."""

import math
from collections import defaultdict

import pytest
from billwarden.operators.history import generate_history
from billwarden.operators.sampling import sample_for_review
from billwarden.queries import validation
from billwarden.session import temporary_settings
from tests import plain
from tests.support import assert_rows_equal, records, rows


def assert_within_binomial_bounds(count, trials, probability):
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def test_approx_distinct_senders_is_within_five_percent(spark, data_dir):
    invoices_by_period = defaultdict(list)
    for invoice in plain.invoices(data_dir).values():
        invoices_by_period["all"].append(invoice)
        invoices_by_period[f"{invoice['received_at']:%Y-%m}"].append(invoice)
    result = records(validation.approx_distinct_senders(spark, data_dir))
    assert sorted(row["period"] for row in result) == sorted(invoices_by_period)
    for row in result:
        invoices = invoices_by_period[row["period"]]
        senders = {invoice["key"] or "" for invoice in invoices} - {""}
        accounts = {(invoice["bank_account"] or "").strip() for invoice in invoices} - {
            ""
        }
        assert row["invoices"] == len(invoices)
        assert row["senders"] == pytest.approx(len(senders), rel=0.05)
        assert row["accounts"] == pytest.approx(len(accounts), rel=0.05)


def test_approx_distinct_senders_handles_empty_input(spark, empty_dir):
    assert_rows_equal(
        validation.approx_distinct_senders(spark, empty_dir), [("all", 0, 0, 0)]
    )


def test_review_sample_is_stratified_and_weighted_by_result_code(spark, data_dir):
    ids_by_code = defaultdict(list)
    for invoice_id, invoice in sorted(plain.invoices(data_dir).items()):
        ids_by_code[invoice["code"]].append(invoice_id)
    sample = rows(validation.sample_invoices_for_review(spark, data_dir))
    assert len(sample) == sum(
        min(100, len(invoice_ids)) for invoice_ids in ids_by_code.values()
    )
    for code, invoice_ids in ids_by_code.items():
        sampled_ids = {row[0] for row in sample if row[1] == code}
        assert sampled_ids <= set(invoice_ids) and len(sampled_ids) == min(
            100, len(invoice_ids)
        )
        weights = {row[2:] for row in sample if row[1] == code}
        assert weights == {(len(invoice_ids), len(invoice_ids) / len(sampled_ids))}
        if len(invoice_ids) > 100:
            assert (
                25 <= len(sampled_ids & set(invoice_ids[: len(invoice_ids) // 2])) <= 75
            )


def test_review_sample_depends_on_seed_not_partitioning(spark):
    results_df = spark.range(500).selectExpr(
        "id AS invoice_id", "int(id / 200) AS result_code"
    )
    sample = rows(sample_for_review(results_df, 10, seed=1))
    assert rows(sample_for_review(results_df.repartition(5), 10, seed=1)) == sample
    assert rows(sample_for_review(results_df, 10, seed=2)) != sample


def test_generated_history_depends_on_seed_not_partitioning(spark):
    companies_df = spark.createDataFrame(
        [("A", 0.5), ("B", 0.1)], ["company", "failure_rate"]
    )
    history_rows = rows(generate_history(companies_df, 200, seed=1))
    with temporary_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert (
            rows(generate_history(companies_df.repartition(2), 200, seed=1))
            == history_rows
        )
    assert rows(generate_history(companies_df, 200, seed=2)) != history_rows
    with pytest.raises(ValueError, match="company"):
        generate_history(companies_df.limit(0), 1, seed=1)
