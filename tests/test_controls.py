"""Tests for the vendor master and audit table controls, using synthetic data."""

import pytest

from billwarden import schemas
from billwarden.operators.vendor_history import (
    find_backdated_changes,
    find_reverted_accounts,
    find_unconfirmed_accounts,
    validate_as_of,
    build_vendor_periods,
)
from tests.support import assert_rows_equal, at


@pytest.fixture
def vendors(spark):
    vendor_rows = [(1, "Acme", "11"), (2, "ACME", "22"), (3, "Birch", "33")]
    return spark.createDataFrame(
        [(*row, None, None) for row in vendor_rows], schemas.VENDORS
    )


def feed(spark, *changes):
    """Build a change feed from ``(vendor_id, day, name, account)`` tuples in entry order.

    A change without a name is a delete. Every row is duplicated.
    """
    rows = [
        (
            change_id,
            vendor_id,
            at(days=day),
            "update" if name else "delete",
            name,
            account,
            None,
            None,
        )
        for change_id, (vendor_id, day, name, account) in enumerate(changes)
    ]
    return spark.createDataFrame(rows * 2, schemas.TABLES["vendor_changes"])


def invoices(spark, *values):
    """Build invoice fields from ``(day, name, account)`` tuples. Every row is duplicated."""
    rows = [
        (n, at(days=day), name, None, None, account)
        for n, (day, name, account) in enumerate(values)
    ]
    return spark.createDataFrame(rows * 2, schemas.TABLES["invoice_fields"])


def test_as_of_validation_matches_next_vendor_with_same_name_after_delete(
    spark, vendors
):
    periods_df = build_vendor_periods(
        vendors, feed(spark, (1, 5, None, None), (2, 9, "Renamed", "22"))
    )
    fields_df = invoices(
        spark, (4, "acme", "22"), (5, "acme", "22"), (9, "acme", "22"), (9, None, "")
    )
    expected = [(0, 1, 2), (1, 2, 1), (2, None, -1), (3, None, 0)]
    assert_rows_equal(validate_as_of(fields_df, periods_df), expected)


def test_flags_only_accounts_reverted_within_time_window(spark, vendors):
    within_window = [
        (1, 0, "Acme", "99"),
        (1, 3, "Acme Ltd", " 99"),
        (1, 14, "Acme Ltd", "11"),
    ]
    outside_window = [(2, 0, "ACME", "99"), (2, 15, "ACME", "22")]
    with_delete = [(3, 0, "Birch", "99"), (3, 1, None, None), (3, 2, "Birch", "33")]
    reverts_df = find_reverted_accounts(
        vendors, feed(spark, *within_window, *outside_window, *with_delete)
    )
    assert_rows_equal(reverts_df, [(1, at(), at(days=14), "11", "99")])


def test_future_dated_change_does_not_flag_others_as_backdated(spark):
    days = [10, 11, 2, 12, 400, 13, 14]
    backdated_df = find_backdated_changes(
        feed(spark, *((1, day, "Acme", "11") for day in days))
    )
    assert_rows_equal(backdated_df, [(2, 1, "update", at(days=2), at(days=11))])


@pytest.mark.parametrize("run", [[2, 2], [2, 5], [2] * 7])
def test_detects_consecutive_backdated_changes(spark, run):
    days = [10, 11, *run, *range(12, 12 + len(run))]
    backdated_df = find_backdated_changes(
        feed(spark, *((1, day, "Acme", "11") for day in days))
    )
    expected = [
        (n, 1, "update", at(days=day), at(days=11)) for n, day in enumerate(run, 2)
    ]
    assert_rows_equal(backdated_df, expected)


def test_detects_long_backdated_run_across_blocks(spark, as_if_large):
    days = [
        0 if 190 <= n < 420 else 9000 if n in (100, 598) else 10 + n for n in range(700)
    ]
    changes_df = feed(spark, *((1, day, "Acme", "11") for day in days))
    assert_rows_equal(
        find_backdated_changes(changes_df, witnesses=2).select("change_id"),
        zip(range(190, 420)),
    )


def test_unconfirmed_accounts_include_vendors_inserted_by_change_feed(spark, vendors):
    changes_df = feed(spark, (8, 0, "Cedar", "88"), (9, 0, "Dogwood", "99"))
    fields_df = invoices(spark, (1, "Cedar", "87"), (1, "Dogwood", "99"))
    assert_rows_equal(
        find_unconfirmed_accounts(fields_df, vendors, changes_df),
        [(8, "Cedar", None, "88", at())],
    )


def test_account_is_confirmed_only_by_invoice_from_same_vendor(spark, vendors):
    changes_df = feed(
        spark, (1, 0, "Acme", "77"), (2, 0, "ACME", "22 "), (3, 0, "Birch", "77")
    )
    unconfirmed_df = find_unconfirmed_accounts(
        invoices(spark, (1, " acme", "77")), vendors, changes_df
    )
    assert_rows_equal(unconfirmed_df, [(3, "Birch", "33", "77", at())])
