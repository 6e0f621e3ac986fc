"""End-to-end tests for batch jobs, including their behavior when interrupted or rerun."""

import sys
import time
from datetime import date

import pytest
from pyspark.sql.functions import col, isnull

from billwarden import schemas
from billwarden.operators.validation import filter_unknown_vendor_invoices
from billwarden.plans.vendors import (
    enroll_senders,
    merge_changes,
    publish_snapshot_diff,
)
from billwarden.queries import vendors_sql
from billwarden.sources.tables import TableReader
from tests.support import assert_matches_sql, assert_rows_equal, at, rows


def test_merging_snapshot_diff_reproduces_new_snapshot(spark, tmp_path):
    unchanged_row = (1, "A", "1", None, None)
    nulls = (None,) * 4
    old_rows = [
        unchanged_row,
        (2, "B", "2", None, None),
        (3, "C", "3", None, None),
        (4, *nulls),
    ]
    new_rows = [
        unchanged_row,
        (2, "b", " 2", None, None),
        (3, "C", "9", None, None),
        (5, *nulls),
    ]
    for name, snapshot in {"old": old_rows, "new": new_rows}.items():
        spark.createDataFrame(snapshot, schemas.VENDORS).write.parquet(
            f"{tmp_path}/{name}"
        )
    paths = (f"{tmp_path}/{name}" for name in ("old", "new", "feed"))
    changes_df = publish_snapshot_diff(spark, *paths, at())
    assert_rows_equal(
        changes_df.select("change_id", "vendor_id", "change_type", "account_changed"),
        [(1, 2, "update", False), (2, 3, "update", True), (3, 4, "delete", False)]
        + [(4, 5, "insert", False)],
    )
    merged_df = merge_changes(
        spark.read.parquet(f"{tmp_path}/old"), changes_df, f"{tmp_path}/merged"
    )
    assert_rows_equal(merged_df.drop("changed_at"), new_rows)


def test_merge_changes_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    tables = TableReader(spark, awkward_dir)
    changes_df = tables.read("vendor_changes")
    is_recent = col("changed_at") > at(weeks=10)
    for batch_df in (
        changes_df.where(is_recent),
        changes_df.where(~is_recent),
        changes_df.where(~is_recent),
    ):
        merged_df = merge_changes(tables.vendors(), batch_df, str(tmp_path))
    assert_matches_sql(merged_df, awkward_dir, vendors_sql.MERGED_VENDORS_SQL)


def test_enroll_senders_adds_unknown_senders_idempotently(spark, awkward_dir, tmp_path):
    tables = TableReader(spark, awkward_dir)
    fields_df = tables.fields()
    vendors_df = tables.vendors()
    master_df = enroll_senders(fields_df, vendors_df, str(tmp_path))
    assert_rows_equal(
        master_df.where(isnull("first_invoice_id")).drop("first_invoice_id"),
        rows(vendors_df),
    )
    assert set(
        rows(filter_unknown_vendor_invoices(fields_df, master_df).select("name_key"))
    ) <= {("",)}
    assert_rows_equal(
        enroll_senders(fields_df, vendors_df, str(tmp_path)), rows(master_df)
    )


@pytest.mark.parametrize(
    ("taken", "free"),
    [([7, 2**63 - 1], 8), ([2**62 - 1, 2**62], 2**62 + 1), ([2**63 - 2, 2**63 - 1], 1)],
)
def test_enroll_senders_does_not_reuse_vendor_ids(spark, tmp_path, taken, free):
    vendor_rows = [(vendor_id, "Sundry", None, None, None) for vendor_id in taken]
    invoice = (1, at(), " New ", None, None, None)
    fields_df = spark.createDataFrame([invoice], schemas.TABLES["invoice_fields"])
    master_df = enroll_senders(
        fields_df, spark.createDataFrame(vendor_rows, schemas.VENDORS), str(tmp_path)
    )
    assert_rows_equal(
        master_df.where("first_invoice_id = 1").select("vendor_id", "name"),
        [(free, "New")],
    )
