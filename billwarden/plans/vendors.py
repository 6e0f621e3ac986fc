"""Maintain vendor master snapshots, change feeds and history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from billwarden import schemas
from billwarden.functions.times import timestamp_literal
from billwarden.operators.vendor_history import (
    changes_to_states,
    build_initial_states,
    latest_states,
    filter_active_vendors,
    diff_snapshots,
    build_vendor_periods,
)
from billwarden.operators.vendor_master import build_new_vendors
from billwarden.scaling.windows import with_row_number
from billwarden.sources.handoffs import read_vendor_snapshot
from billwarden.sources.storage import materialize, require_output_outside_input
from billwarden.sources.stores import VersionedTable


def merge_changes(vendors: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Merge changes into the snapshot at ``path``, initializing it from ``vendors`` if it is new.

    The snapshot keeps each vendor's latest change, including tombstones for deletes, so change
    feeds may overlap or arrive out of order. Returns the active vendors after the merge.
    """
    snapshot = VersionedTable(vendors.sparkSession, path, schemas.VENDOR_STATES)
    snapshot.start_with(build_initial_states(vendors))
    snapshot.publish(
        latest_states(snapshot.read().unionByName(changes_to_states(changes)))
    )
    return filter_active_vendors(snapshot.read())


def publish_snapshot_diff(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    output_path: str,
    changed_at: datetime,
    last_change_id: int = 0,
) -> DataFrame:
    """Write the diff between two stored snapshots to ``output_path`` and return it.

    The result is a change feed for ``merge_changes``. Every row is stamped with ``changed_at``, the
    time the new snapshot was taken, and change ids continue after ``last_change_id``.
    """
    for snapshot_path in (old_path, new_path):
        require_output_outside_input(spark, output_path, snapshot_path)
    changes = diff_snapshots(
        *(read_vendor_snapshot(spark, path) for path in (old_path, new_path))
    )
    metadata_columns = {
        "change_id": col("number") + last_change_id,
        "changed_at": timestamp_literal(changed_at),
    }
    schema = f"{schemas.TABLES['vendor_changes']}, previous_account string, account_changed boolean"
    change_feed = VersionedTable(spark, output_path, schema)
    change_feed.publish(
        with_row_number(materialize(changes), ["vendor_id"], "number").withColumns(
            metadata_columns
        )
    )
    return change_feed.read()


def publish_periods(vendors: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Rebuild the vendor history table (SCD Type 2) at ``path`` and return it."""
    table = VersionedTable(vendors.sparkSession, path, schemas.VENDOR_PERIODS)
    table.publish(build_vendor_periods(vendors, changes))
    return table.read()


def enroll_senders(fields: DataFrame, vendors: DataFrame, path: str) -> DataFrame:
    """Add unknown senders to the vendor master copy at ``path`` and return the updated copy.

    New vendors record their source invoice in ``first_invoice_id``. They match as known vendors
    afterwards, so reruns are idempotent.
    """
    schema = f"{schemas.VENDORS}, first_invoice_id bigint"
    master_table = VersionedTable(vendors.sparkSession, path, schema)
    master_table.start_with(
        vendors.withColumn("first_invoice_id", lit(None).cast("bigint"))
    )
    existing_vendors = master_table.read()
    master_table.publish(
        existing_vendors.unionByName(
            build_new_vendors(fields, existing_vendors).drop("name_key")
        )
    )
    return master_table.read()
