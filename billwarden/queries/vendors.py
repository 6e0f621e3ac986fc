"""Queries on vendor master data quality, change history and the effect of changes on verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from billwarden.functions.text import vendor_key
from billwarden.operators import validation, vendor_history, vendor_master
from billwarden.plans.vendors import enroll_senders, merge_changes, publish_periods
from billwarden.sources.storage import new_run_folder
from billwarden.sources.tables import TableReader


def first_vendor_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate vendors by name, keeping the row used for validation and flagging conflicts.

    One row per lowercased name. If its ``entries`` are ``conflicting``, invoices that match a
    dropped row will fail validation.
    """
    return validation.deduplicate_vendors_by_name(
        TableReader(spark, data_dir).vendors()
    )


def vendor_master_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor rows with data entry errors that prevent invoices from matching or passing.

    One row per vendor and ``defect``, with the offending ``stored_value``. Defects are ``no_name``,
    ``padded_name``, ``shadowed`` (by a lower ID), ``bad_account``, ``bad_email`` and ``bad_phone``.
    """
    return vendor_master.find_vendor_defects(TableReader(spark, data_dir).vendors())


def cluster_duplicate_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors that share names or details to identify merge candidates.

    One row per vendor. Clusters are connected components, and ``cluster_id`` is the lowest vendor
    ID in the cluster. A vendor with no matches has a ``cluster_size`` of 1.
    """
    return vendor_master.find_duplicate_clusters(TableReader(spark, data_dir).vendors())


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute verdict counts and the failure rate for every vendor, including inactive ones.

    One row per vendor, to identify whose details need verifying. For vendors without invoices, the
    counts are 0 and the rate and ``last_received_at`` are null.
    """
    tables = TableReader(spark, data_dir)
    return vendor_master.build_scorecards(tables.fields(), tables.vendors())


def stale_vendor_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrections where a vendor's latest invoices consistently differ from the master.

    One row per vendor and ``field`` where the last three or more invoices have the same
    ``proposed_value``. Until the master is corrected, each further invoice raises an alert.
    """
    tables = TableReader(spark, data_dir)
    return vendor_master.find_stale_details(tables.fields(), tables.vendors())


def enroll_new_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new senders to a copy of the vendor master so that their future invoices are validated.

    One row per added vendor, with a new ``vendor_id`` and the details from the sender's earliest
    invoice, ``first_invoice_id``.
    """
    tables = TableReader(spark, data_dir)
    master = enroll_senders(
        tables.fields(), tables.vendors(), new_run_folder(spark, "master")
    )
    new_vendors = master.where(isnotnull("first_invoice_id"))
    return new_vendors.select(vendor_key("name").alias("name_key"), "*")


def merge_vendor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed's inserts, updates and deletes, and return the stored snapshot.

    One row per remaining vendor. The change with the latest ``changed_at`` is applied, with ties
    going to the one entered last. ``changed_at`` is null for a vendor that never changed.
    """
    tables = TableReader(spark, data_dir)
    output_dir = new_run_folder(spark, "vendor-snapshot")
    return merge_changes(tables.vendors(), tables.read("vendor_changes"), output_dir)


def vendor_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of vendor names and details, for explaining past verdicts.

    One row per vendor and ``version``, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    A null bound is open-ended. No-op updates do not create a version.
    """
    tables = TableReader(spark, data_dir)
    output_dir = new_run_folder(spark, "vendor-versions")
    return publish_periods(tables.vendors(), tables.read("vendor_changes"), output_dir)


def reverted_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bank account changes in the vendor master that were reverted within two weeks.

    A fraudulent invoice could have passed while the ``interim_account`` was active, and the current
    master has no record of it. One row per such interval, from ``changed_at`` to ``reverted_at``.
    """
    tables = TableReader(spark, data_dir)
    return vendor_history.find_reverted_accounts(
        tables.vendors(), tables.read("vendor_changes")
    )


def unconfirmed_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new accounts in the vendor master that never appear on that vendor's invoices.

    One row per affected vendor, to be confirmed before the next payment. ``previous_account`` is
    the account before the change feed was applied, if any, and ``changed_at`` is the time of the
    vendor's latest change of any kind.
    """
    tables = TableReader(spark, data_dir)
    changes = tables.read("vendor_changes")
    return vendor_history.find_unconfirmed_accounts(
        tables.fields(), tables.vendors(), changes
    )


def backdated_vendor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor master changes that were backdated by more than a day.

    Backdating can make previously received invoices look valid. One row per backdated change.
    ``entered_about`` estimates its entry time from the latest plausible date entered before it.
    """
    return vendor_history.find_backdated_changes(
        TableReader(spark, data_dir).read("vendor_changes")
    )


def validate_as_of_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each invoice against the vendor master as of the time it was received.

    One row per invoice. The point-in-time lookup keeps later changes from affecting the verdict.
    After a vendor is renamed or deleted, the next vendor with that name is used.
    """
    versions = vendor_versions(spark, data_dir)
    return vendor_history.validate_as_of(
        TableReader(spark, data_dir).fields(), versions
    )


def revalidate_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdicts that change once all changes are applied to the vendor master.

    One row per affected invoice. ``effect`` is ``cleared`` if it no longer fails, ``newly_failed``
    if it now fails, and ``reclassified`` otherwise.
    """
    tables = TableReader(spark, data_dir)
    original_vendors = tables.vendors()
    updated_vendors = vendor_history.apply_changes(
        original_vendors, tables.read("vendor_changes")
    )
    return validation.find_changed_verdicts(
        tables.fields(), original_vendors, updated_vendors
    )
