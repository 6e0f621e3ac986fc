"""Vendor master history, rebuilt from an initial snapshot and a change feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    size,
    struct,
    when,
)

from billwarden.functions.text import (
    DETAIL_FIELDS,
    compared,
    null_if_placeholder,
    name_key,
    vendor_key,
)
from billwarden.functions.times import DAY, elapsed_units, to_microseconds
from billwarden.operators.extraction import once_per_invoice
from billwarden.operators.validation import result_code_against
from billwarden.scaling.intervals import join_min_active_value
from billwarden.scaling.windows import (
    OrderedGroups,
    lead_struct,
    with_row_number,
    previous,
    running_max,
    running_sum,
)
from billwarden.sources.storage import materialize
from billwarden.sources.vendor_columns import VENDOR_VALUE_COLUMNS


def build_initial_states(vendors: DataFrame) -> DataFrame:
    """Convert the initial snapshot to vendor states that sort before any change."""
    return vendors.select(
        "vendor_id",
        lit(None).cast("timestamp").alias("changed_at"),
        lit(None).cast("bigint").alias("last_change_id"),
        lit(False).alias("deleted"),
        *VENDOR_VALUE_COLUMNS,
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert each change to a vendor state. Any type but ``delete`` is a full-row upsert."""
    is_delete = col("change_type") == "delete"
    return changes.select(
        "vendor_id",
        "changed_at",
        col("change_id").alias("last_change_id"),
        is_delete.alias("deleted"),
        *(
            when(~is_delete, col(column)).alias(column)
            for column in VENDOR_VALUE_COLUMNS
        ),
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each vendor.

    Deleted vendors are kept as tombstones so that late-arriving updates cannot restore them.
    """
    latest = F.max(
        struct("changed_at", "last_change_id", "deleted", *VENDOR_VALUE_COLUMNS)
    )
    return (
        states.groupBy("vendor_id")
        .agg(latest.alias("last"))
        .select("vendor_id", "last.*")
    )


def filter_active_vendors(states: DataFrame) -> DataFrame:
    """Drop deleted vendors from the output of ``latest_states``."""
    return states.where(~col("deleted")).select(
        "vendor_id", *VENDOR_VALUE_COLUMNS, "changed_at"
    )


def apply_changes(vendors: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the vendor master with the entire change feed applied."""
    return filter_active_vendors(latest_states(_union_states(vendors, changes)))


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between two vendor snapshots.

    Any difference is an update, even in case or padding. ``account_changed`` flags updates whose
    bank account differs from ``previous_account`` under the comparison that validation uses.
    """
    before, after = (
        snapshot.select("vendor_id", struct(*VENDOR_VALUE_COLUMNS).alias(name))
        for name, snapshot in (("old", old_snapshot), ("new", new_snapshot))
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    old_account, new_account = (
        compared("bank_account", f"{side}.bank_account") for side in ("old", "new")
    )
    return (
        before.join(after, "vendor_id", "full")
        .where(~col("old").eqNullSafe(col("new")))
        .select(
            "vendor_id",
            change_type.alias("change_type"),
            "new.*",
            col("old.bank_account").alias("previous_account"),
            ((change_type == "update") & (old_account != new_account)).alias(
                "account_changed"
            ),
        )
    )


def build_vendor_periods(vendors: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one ``version`` per contiguous period of unchanged values."""
    is_active = isnotnull("state")
    transitions = _find_transitions(
        vendors, changes, struct(*VENDOR_VALUE_COLUMNS)
    ).scan(version=running_sum(is_active.cast("int")), after=lead_struct("changed_at"))
    return (
        transitions.rows()
        .where(is_active)
        .select(
            "vendor_id",
            col("version").cast("int"),
            "state.*",
            col("changed_at").alias("valid_from"),
            col("after.changed_at").alias("valid_to"),
        )
    )


def find_reverted_accounts(
    vendors: DataFrame, changes: DataFrame, max_duration: timedelta = timedelta(days=14)
) -> DataFrame:
    """Return bank account changes that were reverted within ``max_duration``."""
    transitions = _find_transitions(vendors, changes, compared("bank_account"))
    is_reverted = isnotnull("state") & (col("before.state") == col("after.state"))
    return (
        transitions.scan(after=lead_struct("changed_at", "state"))
        .rows()
        .where(
            is_reverted
            & (
                elapsed_units("changed_at", "after.changed_at")
                <= to_microseconds(max_duration)
            )
        )
        .select(
            "vendor_id",
            "changed_at",
            col("after.changed_at").alias("reverted_at"),
            col("before.state").alias("usual_account"),
            col("state").alias("interim_account"),
        )
    )


def find_unconfirmed_accounts(
    fields: DataFrame, vendors: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return vendors whose new account from the change feed appears on none of their invoices.

    ``previous_account`` is null for vendors that the feed inserted.
    """
    join_keys = ["name_key", "account"]
    account = null_if_placeholder("bank_account").alias("account")
    previous_accounts = vendors.select(
        "vendor_id", col("bank_account").alias("previous_account")
    )
    changed_accounts = (
        apply_changes(vendors, changes)
        .join(previous_accounts, "vendor_id", "left")
        .select("*", vendor_key("name").alias("name_key"), account)
        .where(col("account") != compared("bank_account", "previous_account"))
    )
    invoice_accounts = fields.select(
        name_key("name").alias("name_key"), account
    ).distinct()
    return changed_accounts.join(invoice_accounts, join_keys, "left_anti").select(
        "vendor_id", "name", "previous_account", "bank_account", "changed_at"
    )


def find_backdated_changes(
    changes: DataFrame, tolerance: timedelta = DAY, witnesses: int = 15
) -> DataFrame:
    """Return changes that take effect more than ``tolerance`` before they were entered.

    The feed has no entry timestamp, but its ids are in entry order. The running maximum of
    ``changed_at`` is thus a lower bound on entry time, even across consecutive backdated changes.
    Future-dated changes must be excluded from that maximum. A change counts as future-dated if
    most of the next ``witnesses`` changes have an earlier timestamp.
    """
    distinct_changes = changes.select(
        "change_id", "vendor_id", "change_type", "changed_at"
    ).distinct()
    block_size = 100 * witnesses
    row_number = col("number")
    primary_block = floor(row_number / block_size)
    # Blocks overlap: the first rows of each are copied into the previous one, for lookahead only.
    blocks = explode(
        sequence(floor((row_number - witnesses) / block_size), primary_block)
    )
    lookahead_window = (
        Window.partitionBy("block").orderBy("number").rowsBetween(1, witnesses)
    )
    earlier_count = size(F.filter("later", lambda ts: ts < col("changed_at")))
    with_trusted_time = (
        with_row_number(distinct_changes, ["change_id"], "number")
        .withColumn("block", blocks)
        .withColumn("later", collect_list("changed_at").over(lookahead_window))
        .where(col("block") == primary_block)
        .withColumn(
            "clock", when(earlier_count * 2 <= size("later"), col("changed_at"))
        )
    )
    return (
        OrderedGroups.of(
            materialize(with_trusted_time.select(*distinct_changes.columns, "clock")),
            [],
            ["change_id"],
        )
        .scan(entered_about=running_max("clock"))
        .rows()
        .where(
            elapsed_units("changed_at", "entered_about") > to_microseconds(tolerance)
        )
        .drop("clock")
    )


def validate_as_of(fields: DataFrame, periods: DataFrame) -> DataFrame:
    """Validate each invoice against the vendor version in effect when it was received.

    ``periods`` is the output of ``build_vendor_periods``.
    """
    vendor_versions = periods.where(isnotnull("name")).select(
        vendor_key("name").alias("name_key"),
        struct("vendor_id", *DETAIL_FIELDS).alias("vendor"),
        "valid_from",
        "valid_to",
    )
    keyed = fields.select(
        "invoice_id", "received_at", name_key("name").alias("name_key"), *DETAIL_FIELDS
    )
    verdicts = join_min_active_value(
        keyed, "received_at", vendor_versions, "name_key", "vendor"
    ).select(
        "invoice_id",
        "vendor.vendor_id",
        result_code_against("vendor").alias("result_code"),
    )
    return once_per_invoice(verdicts)


def _union_states(vendors: DataFrame, changes: DataFrame) -> DataFrame:
    return build_initial_states(vendors).unionByName(changes_to_states(changes))


def _find_transitions(
    vendors: DataFrame, changes: DataFrame, tracked_col: Column
) -> OrderedGroups:
    """Find each change in a vendor's ``tracked_col``.

    ``state`` holds the new value, or null while the vendor does not exist.
    """
    state = max_by(when(~col("deleted"), tracked_col), struct("last_change_id"))
    by_timestamp = _union_states(vendors, changes).groupBy("vendor_id", "changed_at")
    return (
        OrderedGroups.of(
            by_timestamp.agg(state.alias("state")), ["vendor_id"], ["changed_at"]
        )
        .scan(before=previous("state"))
        .where(~col("state").eqNullSafe(col("before.state")))
    )
