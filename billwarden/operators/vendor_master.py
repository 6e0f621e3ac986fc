"""Vendor master data quality: defects, duplicates, missing vendors and stale details."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    min_by,
    row_number,
    struct,
    try_add,
    when,
)

from billwarden.functions.fields import DETAIL_PATTERNS
from billwarden.functions.text import (
    DETAIL_FIELDS,
    MISSING_PLACEHOLDER,
    compared,
    null_if_placeholder,
    name_key,
    null_if_empty,
    strip,
    vendor_key,
)
from billwarden.functions.verdicts import (
    FAILING_CODES,
    PASSED,
    build_code_count_aggregates,
    is_failure,
)
from billwarden.operators.extraction import once_per_invoice
from billwarden.operators.validation import (
    deduplicate_vendors_by_name,
    filter_unknown_vendor_invoices,
    validate,
)
from billwarden.scaling.joins import salted_lookup
from billwarden.scaling.links import LinkGraph, explode_links
from billwarden.scaling.windows import OrderedGroups, lead_struct, with_row_number
from billwarden.sources.storage import materialize, materialize_with_stats
from billwarden.sources.vendor_columns import VENDOR_VALUE_COLUMNS


def find_vendor_defects(vendors: DataFrame) -> DataFrame:
    """Return one row per vendor and defect that stops invoices from matching or passing."""
    keyed = vendors.withColumn("vendor_key", vendor_key("name"))
    min_ids = keyed.groupBy("vendor_key").agg(F.min("vendor_id").alias("first_id"))
    name = col("name")
    stripped_name = null_if_empty(strip("name"))

    def is_malformed(detail: str) -> Column:
        is_missing = compared(detail) == compared(detail, lit(MISSING_PLACEHOLDER))
        return ~is_missing & ~compared(detail).rlike(
            rf"\A(?>{DETAIL_PATTERNS[detail]})\z"
        )

    def build_defect(label: str, condition: Column, column: str = "name") -> Column:
        defect_struct = struct(
            lit(label).alias("defect"), col(column).alias("stored_value")
        )
        return when(condition, defect_struct)

    defects = array(
        build_defect("no_name", stripped_name.isNull()),
        build_defect("padded_name", stripped_name != name),
        build_defect(
            "shadowed", name.isNotNull() & (col("first_id") < col("vendor_id"))
        ),
        build_defect("bad_account", is_malformed("bank_account"), "bank_account"),
        build_defect("bad_email", is_malformed("email"), "email"),
        build_defect("bad_phone", is_malformed("phone"), "phone"),
    )
    return (
        salted_lookup(keyed, min_ids, ["vendor_key"])
        .select("vendor_id", inline(defects))
        .where(isnotnull("defect"))
    )


def find_duplicate_clusters(vendors: DataFrame) -> DataFrame:
    """Cluster vendors into connected components linked by shared names or details."""
    link_keys = {
        "name": null_if_empty(name_key("name")),
        **{d: null_if_placeholder(d) for d in DETAIL_FIELDS},
    }
    links = explode_links(vendors, link_keys, col("vendor_id").alias("node"))
    components = materialize(LinkGraph(links).groups().toDF("vendor_id", "cluster_id"))
    cluster_sizes = components.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    clustered = salted_lookup(components, cluster_sizes, ["cluster_id"])
    return vendors.join(clustered, "vendor_id", "left").select(
        "vendor_id",
        coalesce("cluster_id", "vendor_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def build_scorecards(fields: DataFrame, vendors: DataFrame) -> DataFrame:
    """Count verdicts per vendor, including vendors with no invoices."""
    verdicts = validate(fields, vendors)
    vendor_stats = (
        once_per_invoice(
            verdicts.select("invoice_id", "vendor_id", "result_code", "received_at")
        )
        .groupBy("vendor_id")
        .agg(
            count("*").alias("invoices"),
            *build_code_count_aggregates(PASSED, *FAILING_CODES),
            (count_if(is_failure("result_code")) / count("*")).alias("failure_rate"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    count_cols = [
        "invoices",
        "passed",
        "bank_failures",
        "email_failures",
        "phone_failures",
    ]
    return (
        vendors.select("vendor_id")
        .join(vendor_stats, "vendor_id", "left")
        .fillna(0, count_cols)
    )


def build_new_vendors(fields: DataFrame, vendors: DataFrame) -> DataFrame:
    """Build a vendor record with an unused id from each unknown sender's first invoice."""
    first_invoice = F.min(
        struct("received_at", "invoice_id", strip("name").alias("name"), *DETAIL_FIELDS)
    )
    senders = materialize(
        filter_unknown_vendor_invoices(fields, vendors)
        .where(col("name_key") != "")
        .groupBy("name_key")
        .agg(first_invoice.alias("first"))
    )
    return with_row_number(senders, ["name_key"], "number").select(
        "name_key",
        (col("number") + _find_id_gap_start(vendors, senders.count())).alias(
            "vendor_id"
        ),
        *(f"first.{column}" for column in VENDOR_VALUE_COLUMNS),
        col("first.invoice_id").alias("first_invoice_id"),
    )


def find_stale_details(
    fields: DataFrame, vendors: DataFrame, min_run: int = 3
) -> DataFrame:
    """Find details where a vendor's last ``min_run`` or more invoices agree but the master differs.

    The trailing run is found without sorting a vendor's invoices: it consists of all invoices
    after the last one whose value differs from the latest value.
    """
    position = struct("received_at", "invoice_id").alias("position")
    invoices = fields.select(
        name_key("name").alias("vendor_key"), position, *DETAIL_FIELDS
    )
    master_details = _unpivot_details(deduplicate_vendors_by_name(vendors))
    proposal = struct(col("stored").alias("master_value"), "proposed_value", "since")
    proposals = (
        _get_latest_value_runs(invoices)
        .join(master_details, ["vendor_key", "field"])
        .where(col("proposed_value") != col("value"))
        .groupBy("vendor_key", "vendor_id")
        .agg(
            map_from_entries(collect_list(struct("field", proposal))).alias("by_field")
        )
    )
    trailing_runs = (
        _unpivot_non_null_details(
            salted_lookup(
                invoices, materialize_with_stats(proposals), ["vendor_key"], "inner"
            )
        )
        .withColumn("proposal", col("by_field")[col("field")])
        .select("vendor_id", "field", "position", "proposal.*")
        .where(isnotnull("proposed_value"))
        .where(isnull("since") | (col("position") > col("since")))
    )
    return (
        trailing_runs.groupBy("vendor_id", "field", "master_value", "proposed_value")
        .agg(
            count_distinct("position.invoice_id").alias("run_length"),
            F.min("position.received_at").alias("run_started_at"),
        )
        .where(col("run_length") >= min_run)
    )


def _get_latest_value_runs(invoices: DataFrame) -> DataFrame:
    """Return the latest value per sender and field.

    ``since`` is the position of the last invoice with a different value, or null if there is none.
    """
    latest_position = F.max("position").alias("position")
    distinct_details = invoices.groupBy("vendor_key", *DETAIL_FIELDS).agg(
        latest_position
    )
    distinct_values = (
        _unpivot_non_null_details(distinct_details)
        .groupBy("vendor_key", "field", "value")
        .agg(latest_position)
    )
    # Spark applies the limit before the shuffle: at most two rows per sender, field and task.
    recency_window = Window.partitionBy("vendor_key", "field").orderBy(desc("position"))
    return (
        distinct_values.withColumn("place", row_number().over(recency_window))
        .where(col("place") <= 2)
        .groupBy("vendor_key", "field")
        .agg(
            min_by("value", "place").alias("proposed_value"),
            F.max(when(col("place") == 2, col("position"))).alias("since"),
        )
    )


def _unpivot_non_null_details(invoices: DataFrame) -> DataFrame:
    return _unpivot_details(invoices).where(isnotnull("stored"))


def _unpivot_details(df: DataFrame) -> DataFrame:
    """Unpivot the details into ``field``, the raw ``stored`` text and its normalized ``value``."""
    id_cols = df.drop(*DETAIL_FIELDS).columns
    value = coalesce(
        *(when(col("field") == d, compared(d, "stored")) for d in DETAIL_FIELDS)
    )
    return df.unpivot(id_cols, list(DETAIL_FIELDS), "field", "stored").withColumn(
        "value", value
    )


def _find_id_gap_start(vendors: DataFrame, needed: int) -> int:
    """Return the highest id, or 0, that is followed by ``needed`` consecutive unused ids."""
    ids = vendors.select("vendor_id").union(vendors.sparkSession.range(1))
    [max_id] = ids.agg(F.max("vendor_id")).first()
    if max_id + needed < 2**63:
        return max_id
    with_next_id = (
        OrderedGroups.of(ids, [], ["vendor_id"])
        .scan(after=lead_struct("vendor_id"))
        .rows()
    )
    has_gap = try_add("vendor_id", lit(needed)) < col("after.vendor_id")
    if (
        gap_start := with_next_id.where(has_gap).agg(F.max("vendor_id")).first()[0]
    ) is None:
        raise OverflowError(f"the vendor master has no {needed} free ids in a row")
    return gap_start
