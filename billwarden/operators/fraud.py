"""Cross-invoice fraud indicators: shared accounts, fraud rings and lookalike domains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    levenshtein,
    when,
)

from billwarden.functions.text import (
    DETAIL_FIELDS,
    extract_email_domain,
    null_if_placeholder,
)
from billwarden.operators.extraction import once_per_invoice
from billwarden.operators.validation import differs, match_vendors, validate
from billwarden.scaling.joins import salted_lookup
from billwarden.scaling.links import LinkGraph, explode_links
from billwarden.sources.storage import materialize


def find_lookalike_domains(
    fields: DataFrame, vendors: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return the invoices whose email domain is 1 to ``max_distance`` edits from their vendor's."""
    email_mismatches = match_vendors(fields, vendors, "inner").where(differs("email"))
    domains = email_mismatches.select(
        "invoice_id",
        "vendor_id",
        extract_email_domain("email").alias("invoice_domain"),
        extract_email_domain("vendor.email").alias("vendor_domain"),
    )
    distance = levenshtein("invoice_domain", "vendor_domain", max_distance)
    return once_per_invoice(
        domains.withColumn("distance", distance).where(col("distance") > 0)
    )


def find_shared_accounts(fields: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return the bank accounts that appear on the invoices of more than one vendor."""
    invoice_accounts = match_vendors(fields, vendors, "inner").select(
        "invoice_id",
        "vendor_id",
        "received_at",
        null_if_placeholder("bank_account").alias("bank_account"),
        differs("bank_account").alias("mismatched"),
    )
    return (
        once_per_invoice(invoice_accounts.where(isnotnull("bank_account")))
        .groupBy("bank_account")
        .agg(
            count_distinct("vendor_id").alias("vendor_count"),
            count("*").alias("invoices"),
            count_if("mismatched").alias("mismatched_invoices"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(col("vendor_count") > 1)
    )


def link_by_unregistered_details(fields: DataFrame, vendors: DataFrame) -> LinkGraph:
    """Build a graph of invoices, with their ``vendor_id``, linked by details registered to no vendor."""
    # Most details match the invoice's own vendor, so filter those out early.
    mismatched_details = {
        detail: when(differs(detail), null_if_placeholder(detail))
        for detail in DETAIL_FIELDS
    }
    invoices = match_vendors(fields, vendors).withColumnRenamed("invoice_id", "node")
    invoice_links = once_per_invoice(
        explode_links(invoices, mismatched_details, "node", "vendor_id")
    )
    vendor_links = explode_links(
        vendors, {detail: null_if_placeholder(detail) for detail in DETAIL_FIELDS}
    )
    return LinkGraph(materialize(invoice_links), ignored=vendor_links.distinct())


def payment_rings(fields: DataFrame, vendors: DataFrame) -> DataFrame:
    """Find groups of invoices that are linked by unregistered details and span multiple vendors."""
    graph = link_by_unregistered_details(fields, vendors)
    components = graph.groups().join(graph.memberships.drop("link").distinct(), "node")
    members = materialize(components.toDF("invoice_id", "ring_id", "vendor_id"))
    group_stats = members.groupBy("ring_id").agg(
        count("*").alias("ring_invoices"),
        count_distinct("vendor_id").alias("ring_vendors"),
    )
    rings = group_stats.where(col("ring_vendors") > 1)
    return salted_lookup(members.drop("vendor_id"), rings, ["ring_id"], "inner")


def compute_distance_from_fraud(
    fields: DataFrame, vendors: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the nearest confirmed fraud and its distance in hops for each reachable invoice.

    Invoices are linked by unregistered details. The confirmed cases themselves are included.
    """
    confirmed_fraud = salted_lookup(
        fields, reviews.where("is_fraud"), ["invoice_id"], "left_semi"
    )
    sources = confirmed_fraud.select(col("invoice_id").alias("node"))
    return (
        link_by_unregistered_details(fields, vendors)
        .nearest(sources)
        .toDF("invoice_id", "hops", "source_id")
    )


def summarize_fraud_by_code(
    fields: DataFrame, vendors: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Summarize manual review results per result code, to show how well each code predicts fraud."""
    result_codes = once_per_invoice(
        validate(fields, vendors).select("invoice_id", "result_code")
    )
    return (
        result_codes.join(reviews, "invoice_id", "left")
        .groupBy("result_code")
        .agg(
            count("*").alias("invoices"),
            count("is_fraud").alias("reviewed"),
            count_if("is_fraud").alias("frauds"),
            avg(col("is_fraud").cast("int")).alias("fraud_rate"),
        )
    )
