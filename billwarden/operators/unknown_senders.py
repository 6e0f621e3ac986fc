"""Vendor matching for invoices that skipped validation because the sender name is unknown."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    length,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from billwarden.functions.fields import FIELD_PATTERNS, vendor_name
from billwarden.functions.text import (
    DETAIL_FIELDS,
    null_if_placeholder,
    name_key,
    split_lines,
)
from billwarden.functions.verdicts import first_mismatch_code
from billwarden.operators.extraction import once_per_invoice, build_pattern_columns
from billwarden.operators.validation import (
    differs,
    deduplicate_vendors_by_name,
    filter_unknown_vendor_invoices,
    build_vendor_lookup,
)
from billwarden.scaling.joins import lookup_join, salted_lookup
from billwarden.scaling.similar_strings import join_within_two_edits
from billwarden.sources.storage import materialize, materialize_with_stats


def count_unknown_names(fields: DataFrame, vendors: DataFrame) -> DataFrame:
    """Count the ``invoices`` per unknown ``name_key``."""
    unmatched = once_per_invoice(
        filter_unknown_vendor_invoices(fields, vendors).select("invoice_id", "name_key")
    )
    return unmatched.groupBy("name_key").agg(count("*").alias("invoices"))


def find_frequent_unknown_names(
    fields: DataFrame, vendors: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the unknown names that account for at least ``min_share`` of unmatched invoices."""
    counts = materialize(count_unknown_names(fields, vendors))
    total = counts.agg(F.sum("invoices")).scalar()
    return counts.where(col("invoices") / total >= min_share)


def fuzzy_match_unknown_names(
    fields: DataFrame, vendors: DataFrame, min_length: int = 6
) -> DataFrame:
    """Match each unknown name to the closest vendor name within an edit distance of two."""
    counts = count_unknown_names(fields, vendors)
    unknown_names = materialize(counts.where(length("name_key") >= min_length))
    known_vendors = deduplicate_vendors_by_name(vendors).select(
        "vendor_key", "vendor_id", col("name").alias("vendor_name")
    )
    pairs = join_within_two_edits(
        unknown_names.select("name_key"), known_vendors.select("vendor_key")
    )
    return (
        lookup_join(
            pairs.toDF("name_key", "vendor_key", "distance"),
            known_vendors,
            ["vendor_key"],
            "inner",
        )
        .groupBy("name_key")
        .agg(F.min(struct("distance", "vendor_id", "vendor_name")).alias("nearest"))
        .join(unknown_names, "name_key")
        .select(
            "name_key",
            "nearest.vendor_id",
            "nearest.vendor_name",
            "nearest.distance",
            "invoices",
        )
    )


def match_by_details(fields: DataFrame, vendors: DataFrame) -> DataFrame:
    """Match each unknown sender's invoice to the vendor with the most equal details, at least two.

    Vendors are pre-aggregated per combination of details, so an invoice joins to at most four
    rows, regardless of how many vendors share its details.
    """
    vendor_index = (
        _explode_detail_combinations(vendors, "vendor_id")
        .groupBy("size", *DETAIL_FIELDS)
        .agg(F.min("vendor_id").alias("vendor_id"), count("*").alias("vendors"))
    )
    unmatched = once_per_invoice(
        filter_unknown_vendor_invoices(fields, vendors).select(
            "invoice_id", *DETAIL_FIELDS
        )
    )
    invoice_keys = _explode_detail_combinations(materialize(unmatched), "invoice_id")
    is_full_match = col("size") == len(DETAIL_FIELDS)
    full_match_id = F.min(when(is_full_match, col("vendor_id")))
    # A vendor matching all three details also matches all three pairs; -2 makes it count once.
    weight = when(is_full_match, -2).otherwise(1)
    return (
        salted_lookup(
            invoice_keys,
            materialize_with_stats(vendor_index),
            [*DETAIL_FIELDS, "size"],
            "inner",
        )
        .groupBy("invoice_id")
        .agg(
            coalesce(full_match_id, F.min("vendor_id")).alias("vendor_id"),
            F.max("size").alias("agreeing_details"),
            F.sum(weight * col("vendors")).alias("candidates"),
        )
    )


def recover_vendors_from_text(texts: DataFrame, vendors: DataFrame) -> DataFrame:
    """Validate unknown senders' invoices using the first text line that matches a vendor name."""
    with_name = texts.select("invoice_id", "text", vendor_name("text").alias("name"))
    unmatched = filter_unknown_vendor_invoices(with_name, vendors).select(
        "invoice_id", "text"
    )
    lines = unmatched.withColumns(build_pattern_columns(FIELD_PATTERNS)).select(
        "invoice_id",
        *DETAIL_FIELDS,
        posexplode(split_lines("text")).alias("index", "line")
    )
    keyed = lines.withColumn("name_key", name_key("line"))
    return (
        lookup_join(keyed, build_vendor_lookup(vendors), ["name_key"], "inner")
        .where(col("name_key") != "")
        .groupBy("invoice_id")
        .agg(
            (F.min("index") + 1).alias("line_number"),
            min_by("vendor_id", "index").alias("vendor_id"),
            min_by(first_mismatch_code(differs), "index").alias("result_code"),
        )
    )


def _explode_detail_combinations(df: DataFrame, id_col: str) -> DataFrame:
    """Explode each row into every combination of two or three of its identifying details.

    ``size`` is the number of details in the combination. Details outside it are null.
    """

    def build_combination(included: tuple[str, ...]) -> Column:
        values = (when(lit(d in included), col(d)).alias(d) for d in DETAIL_FIELDS)
        return struct(lit(len(included)).alias("size"), *values)

    cleaned = df.select(
        id_col, *(null_if_placeholder(detail).alias(detail) for detail in DETAIL_FIELDS)
    )
    combination_structs = array(
        *map(build_combination, [*combinations(DETAIL_FIELDS, 2), DETAIL_FIELDS])
    )
    non_null_count = sum(isnotnull(detail).cast("int") for detail in DETAIL_FIELDS)
    return cleaned.select(id_col, inline(combination_structs)).where(
        non_null_count == col("size")
    )
