"""Cluster invoices by the template they were generated from.

With numbers and email addresses masked, a template's static lines, such as ``Total due: $9``, are
identical across its invoices. Lines that nearly always co-occur are linked in a graph, and each
connected component forms a *block*. An invoice's layout is its most widely used block, excluding
boilerplate shared by several templates.

All thresholds compare lines with each other and are independent of the table size, so any number
of templates can be detected and two invoices are enough to identify one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    mode,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from billwarden.functions.fields import DETAIL_PATTERNS
from billwarden.functions.text import DETAIL_FIELDS, NON_SPACE, name_key, split_lines
from billwarden.operators.extraction import extract_fields, once_per_invoice
from billwarden.scaling.graphs import connected_components
from billwarden.scaling.joins import lookup_join, salted_lookup
from billwarden.scaling.windows import with_row_number
from billwarden.sources.storage import materialize_with_stats

# Minimum Jaccard similarity, over both invoices and senders, for two lines to be linked.
MIN_COOCCURRENCE = 0.75
# Blocks with fewer lines, such as a street and its town, do not count as templates.
MIN_BLOCK_LINES = 3
# A block is sender-specific if one sender accounts for at least this share of its invoices.
MIN_OWNER_SHARE = 0.8


def cluster_layouts(texts: DataFrame) -> DataFrame:
    """Return each invoice's ``layout_id``, ``typical_lines`` and the share of those lines it contains.

    These are null for an invoice that matches no layout. ``layout_coverage`` is the share of the
    layout's invoices with all three details extracted; a low value means new patterns are needed.
    ``layout_changed`` flags invoices that deviate from their sender's most frequent layout, whether
    they use another known layout or an unrecognized one.
    """
    invoices = materialize_with_stats(_mask_invoices(texts))
    occurrences = invoices.select(
        "invoice_id", "name_key", explode("lines").alias("wording")
    )
    occurrences = occurrences.withColumn("line", xxhash64("wording"))
    line_stats = occurrences.groupBy("line").agg(
        *_usage_count_aggregates(), first("wording").alias("wording")
    )
    line_stats = materialize_with_stats(line_stats.where("invoices > 1"))
    occurrences = occurrences.drop("wording")
    blocks = materialize_with_stats(_build_line_blocks(occurrences, line_stats))
    best_blocks = _select_best_blocks(occurrences, blocks)
    assigned = materialize_with_stats(
        invoices.drop("lines").join(best_blocks, "invoice_id", "left")
    )

    matched = assigned.where(isnotnull("block"))
    block_stats = matched.groupBy("block").agg(
        (-count("*")).alias("rarity"), avg("complete").alias("layout_coverage")
    )
    layouts = with_row_number(block_stats, ["rarity", "block"], "layout_id").join(
        blocks, "block"
    )
    layout_id = col("layout_id").cast("int")
    layouts = materialize_with_stats(
        layouts.select("block", layout_id, "typical_lines", "layout_coverage")
    )
    with_layout = salted_lookup(assigned, layouts, ["block"])
    usual_layouts = (
        with_layout.where(col("name_key") != "")
        .groupBy("name_key")
        .agg(mode("layout_id", deterministic=True).alias("usual_layout_id"))
    )
    layout_changed = isnotnull("usual_layout_id") & ~layout_id.eqNullSafe(
        col("usual_layout_id")
    )
    joined = salted_lookup(
        with_layout,
        materialize_with_stats(usual_layouts),
        ["name_key"],
        origin=assigned,
    )
    return joined.withColumn("layout_changed", layout_changed).drop("block", "complete")


def _mask_invoices(texts: DataFrame) -> DataFrame:
    masked = regexp_replace("text", rf"(?<!{NON_SPACE}){DETAIL_PATTERNS['email']}", "@")
    lines = array_distinct(
        split_lines(regexp_replace(masked, r"\p{Nd}[\p{Nd},.]*", "9"))
    )
    invoices = extract_fields(texts.withColumn("lines", lines)).select(
        "invoice_id",
        name_key("name").alias("name_key"),
        concat(*DETAIL_FIELDS).isNotNull().cast("int").alias("complete"),
        "lines",
    )
    return once_per_invoice(invoices)


def _usage_count_aggregates() -> list[Column]:
    return [count_distinct("name_key").alias("senders"), count("*").alias("invoices")]


def _build_line_blocks(occurrences: DataFrame, line_stats: DataFrame) -> DataFrame:
    """Return each ``block`` with its ``lines``, their text and its number of ``senders``."""
    line_with_counts = struct("senders", "invoices", "line")
    ranked = (
        salted_lookup(
            occurrences, line_stats.drop("wording"), ["line"], "inner", exploded=True
        )
        .groupBy("invoice_id", "name_key")
        .agg(sort_array(collect_list(line_with_counts)).alias("ranked"))
    )

    def jaccard(count_col: str) -> Column:
        return col(count_col) / (
            col("one")[count_col] + col("other")[count_col] - col(count_col)
        )

    def has_similar_counts(count_col: str) -> Column:
        left = col("one")[count_col]
        right = col("other")[count_col]
        return least(left, right) >= MIN_COOCCURRENCE * greatest(left, right)

    # Jaccard similarity is at most the smaller count over the larger, so prune pairs by that ratio.
    cooccurring_pairs = (
        ranked.select("name_key", "ranked", posexplode("ranked").alias("place", "one"))
        .withColumn(
            "other", explode(F.slice("ranked", col("place") + 2, size("ranked")))
        )
        .where(has_similar_counts("senders") & has_similar_counts("invoices"))
        .groupBy("one", "other")
        .agg(*_usage_count_aggregates())
        .where(least(jaccard("senders"), jaccard("invoices")) >= MIN_COOCCURRENCE)
    )
    components = connected_components(
        cooccurring_pairs.select("one.line", "other.line")
    )
    return (
        components.toDF("line", "block")
        .join(line_stats, "line")
        .groupBy("block")
        .agg(
            collect_list("line").alias("lines"),
            array_join(sort_array(collect_list("wording")), " | ").alias(
                "typical_lines"
            ),
            F.max("senders").alias("senders"),
        )
        .where(size("lines") >= MIN_BLOCK_LINES)
    )


def _select_best_blocks(occurrences: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return ``(invoice_id, block, layout_fit)`` for invoices with at least half of a block's lines."""
    block_lines = blocks.select(
        "block", "senders", size("lines").alias("size"), explode("lines").alias("line")
    )
    candidates = materialize_with_stats(
        salted_lookup(occurrences, block_lines, ["line"], "inner", exploded=True)
        .groupBy("invoice_id", "name_key", "block", "senders")
        .agg((count("*") / F.max("size")).alias("layout_fit"))
        .where("layout_fit >= 0.5")
    )
    is_sender_specific = (F.max("count") >= MIN_OWNER_SHARE * F.sum("count")).alias(
        "is_own"
    )
    ownership = (
        candidates.groupBy("block", "name_key")
        .count()
        .groupBy("block")
        .agg(is_sender_specific)
    )
    # A block is boilerplate if most of its senders use it with a shared block that has fewer senders.
    shared_senders = when(~col("is_own"), col("senders"))
    min_shared_senders = F.min(shared_senders).over(Window.partitionBy("invoice_id"))
    boilerplate = (
        salted_lookup(candidates, ownership, ["block"])
        .withColumn("is_wider", col("senders") > min_shared_senders)
        .groupBy("block", "name_key")
        .agg(bool_or("is_wider").alias("is_wider"))
        .groupBy("block")
        .agg((count_if("is_wider") * 2 > count("*")).alias("is_boilerplate"))
    )
    best = F.max(
        struct(~col("is_boilerplate"), "senders", "layout_fit", "block")
    ).alias("best")
    selected = (
        lookup_join(candidates, materialize_with_stats(boilerplate), ["block"])
        .groupBy("invoice_id")
        .agg(best)
    )
    return selected.select("invoice_id", "best.block", "best.layout_fit")
