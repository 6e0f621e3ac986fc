"""Previews, review samples and volume estimates for large invoice datasets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    row_number,
)

from billwarden.functions.draws import uniform
from billwarden.functions.text import name_key, null_if_empty, strip
from billwarden.functions.times import format_month
from billwarden.operators.extraction import once_per_invoice
from billwarden.scaling.joins import lookup_join
from billwarden.sources.storage import materialize


def take_first_invoices(df: DataFrame, count: int = 3) -> DataFrame:
    """Return the ``count`` invoices with the lowest ids, with their ``position``.

    The ids are collected first so that predicate pushdown can skip nearly all of the table.
    """
    sorted_ids = df.select("invoice_id").distinct().orderBy("invoice_id")
    lowest_ids = [row.invoice_id for row in sorted_ids.take(count)]
    position = array_position(lit(lowest_ids), col("invoice_id")).cast("int")
    selected = df.where(col("invoice_id").isin(lowest_ids))
    return once_per_invoice(selected).withColumn("position", position)


def sample_for_review(
    verdicts: DataFrame, max_per_code: int = 100, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample stratified by result code, with sampling weights."""
    invoices = once_per_invoice(verdicts.select("invoice_id", "result_code"))
    code_counts = invoices.groupBy("result_code").agg(
        F.count("*").alias("code_invoices")
    )
    # Spark applies the limit before the shuffle: at most ``max_per_code`` rows per code and task.
    sample_window = Window.partitionBy("result_code").orderBy(
        uniform("invoice_id", seed, "review"), "invoice_id"
    )
    ranked = invoices.withColumn("place", row_number().over(sample_window))
    sampled = ranked.where(col("place") <= max_per_code).drop("place")
    weight = col("code_invoices") / least("code_invoices", lit(max_per_code))
    return lookup_join(sampled, code_counts, ["result_code"]).withColumn(
        "weight", weight
    )


def estimate_distinct_senders(fields: DataFrame, precision: int = 14) -> DataFrame:
    """Count invoices and estimate distinct senders and accounts, per month and overall.

    The estimates come from HyperLogLog sketches of ``2 ** precision`` registers, whose standard
    error is 0.8% by default. The overall row, labelled ``all``, merges the monthly sketches.
    """
    sketch_cols = {
        "senders": null_if_empty(name_key("name")),
        "accounts": null_if_empty(strip("bank_account")),
    }
    period = format_month("received_at").alias("period")
    sketches = fields.groupBy(period).agg(
        *(
            hll_sketch_agg(value, precision).alias(name)
            for name, value in sketch_cols.items()
        )
    )
    invoices = once_per_invoice(fields.select("invoice_id", "received_at"))
    invoice_counts = invoices.groupBy(period).agg(F.count("*").alias("invoices"))
    monthly = materialize(invoice_counts.join(sketches, "period"))
    overall = monthly.agg(
        lit("all").alias("period"),
        coalesce(F.sum("invoices"), lit(0)).alias("invoices"),
        *(hll_union_agg(name).alias(name) for name in sketch_cols),
    )
    estimates = {name: hll_sketch_estimate(name) for name in sketch_cols}
    return monthly.unionByName(overall).withColumns(estimates)
