"""Unsupervised anomaly scoring of invoice details, without labels or vendor records.

*Novelty* is high if the sender has rarely used a value, and *scatter* is high if no single sender
dominates its use. A legitimate bank change has high novelty only, and a collection agency's account
has high scatter only. A fraudulent account reused under other companies' names has both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    nullif,
    posexplode,
    xxhash64,
)

from billwarden.functions.text import DETAIL_FIELDS, null_if_placeholder, name_key
from billwarden.operators.extraction import once_per_invoice
from billwarden.scaling.joins import lookup_join, salted_lookup
from billwarden.sources.storage import materialize

# The bank account has the highest weight because it receives the payment.
DETAIL_WEIGHTS = {"bank_account": 0.6, "email": 0.2, "phone": 0.2}

# Fraction of a detail's weight that novelty contributes when scatter is zero.
NOVELTY_ONLY_WEIGHT = 0.1


def compute_detail_anomaly_metrics(
    fields: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return one row per invoice with ``extra_columns``, ``<detail>_novelty`` and ``<detail>_scatter``.

    Both metrics range from 0 to 1 and are null if the invoice lacks the detail.
    """
    # Names and details are only counted, so shuffle their hashes instead of the full strings.
    hashes = [
        xxhash64(name_key("name")).alias("sender"),
        *map(_hash_detail, DETAIL_FIELDS),
    ]
    invoices = materialized = materialize(
        once_per_invoice(fields.select("invoice_id", *extra_columns, *hashes))
    )
    value_metrics = materialize(_compute_value_anomaly_metrics(invoices))
    for index, detail in enumerate(DETAIL_FIELDS):
        detail_metrics = value_metrics.where(col("detail") == index).select(
            "sender",
            col("value").alias(detail),
            col("novelty").alias(f"{detail}_novelty"),
            col("scatter").alias(f"{detail}_scatter"),
        )
        invoices = salted_lookup(
            invoices, detail_metrics, [detail, "sender"], origin=materialized
        )
    return invoices.drop("sender", *DETAIL_FIELDS)


def compute_anomaly_scores(fields: DataFrame) -> DataFrame:
    """Return each invoice's ``unusual_score``, from 0 to 1."""

    def detail_score(detail: str) -> Column:
        scatter_factor = NOVELTY_ONLY_WEIGHT + (1 - NOVELTY_ONLY_WEIGHT) * col(
            f"{detail}_scatter"
        )
        return coalesce(col(f"{detail}_novelty") * scatter_factor, lit(0.0))

    score = sum(
        detail_score(detail) * weight for detail, weight in DETAIL_WEIGHTS.items()
    )
    return compute_detail_anomaly_metrics(fields).select(
        "invoice_id", score.alias("unusual_score")
    )


def _hash_detail(detail: str) -> Column:
    """Hash the detail, returning null if it is missing or a placeholder."""
    null_hash = xxhash64(lit(None))
    return nullif(xxhash64(null_if_placeholder(detail)), null_hash).alias(detail)


def _compute_value_anomaly_metrics(invoices: DataFrame) -> DataFrame:
    """Compute ``novelty`` and ``scatter`` for each combination of sender, detail and value."""
    usage_counts = materialize(
        invoices.select(
            "sender", posexplode(array(*DETAIL_FIELDS)).alias("detail", "value")
        )
        .where(isnotnull("value"))
        .groupBy("sender", "detail", "value")
        .agg(count("*").alias("uses"))
    )
    sender_totals = usage_counts.groupBy("sender", "detail").agg(
        F.sum("uses").alias("sender_uses")
    )
    scatter = 1 - F.max("uses") / F.sum("uses")
    value_scatter = usage_counts.groupBy("value", "detail").agg(
        scatter.alias("scatter")
    )
    joined = lookup_join(
        lookup_join(usage_counts, sender_totals, ["sender", "detail"]),
        value_scatter,
        ["value", "detail"],
    )
    # Exclude the invoice's own occurrence, so a value seen only once has a novelty of 1.
    novelty = 1 - (col("uses") - 1) / col("sender_uses")
    return joined.select(
        "sender", "detail", "value", novelty.alias("novelty"), "scatter"
    )
