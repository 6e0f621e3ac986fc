"""Predict an invoice's vendor from vendor-specific text features, without using its name.

A feature (the ``mark`` column) is a hashed word or line that occurs mostly with one vendor, such as
its street, phone or account number. Each feature maps to a single vendor, so scoring takes one
lookup per feature regardless of the number of vendors.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    floor,
    max_by,
    min_by,
    struct,
    transform,
    xxhash64,
)

from billwarden.functions.fields import FIELD_PATTERNS, remove_name_line
from billwarden.functions.text import split_lines, words
from billwarden.functions.times import timestamp_literal
from billwarden.functions.verdicts import PASSED
from billwarden.operators.extraction import once_per_invoice, build_pattern_columns
from billwarden.operators.validation import validate
from billwarden.scaling.joins import lookup_join, salted_lookup
from billwarden.sources.storage import materialize

# Upper bound on a vote, approached by a feature on all of its vendor's invoices and no others.
# Votes are integers so that their sum does not depend on the order of addition.
MAX_VOTE_WEIGHT = 1000


def learn_feature_votes(examples: DataFrame, min_vote: float = 0.1) -> DataFrame:
    """Learn ``(mark, vendor_id, vote)`` feature weights from ``(vendor_id, text)`` rows."""
    invoice_counts = examples.groupBy("vendor_id").agg(count("*").alias("invoices"))
    majority_vendors = (
        examples.select("vendor_id", _explode_feature_hashes())
        .groupBy("mark", "vendor_id")
        .count()
        .groupBy("mark")
        .agg(
            max_by("vendor_id", "count").alias("vendor_id"),
            F.max("count").alias("own"),
            F.sum("count").alias("all"),
        )
        .where(col("own") * 2 > col("all"))
    )
    # Smooth by one so that an incidental word on a vendor's only invoice does not get a full vote.
    vote = col("own") / col("all") * col("own") / (col("invoices") + 1)
    return (
        lookup_join(majority_vendors, invoice_counts, ["vendor_id"])
        .where(vote >= min_vote)
        .select("mark", "vendor_id", floor(vote * MAX_VOTE_WEIGHT).alias("vote"))
    )


def predict_vendors(texts: DataFrame, feature_votes: DataFrame) -> DataFrame:
    """Return each invoice's ``predicted_vendor_id`` and a ``score`` from 0 to 1.

    Both are null if no feature matches.
    """
    top_vendor = min_by("vendor_id", struct(-col("votes"), "vendor_id"))
    predictions = (
        salted_lookup(
            texts.select("invoice_id", _explode_feature_hashes()),
            feature_votes,
            ["mark"],
            "inner",
            exploded=True,
        )
        .repartition("invoice_id")
        .transform(once_per_invoice)
        .groupBy("invoice_id", "vendor_id")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("invoice_id")
        .agg(
            top_vendor.alias("predicted_vendor_id"),
            (F.max("votes") / (F.sum("votes") + MAX_VOTE_WEIGHT)).alias("score"),
        )
    )
    return once_per_invoice(texts.select("invoice_id")).join(
        predictions, "invoice_id", "left"
    )


def train_and_attribute(
    texts: DataFrame, vendors: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on valid invoices before ``cutoff`` and predict vendors for later ones with a name."""
    is_before_cutoff = col("received_at") < timestamp_literal(cutoff)
    history = texts.where(is_before_cutoff).withColumns(
        build_pattern_columns(FIELD_PATTERNS)
    )
    passed = validate(history, vendors).where(col("result_code") == PASSED)
    examples = once_per_invoice(passed.select("invoice_id", "vendor_id", "text"))
    feature_votes = learn_feature_votes(materialize(examples))
    named_invoices = texts.where(
        ~is_before_cutoff & col("text").rlike(FIELD_PATTERNS["name"])
    )
    return predict_vendors(named_invoices, feature_votes)


def _explode_feature_hashes() -> Column:
    body = remove_name_line("text")
    hashes = transform(
        concat(words(body), split_lines(body)), lambda token: xxhash64(token)
    )
    return explode(array_distinct(hashes)).alias("mark")
