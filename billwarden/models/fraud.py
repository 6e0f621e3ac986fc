"""Classifier that separates fraud from OCR errors and legitimate changes, trained on manual reviews."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, xxhash64

from billwarden.functions.text import DETAIL_FIELDS, null_if_placeholder
from billwarden.functions.times import timestamp_literal
from billwarden.models import classifier
from billwarden.models.unusual import compute_detail_anomaly_metrics
from billwarden.operators.validation import differs, match_vendors
from billwarden.scaling.joins import lookup_join
from billwarden.sources.storage import materialize


def build_fraud_features(fields: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return ``(invoice_id, received_at, signals)``. The features do not depend on any label."""
    account = null_if_placeholder("bank_account")
    # Give each invoice without an account a unique join key to avoid skew on nulls.
    join_key = when(account.isNull(), xxhash64("invoice_id")).otherwise(
        xxhash64(account)
    )
    invoices = compute_detail_anomaly_metrics(
        match_vendors(fields, vendors),
        "received_at",
        join_key.alias("account"),
        isnull("vendor_id").alias("unknown_sender"),
        *((isnotnull(d) & differs(d)).alias(f"{d}_differs") for d in DETAIL_FIELDS),
    )
    vendor_accounts = vendors.select(
        xxhash64(account).alias("account"), lit(True).alias("on_file")
    )
    return lookup_join(invoices, vendor_accounts.distinct(), ["account"]).select(
        "invoice_id", "received_at", classifier.build_feature_array(_build_features())
    )


def train(features: DataFrame, reviews: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier on the invoices in ``features`` that have a review label."""
    labels = reviews.select("invoice_id", col("is_fraud").alias("label")).dropna()
    return classifier.fit(features.join(labels, "invoice_id"), len(_build_features()))


def score(features: DataFrame, model: LogisticRegressionModel | str) -> DataFrame:
    """Predict each invoice's ``fraud_probability``, given a model or the path to a saved one."""
    model = LogisticRegressionModel.load(model) if isinstance(model, str) else model
    return classifier.predict_probability(
        model, features.select("invoice_id", "signals"), "fraud_probability"
    )


def train_and_score(
    fields: DataFrame,
    vendors: DataFrame,
    reviews: DataFrame,
    cutoff: datetime,
    model_path: str,
) -> DataFrame:
    """Train on the invoices received before ``cutoff``, save the model and score the rest."""
    features = materialize(build_fraud_features(fields, vendors))
    is_before_cutoff = col("received_at") < timestamp_literal(cutoff)
    model = train(features.where(is_before_cutoff), reviews)
    model.save(model_path)
    return score(features.where(~is_before_cutoff), model)


def _build_features() -> list[Column]:
    is_unregistered_account = isnotnull("bank_account_scatter") & isnull("on_file")
    features = [
        col("unknown_sender"),
        is_unregistered_account,
        when(is_unregistered_account, col("bank_account_scatter")),
    ]
    for detail in DETAIL_FIELDS:
        novelty = col(f"{detail}_novelty")
        scatter = col(f"{detail}_scatter")
        features += [col(f"{detail}_differs"), novelty, scatter, novelty * scatter]
    return features
