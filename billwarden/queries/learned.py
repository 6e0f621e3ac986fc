"""Machine learning jobs. Their results depend on fitted models, so they have no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from billwarden.models import attribution, failure_risk, field_finder, fraud
from billwarden.models.forecast import forecast_failures
from billwarden.models.layouts import cluster_layouts
from billwarden.models.unusual import compute_anomaly_scores
from billwarden.queries.settings import (
    HISTORY_CUTOFF,
    INVOICE_CUTOFF,
    LAST_TRAINING_DAY,
)
from billwarden.sources.storage import new_run_folder
from billwarden.sources.tables import TableReader


def score_invoice_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fraud probability for invoices from September 2023 on, training on earlier reviews.

    One row per invoice, for prioritizing alerts. The model is a logistic regression on the vendor
    checks and the rarity of each detail, and is saved for later runs.
    """
    tables = TableReader(spark, data_dir)
    model_path = new_run_folder(spark, "fraud-model")
    reviews = tables.read("invoice_reviews")
    return fraud.train_and_score(
        tables.fields(), tables.vendors(), reviews, INVOICE_CUTOFF, model_path
    )


def score_unusual_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each invoice's name and details are relative to other invoices.

    One row per invoice, with a score from 0 to 1. Scoring is unsupervised and needs neither reviews
    nor the vendor master, so it works from a cold start and for unknown senders.
    """
    return compute_anomaly_scores(TableReader(spark, data_dir).fields())


def predict_validation_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict failure probability for checks from October 2023 on, training on earlier history.

    One row per check. The features are the company's validation history and the cost relative to
    that company's typical cost. The model is saved for later runs.
    """
    history = TableReader(spark, data_dir).history()
    model_path = new_run_folder(spark, "failure-model")
    return failure_risk.train_and_score(history, HISTORY_CUTOFF, model_path)


def forecast_daily_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the daily number of failed checks for the first 28 days of October 2023.

    Used to plan manual review capacity. Each forecast is a recency-weighted mean of the same
    weekday through the end of September.
    """
    return forecast_failures(TableReader(spark, data_dir).history(), LAST_TRAINING_DAY)


def attribute_vendor_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the vendor of invoices from September 2023 on from their text, minus the name line.

    Useful when OCR misreads the name. The model trains on earlier invoices that passed validation.
    One row per invoice with a name; ``predicted_vendor_id`` and ``score`` are null if there is no
    candidate vendor.
    """
    tables = TableReader(spark, data_dir)
    return attribution.train_and_attribute(
        tables.texts(), tables.vendors(), INVOICE_CUTOFF
    )


def learn_field_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every invoice's four fields with confidence scores, training on earlier invoices.

    The model skips headings, fax numbers and retired accounts, and handles formats that the fixed
    regexes miss. Labels come from the vendor master, so no manual labeling is needed.
    """
    tables = TableReader(spark, data_dir)
    return field_finder.train_and_extract(
        tables.texts(), tables.vendors(), INVOICE_CUTOFF
    )


def cluster_invoice_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster invoices by layout, and report regex coverage and changes from the sender's usual one.

    One row per invoice. A low ``layout_coverage`` means new extraction patterns are needed, and
    ``layout_changed`` can indicate that someone else wrote the invoice.
    """
    return cluster_layouts(TableReader(spark, data_dir).texts())
