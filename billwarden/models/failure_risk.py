"""Predict the probability that an invoice fails validation from its company, cost and date."""

import math
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, ln, weekday, when, zeroifnull

from billwarden.functions.text import name_key
from billwarden.functions.times import timestamp_literal, to_utc_date
from billwarden.models import classifier
from billwarden.scaling.joins import salted_lookup
from billwarden.sources.storage import escape_glob, materialize_with_stats

# Pseudo-count that shrinks the statistics of companies with few checks towards the global mean.
PRIOR_CHECKS = 5

# A cost this many times above or below the company's typical cost is treated as a data entry error.
IMPLAUSIBLE_FACTOR = 20


@dataclass(frozen=True)
class FailureModel:
    """Per-company historical statistics and a logistic regression on features derived from them."""

    companies: DataFrame
    regression: LogisticRegressionModel

    @classmethod
    def train(cls, history: DataFrame) -> Self:
        """Train on the checks with a known outcome."""
        contributions = _check_stat_contributions()
        checks = _add_company_key_and_log_cost(
            history.where(isnotnull("validation_success"))
        )
        sums = (F.sum(value).alias(name) for name, value in contributions.items())
        company_stats = materialize_with_stats(checks.groupBy("company_key").agg(*sums))
        # Leave-one-out: exclude each check from its company's statistics, as at scoring time.
        features = _build_features(
            company_stats,
            {name: col(name) - contributions[name] for name in contributions},
        )
        examples = salted_lookup(checks, company_stats, ["company_key"]).select(
            classifier.build_feature_array(features),
            (~col("validation_success")).alias("label"),
        )
        return cls(company_stats, classifier.fit(examples, len(features)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        company_stats = spark.read.parquet(escape_glob(f"{path}/companies"))
        return cls(company_stats, LogisticRegressionModel.load(f"{path}/regression"))

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.companies.write.parquet(f"{path}/companies")
        self.regression.save(f"{path}/regression")

    def score(self, history: DataFrame) -> DataFrame:
        """Return each row's ``failure_probability``, using global averages for unseen companies."""
        features = _build_features(
            self.companies,
            {name: zeroifnull(name) for name in _check_stat_contributions()},
        )
        enriched = salted_lookup(
            _add_company_key_and_log_cost(history), self.companies, ["company_key"]
        )
        inputs = enriched.select("row_id", classifier.build_feature_array(features))
        return classifier.predict_probability(
            self.regression, inputs, "failure_probability"
        )


def train_and_score(history: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Train on the checks before ``cutoff``, save the model and score the later checks."""
    is_before_cutoff = col("date_of_check") < timestamp_literal(cutoff)
    model = FailureModel.train(history.where(is_before_cutoff))
    model.save(model_path)
    return model.score(history.where(~is_before_cutoff))


def _add_company_key_and_log_cost(history: DataFrame) -> DataFrame:
    """Add ``company_key``, and ``log_cost``, which is null unless the cost is positive."""
    return history.withColumns(
        {"company_key": name_key("company"), "log_cost": ln("total_cost")}
    )


def _check_stat_contributions() -> dict[str, Column]:
    """Return one check's contribution to each company statistic.

    Only passed checks count towards the typical cost.
    """
    passed_log_cost = when(col("validation_success"), col("log_cost"))
    return {
        "checks": lit(1),
        "failures": (~col("validation_success")).cast("int"),
        "costs": passed_log_cost.isNotNull().cast("int"),
        "log_cost_sum": zeroifnull(passed_log_cost),
    }


def _build_features(
    company_stats: DataFrame, stat_cols: dict[str, Column]
) -> list[Column]:
    totals = company_stats.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in stat_cols)
    ).first()

    def smoothed_mean(sum_key: str, count_key: str, prior_mean: float) -> Column:
        return (stat_cols[sum_key] + PRIOR_CHECKS * prior_mean) / (
            stat_cols[count_key] + PRIOR_CHECKS
        )

    failure_rate = smoothed_mean(
        "failures", "checks", (totals.failures + 1) / (totals.checks + 2)
    )
    mean_log_cost = smoothed_mean(
        "log_cost_sum", "costs", totals.log_cost_sum / max(totals.costs, 1)
    )
    log_cost_ratio = col("log_cost") - mean_log_cost
    is_plausible = F.abs(log_cost_ratio) < math.log(IMPLAUSIBLE_FACTOR)
    is_weekend = weekday(to_utc_date("date_of_check")) >= 5
    return [
        ln(failure_rate / (1 - failure_rate)),
        when(is_plausible, log_cost_ratio),
        is_plausible,
        is_weekend,
    ]
