"""Logistic regression helpers for the risk models."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
)

# Rounding precision for reproducible results. Further digits vary with task completion order.
WEIGHT_DECIMALS = 4
PROBABILITY_DECIMALS = 6


def build_feature_array(features: Sequence[Column]) -> Column:
    """Assemble numeric or boolean features into the ``signals`` array, replacing nulls with 0."""
    return array(*(coalesce(c.cast("double"), lit(0.0)) for c in features)).alias(
        "signals"
    )


def fit(examples: DataFrame, num_features: int) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts the boolean ``label`` from ``signals``.

    One all-zero example per class is added as a prior, so that fitting succeeds even when the
    training data is empty or contains only one class.
    """
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        array_repeat(lit(0.0), num_features).alias("signals"),
        (col("id") == 1).alias("label"),
    )
    training = examples.select("signals", "label").unionByName(prior)
    return LogisticRegression(regParam=0.001, maxIter=20, tol=1e-4).fit(
        training.select(
            array_to_vector("signals").alias("features"), col("label").cast("double")
        )
    )


def predict_probability(
    model: LogisticRegressionModel, df: DataFrame, output_col: str
) -> DataFrame:
    """Replace ``signals`` with the positive-class probability, strictly between 0 and 1.

    The weights are inlined in a column expression, so no model object is sent to the executors.
    """
    intercept, *weights = np.round(
        [model.intercept, *model.coefficients], WEIGHT_DECIMALS
    ).tolist()
    terms = (col("signals")[index] * weight for index, weight in enumerate(weights))
    probability = F.round(
        1 / (1 + exp(-sum(terms, lit(intercept)))), PROBABILITY_DECIMALS
    )
    epsilon = 10.0**-PROBABILITY_DECIMALS
    clipped = least(greatest(probability, lit(epsilon)), lit(1 - epsilon))
    return df.withColumn(output_col, clipped).drop("signals")
