"""Forecast daily validation failures for planning manual review."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    weekday,
    zeroifnull,
)

from billwarden.functions.times import to_utc_date, to_utc_midnight
from billwarden.sources.storage import materialize


def forecast_failures(
    history: DataFrame, last_day: date, horizon: int = 28, half_life_days: float = 56
) -> DataFrame:
    """Return ``(day, expected_failures)`` for the ``horizon`` days after ``last_day``.

    Each forecast is the exponentially weighted mean for the same weekday up to ``last_day``, with a
    half-life of ``half_life_days``. A day without checks counts as 0 failures.
    """
    end_date = lit(last_day)
    daily_failures = materialize(
        history.where(col("date_of_check") < to_utc_midnight(date_add(end_date, 1)))
        .groupBy(to_utc_date("date_of_check").alias("day"))
        .agg(count_if(~col("validation_success")).alias("failures"))
    )
    calendar = daily_failures.agg(sequence(F.min("day"), end_date).alias("days"))
    observed = calendar.select(explode("days").alias("day")).join(
        daily_failures, "day", "left"
    )
    weight = F.pow(0.5, datediff(end_date, "day") / half_life_days)
    weighted_mean = try_divide(F.sum(weight * zeroifnull("failures")), F.sum(weight))
    weekday_means = observed.groupBy(weekday("day").alias("weekday")).agg(
        weighted_mean.alias("mean")
    )

    day_offsets = history.sparkSession.range(1, horizon + 1, numPartitions=1)
    forecast_days = day_offsets.select(
        date_add(end_date, col("id").cast("int")).alias("day")
    )
    expected = coalesce("mean", observed.agg(weighted_mean).scalar(), lit(0.0))
    return forecast_days.join(
        weekday_means, weekday("day") == col("weekday"), "left"
    ).select("day", expected.alias("expected_failures"))
