"""Reports over the validation history. Company names are stripped and lower-cased throughout."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    least,
    lit,
    percentile_approx,
    row_number,
    try_divide,
    unix_date,
    when,
)

from billwarden.functions.text import name_key
from billwarden.functions.times import format_month, to_utc_date, truncate_to_utc_month
from billwarden.functions.verdicts import failure_reason
from billwarden.scaling.joins import lookup_join, salted_lookup
from billwarden.scaling.windows import OrderedGroups, compute_lower_medians, running_sum
from billwarden.sources.storage import materialize, materialize_with_stats

RECENT_DAYS = 7
BASELINE_DAYS = 28


def summarize_failures_by_reason(history: DataFrame) -> DataFrame:
    """Aggregate the count and cost of failed checks by company, day and reason."""
    day = to_utc_date("date_of_check")
    reason = failure_reason("comments")
    return (
        _prepare_checks(history)
        .where("failed")
        .groupBy("company_key", day.alias("day"), reason.alias("reason"))
        .agg(count("*").alias("failures"), _sum_cost().alias("failed_cost"))
    )


def rank_company_risk(history: DataFrame, min_checks: int = 20) -> DataFrame:
    """Compute each company's failure rate and mean costs, and rank companies by failure rate.

    Companies with fewer than ``min_checks`` checks are not ranked.
    """
    failed = col("failed")
    cost = col("total_cost")

    def mean_cost(condition: Column) -> Column:
        costs = when(condition, cost)
        return try_divide(F.sum(costs).cast("double"), count(costs))

    company_stats = materialize(
        _prepare_checks(history, "company", "validation_success")
        .groupBy("company_key")
        .agg(
            count("*").alias("checks"),
            count_if(failed).alias("failures"),
            (count_if(failed) / count("*")).alias("failure_rate"),
            mean_cost(~failed).alias("mean_passed_cost"),
            mean_cost(failed).alias("mean_failed_cost"),
        )
        .withColumn("order", when(col("checks") >= min_checks, -col("failure_rate")))
    )
    tie_counts = company_stats.groupBy("order").count().where(isnotnull("order"))
    ranks = (
        OrderedGroups.of(tie_counts, [], ["order"])
        .scan(reached=running_sum("count"))
        .rows()
        .select("order", (col("reached") - col("count") + 1).alias("risk_rank"))
    )
    return salted_lookup(company_stats, ranks, ["order"]).drop("order")


def compute_monthly_totals(history: DataFrame) -> DataFrame:
    """Aggregate checks, cost and companies by month and outcome. Subtotals are labelled ``all``."""
    failed = col("failed")
    reason = failure_reason("comments")
    period = coalesce(format_month("date_of_check"), lit("unknown"))
    outcome = when(failed, reason).when(~failed, "passed").otherwise("unknown")
    per_company = (
        _prepare_checks(history)
        .groupBy(period.alias("period"), outcome.alias("outcome"), "company_key")
        .agg(count("*").alias("checks"), _sum_cost().alias("total_cost"))
    )
    agg_exprs = [
        coalesce(F.sum("checks"), lit(0)).alias("checks"),
        _sum_cost().alias("total_cost"),
        count_distinct("company_key").alias("companies"),
    ]
    # Aggregate the grand total separately so that it yields a row even when the history is empty.
    grouping_sets = per_company.groupingSets(
        [("period", "outcome"), ("period",), ("outcome",)], "period", "outcome"
    )
    return (
        grouping_sets.agg(*agg_exprs)
        .unionByName(per_company.agg(*agg_exprs), allowMissingColumns=True)
        .fillna("all", ["period", "outcome"])
    )


def rank_companies_by_failed_cost(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` companies by failed cost, with their share of its total."""
    company_costs = (
        _prepare_checks(history, "company", "date_of_check")
        .where(col("failed") & (col("total_cost") > 0))
        .groupBy(
            truncate_to_utc_month("date_of_check").alias("check_month"), "company_key"
        )
        .agg(count("*").alias("failures"), _sum_cost().alias("failed_cost"))
    )
    monthly_costs = company_costs.groupBy("check_month").agg(
        F.sum("failed_cost").alias("month_cost")
    )
    # Spark applies the limit before the shuffle: each task emits at most ``top_n`` rows per month.
    rank_window = Window.partitionBy("check_month").orderBy(
        desc("failed_cost"), "company_key"
    )
    ranked = company_costs.withColumn("position", row_number().over(rank_window))
    share = col("failed_cost").cast("double") / col("month_cost").cast("double")
    return (
        lookup_join(
            ranked.where(col("position") <= top_n), monthly_costs, ["check_month"]
        )
        .withColumn("cost_share", share)
        .select(
            "check_month",
            "position",
            "company_key",
            "failures",
            "failed_cost",
            "cost_share",
        )
    )


def compute_rolling_failure_rates(
    history: DataFrame, min_checks: int = 5, min_failures: int = 3, spike_ratio: int = 2
) -> DataFrame:
    """Compare the trailing 7-day failure rate with the prior 28 days, per company and day."""
    daily_counts = (
        _prepare_checks(history, "company", "validation_success", "date_of_check")
        .groupBy("company_key", to_utc_date("date_of_check").alias("day"))
        .agg(count("*").alias("checks"), count_if("failed").alias("failures"))
    )
    # Each window partition has at most one row per calendar day, regardless of check volume.
    company_window = Window.partitionBy("company_key").orderBy("day_number")
    windows = {
        "recent": company_window.rangeBetween(1 - RECENT_DAYS, 0),
        "baseline": company_window.rangeBetween(
            1 - RECENT_DAYS - BASELINE_DAYS, -RECENT_DAYS
        ),
    }
    rolling_sums = {
        f"{name}_{metric}": coalesce(F.sum(metric).over(window), lit(0))
        for name, window in windows.items()
        for metric in ("checks", "failures")
    }

    def multiply_counts(failures_col: str, checks_col: str) -> Column:
        return col(failures_col).cast("decimal(16,0)") * col(checks_col).cast(
            "decimal(16,0)"
        )

    recent_scaled = multiply_counts("recent_failures", "baseline_checks")
    baseline_scaled = multiply_counts("baseline_failures", "recent_checks")
    is_spike = (
        (least("recent_checks", "baseline_checks") >= min_checks)
        & (col("recent_failures") >= min_failures)
        & (recent_scaled >= baseline_scaled * spike_ratio)
    )
    return (
        daily_counts.withColumn("day_number", unix_date("day"))
        .withColumns(rolling_sums)
        .select(
            "company_key",
            "day",
            "recent_checks",
            try_divide("recent_failures", "recent_checks").alias("recent_rate"),
            "baseline_checks",
            try_divide("baseline_failures", "baseline_checks").alias("baseline_rate"),
            is_spike.alias("spike"),
        )
    )


def find_cost_outliers(
    history: DataFrame, deviations: float = 6, min_costs: int = 10
) -> DataFrame:
    """Return checks whose cost is an outlier for the company, by median absolute deviation (MAD).

    An outlier is more than ``deviations`` MADs from the company's median cost.
    """
    join_keys = ["company_key"]
    costs = _prepare_checks(history, "company", "total_cost").select(
        "row_id", *join_keys, "total_cost"
    )
    medians = materialize_with_stats(
        compute_lower_medians(costs, "company_key", "total_cost")
        .where(col("size") >= min_costs)
        .select(*join_keys, col("median").alias("median_cost"))
    )
    abs_deviation = F.abs(col("total_cost") - col("median_cost"))
    with_deviation = salted_lookup(costs, medians, join_keys, "inner").withColumn(
        "distance", abs_deviation
    )
    median_deviations = (
        compute_lower_medians(with_deviation, "company_key", "distance")
        .where(col("median") > 0)
        .select(*join_keys, col("median").alias("median_deviation"))
    )
    threshold = col("median_deviation") * lit(Decimal(str(deviations)))
    company_stats = materialize_with_stats(medians.join(median_deviations, join_keys))
    return salted_lookup(costs, company_stats, join_keys, "inner").where(
        abs_deviation > threshold
    )


def compute_cost_quantiles(history: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 cost by month and outcome, with a rank error of 1/``accuracy``."""
    quantiles = {"p50_cost": 0.5, "p90_cost": 0.9, "p99_cost": 0.99}
    estimates = percentile_approx("total_cost", list(quantiles.values()), accuracy)
    return (
        _prepare_checks(history, "date_of_check", "validation_success", "total_cost")
        .groupBy(
            truncate_to_utc_month("date_of_check").alias("check_month"),
            "validation_success",
        )
        .agg(
            count("*").alias("checks"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _prepare_checks(history: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in any of ``required_cols``, and add ``company_key`` and ``failed``."""
    for column in required_cols:
        history = history.where(isnotnull(column))
    failed = ~col("validation_success")
    return history.withColumns({"company_key": name_key("company"), "failed": failed})


def _sum_cost() -> Column:
    return coalesce(F.sum("total_cost"), lit(0)).cast("decimal(22,2)")
