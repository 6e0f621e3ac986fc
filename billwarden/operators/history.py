"""Generate synthetic validation history of any size as input for reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from billwarden.functions.draws import (
    sample_amount,
    sample_choice,
    sample_index,
    sample_utc_midnight,
    uniform,
)
from billwarden.functions.verdicts import (
    FAILING_CODES,
    PASSED,
    code_to_comment,
    is_success,
)
from billwarden.scaling.joins import lookup_join
from billwarden.scaling.windows import with_row_number

# Date range to sample from (end exclusive), and cost ranges for passed and failed invoices.
START_DATE = date(2023, 10, 1)
END_DATE = date(2023, 10, 31)
PASSED_COST_RANGE = (500, 3500)
FAILED_COST_RANGE = (1000, 5200)


def generate_history(
    companies: DataFrame,
    num_rows: int,
    seed: int,
    start: date = START_DATE,
    end: date = END_DATE,
) -> DataFrame:
    """Generate ``num_rows`` checks from ``(company, failure_rate)`` rows, deterministically per seed."""
    company_count = companies.count()
    if num_rows and not company_count:
        raise ValueError("history needs at least one company")

    def draw_uniform(purpose: str) -> Column:
        return uniform("row_id", seed, purpose)

    row_ids = companies.sparkSession.range(num_rows).toDF("row_id")
    sampled = row_ids.withColumn(
        "number", sample_index(draw_uniform("company"), company_count) + 1
    )
    checks = lookup_join(
        sampled, with_row_number(companies, ["company"], "number"), ["number"]
    ).withColumn(
        "result_code",
        sample_outcome(
            draw_uniform("outcome"), draw_uniform("reason"), col("failure_rate")
        ),
    )
    success = is_success("result_code")
    return checks.select(
        "row_id",
        "company",
        success.alias("validation_success"),
        code_to_comment("result_code").alias("comments"),
        sample_utc_midnight(draw_uniform("day"), start, end).alias("date_of_check"),
        sample_cost(draw_uniform("cost"), success).alias("total_cost"),
    )


def sample_outcome(
    outcome_draw: Column, reason_draw: Column, failure_rate: Column
) -> Column:
    """Sample a result code that fails at ``failure_rate``, with all three failure codes equally likely."""
    failure_code = sample_choice(reason_draw, FAILING_CODES)
    return when(outcome_draw < failure_rate, failure_code).otherwise(PASSED)


def sample_cost(draw: Column, success: Column) -> Column:
    """Sample a cost from the range for the check's outcome."""
    passed_cost = sample_amount(draw, *PASSED_COST_RANGE)
    failed_cost = sample_amount(draw, *FAILED_COST_RANGE)
    return when(success, passed_cost).otherwise(failed_cost)
