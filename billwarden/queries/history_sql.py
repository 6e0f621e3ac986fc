"""DuckDB reference SQL for the ``history`` queries."""

from billwarden.queries.common_sql import key, month, to_utc

_CHECKS = rf"""(
    SELECT *, {key("company")} AS company_key, NOT validation_success AS failed,
        {to_utc("date_of_check")}::DATE AS day, {month("date_of_check")} AS check_month,
        coalesce(nullif(regexp_extract(comments, '\AValidation failed as (banking|email|phone) '
            || 'information not consistent with past invoices\z', 1), ''), 'other') AS reason
    FROM validation_history)"""

_COST_SUM = "coalesce(sum(total_cost), 0)::DECIMAL(22, 2)"

LOADED_HISTORY_SQL = """
SELECT company, validation_success::INT AS validation_success, comments, date_of_check, total_cost
FROM validation_history
"""

FAILURES_BY_REASON_SQL = f"""
SELECT company_key, day, reason, count(*) AS failures, {_COST_SUM} AS failed_cost
FROM {_CHECKS} WHERE failed GROUP BY ALL
"""

COMPANY_RISK_SQL = f"""
SELECT *, CASE WHEN checks >= 20 THEN
    rank() OVER (PARTITION BY checks >= 20 ORDER BY failure_rate DESC) END AS risk_rank
FROM (
    SELECT company_key, count(*) AS checks, count(*) FILTER (failed) AS failures,
        failures / checks AS failure_rate, avg(total_cost) FILTER (NOT failed) AS mean_passed_cost,
        avg(total_cost) FILTER (failed) AS mean_failed_cost
    FROM {_CHECKS} WHERE company IS NOT NULL AND failed IS NOT NULL GROUP BY company_key)
"""

MONTHLY_TOTALS_SQL = f"""
SELECT coalesce(p, 'all') AS period, coalesce(o, 'all') AS outcome, count(*) AS checks,
    {_COST_SUM} AS total_cost, count(DISTINCT company_key) AS companies
FROM (
    SELECT *, coalesce(strftime(day, '%Y-%m'), 'unknown') AS p,
        CASE WHEN failed IS NULL THEN 'unknown' WHEN failed THEN reason ELSE 'passed' END AS o
    FROM {_CHECKS})
GROUP BY CUBE (p, o)
"""

TOP_FAILED_COSTS_SQL = f"""
SELECT check_month,
    (row_number() OVER (PARTITION BY check_month ORDER BY failed_cost DESC, company_key))::INT
        AS position,
    company_key, failures, failed_cost,
    failed_cost::DOUBLE / (sum(failed_cost) OVER (PARTITION BY check_month))::DOUBLE AS cost_share
FROM (
    SELECT check_month, company_key, count(*) AS failures, {_COST_SUM} AS failed_cost FROM {_CHECKS}
    WHERE failed AND total_cost > 0 AND company IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
"""

ROLLING_RATES_SQL = f"""
WITH spans AS (
    SELECT DISTINCT company_key, day,
        count(*) OVER recent AS recent_checks,
        count(*) FILTER (failed) OVER recent AS recent_failed,
        count(*) OVER baseline AS baseline_checks,
        count(*) FILTER (failed) OVER baseline AS baseline_failed
    FROM {_CHECKS} WHERE company IS NOT NULL AND failed IS NOT NULL AND day IS NOT NULL
    WINDOW recent AS (PARTITION BY company_key ORDER BY day RANGE INTERVAL 6 DAY PRECEDING),
        baseline AS (PARTITION BY company_key ORDER BY day
            RANGE BETWEEN INTERVAL 34 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING))
SELECT company_key, day, recent_checks, recent_failed / recent_checks AS recent_rate,
    baseline_checks, baseline_failed / nullif(baseline_checks, 0) AS baseline_rate,
    recent_checks >= 5 AND baseline_checks >= 5 AND recent_failed >= 3
        AND recent_failed * baseline_checks >= 2 * baseline_failed * recent_checks AS spike
FROM spans
"""

COST_OUTLIERS_SQL = f"""
WITH costs AS (
    SELECT row_id, company_key, total_cost,
        quantile_disc(total_cost, 0.5) OVER (PARTITION BY company_key) AS median_cost
    FROM {_CHECKS} WHERE company IS NOT NULL AND total_cost IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY company_key) >= 10)
SELECT *, quantile_disc(abs(total_cost - median_cost), 0.5) OVER (PARTITION BY company_key)
    AS median_deviation
FROM costs QUALIFY median_deviation > 0 AND abs(total_cost - median_cost) > 6 * median_deviation
"""
