"""DuckDB reference SQL for the ``audit`` queries."""

from billwarden.queries.common_sql import (
    FAILURE_COUNTS,
    PARSED_LINES,
    VALID_VERDICTS,
    alert_body,
    result_comment,
    key,
    month,
    to_utc,
)
from billwarden.queries.settings import ADDRESSES

_DISTINCT_CHECKS_SQL = """
    SELECT DISTINCT invoice_id, date_of_check AS checked_at, validation_success AS passed
    FROM audit_log WHERE date_of_check IS NOT NULL AND validation_success IS NOT NULL"""

PARSED_LINES_SQL = PARSED_LINES

FAILURE_ALERTS_SQL = f"""
SELECT invoice_id, checked_at, '{ADDRESSES.sender}' AS sender, '{ADDRESSES.recipient}' AS recipient,
    'Failed Invoice Validation' AS subject, {alert_body("checked_at")} AS body
FROM ({VALID_VERDICTS}) WHERE result_code > 1
"""

DAILY_DIGESTS_SQL = f"""
SELECT {key("name")} AS name_key, {to_utc("checked_at")}::DATE AS day,
    count(DISTINCT invoice_id) AS invoices, {FAILURE_COUNTS},
    min(checked_at) AS first_failed_at, max(checked_at) AS last_failed_at
FROM ({VALID_VERDICTS}) WHERE result_code > 1 GROUP BY ALL
"""

AUDIT_ARCHIVE_SQL = f"""
SELECT *, count(*) AS copies, {month("date_of_check")} AS check_month FROM audit_log GROUP BY ALL
"""

AUDIT_DEFECTS_SQL = f"""
SELECT audit_log.*,
    CASE WHEN validation_success <> (code < 2) THEN 'contradicting_flag'
        WHEN validation_success IS NULL THEN 'no_outcome' WHEN date_of_check IS NULL THEN 'no_date'
        WHEN company IS NULL THEN 'no_company'
        WHEN code IS NULL THEN 'unknown_comment' END AS defect,
    count(*) AS copies
FROM audit_log LEFT JOIN range(-1, 5) codes(code) ON comments = {result_comment("code")}
WHERE defect IS NOT NULL GROUP BY ALL
"""

INVOICE_STATUSES_SQL = f"""
SELECT invoice_id, first(passed ORDER BY checked_at DESC, passed) AS validation_success,
    min(checked_at) AS first_checked_at, max(checked_at) AS last_checked_at
FROM ({_DISTINCT_CHECKS_SQL} UNION ALL SELECT invoice_id, checked_at, result_code < 2 FROM ({VALID_VERDICTS}))
GROUP BY invoice_id
"""

RESOLUTION_TIMES_SQL = f"""
WITH opened AS (
    SELECT *, min(checked_at) FILTER (NOT passed) OVER (PARTITION BY invoice_id) AS first_failed_at
    FROM ({_DISTINCT_CHECKS_SQL})),
closed AS (
    SELECT *, min(checked_at) FILTER (passed AND checked_at > first_failed_at)
        OVER (PARTITION BY invoice_id) AS resolved_at
    FROM opened WHERE first_failed_at IS NOT NULL)
SELECT invoice_id, first_failed_at, resolved_at,
    (epoch_us(resolved_at) - epoch_us(first_failed_at)) // 1000000 AS seconds_to_resolve,
    count(*) FILTER (NOT passed AND checked_at < coalesce(resolved_at, 'infinity')) AS failed_checks
FROM closed GROUP BY ALL
"""
