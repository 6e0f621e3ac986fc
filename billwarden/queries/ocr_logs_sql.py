"""DuckDB reference SQL for the ``ocr_logs`` queries."""

from billwarden.queries.common_sql import (
    FIELD_PATTERNS,
    extract_field,
    to_utc,
    with_fields,
    with_verdicts,
)

_POLLS = """(
    SELECT *, coalesce(list_aggregate([l.text || chr(10) FOR l IN lines], 'string_agg', ''), '')
        AS text
    FROM (
        SELECT operation_id, polled_at, status,
            coalesce(status NOT IN ('notStarted', 'running'), true) AS is_final,
            CASE WHEN status = 'succeeded' AND pages IS NOT NULL
                THEN [l FOR l IN flatten([p.lines FOR p IN pages]) IF l.text IS NOT NULL]
                ELSE [] END AS lines
        FROM (SELECT DISTINCT ON (operation_id, polled_at) * FROM ocr_polls)))"""

_FIRST_FINAL_POLLS = f"""(
    SELECT * FROM {_POLLS} WHERE is_final
    QUALIFY polled_at = min(polled_at) OVER (PARTITION BY operation_id))"""

OPERATION_OUTCOMES_SQL = f"""
WITH paired AS (
    SELECT s.*, p.polled_at, p.status, min(p.polled_at) FILTER (p.is_final)
        OVER (PARTITION BY invoice_id, submitted_at) AS finished_at
    FROM (SELECT DISTINCT invoice_id, submitted_at,
            string_split(operation_location, '/')[-1] AS operation_id FROM ocr_submissions) s
    LEFT JOIN {_POLLS} p ON s.operation_id = p.operation_id
        AND epoch_us(polled_at) - epoch_us(submitted_at) BETWEEN 0 AND 120000000)
SELECT invoice_id, submitted_at, operation_id,
    CASE WHEN operation_id IS NULL THEN 'refused' WHEN finished_at IS NULL THEN 'timeout'
        WHEN bool_or(polled_at = finished_at AND status = 'succeeded') THEN 'succeeded'
        ELSE 'failed' END AS outcome,
    finished_at, count(polled_at) FILTER (polled_at <= coalesce(finished_at, polled_at)) AS polls
FROM paired GROUP BY invoice_id, submitted_at, operation_id, finished_at
"""

OPERATION_TEXTS_SQL = f"""
SELECT operation_id, status, text, len(lines)::INT AS line_count FROM {_FIRST_FINAL_POLLS}
"""

COMPLETED_TEXTS_SQL = f"""
SELECT invoice_id, submitted_at, o.operation_id, finished_at, text
FROM ({OPERATION_OUTCOMES_SQL}) o
JOIN {_POLLS} p ON o.operation_id = p.operation_id AND finished_at = polled_at
WHERE outcome = 'succeeded'
"""

_LATEST_OCR_RESULTS = f"""(
    SELECT DISTINCT ON (invoice_id) invoice_id, operation_id, text
    FROM (SELECT DISTINCT invoice_id FROM ocr_submissions)
    LEFT JOIN ({COMPLETED_TEXTS_SQL}) USING (invoice_id) ORDER BY submitted_at DESC)"""

RESPONSE_VERDICTS_SQL = f"""
SELECT invoice_id, operation_id, name, result_code
FROM {with_verdicts(with_fields(_LATEST_OCR_RESULTS))}
"""

UNREAD_INVOICES_SQL = f"""
SELECT invoice_id, count(*) AS attempts, min(submitted_at) AS first_submitted_at,
    max(submitted_at) AS last_submitted_at, arg_max(outcome, submitted_at) AS last_outcome
FROM ({OPERATION_OUTCOMES_SQL}) GROUP BY invoice_id HAVING NOT bool_or(outcome = 'succeeded')
"""

DAILY_SERVICE_LEVELS_SQL = f"""
WITH days AS (
    SELECT {to_utc("submitted_at")}::DATE AS day, count(*) AS submissions,
        count(*) FILTER (outcome = 'succeeded') AS succeeded,
        count(*) FILTER (outcome = 'failed') AS failed,
        count(*) FILTER (outcome = 'timeout') AS timed_out,
        count(*) FILTER (outcome = 'refused') AS refused, sum(polls)::BIGINT AS polls,
        list_sort(list((epoch_us(finished_at) - epoch_us(submitted_at)) // 1000)
            FILTER (outcome = 'succeeded')) AS waits
    FROM ({OPERATION_OUTCOMES_SQL}) GROUP BY day)
SELECT * EXCLUDE (waits), waits[(succeeded + 1) // 2] AS median_wait_ms,
    waits[(95 * succeeded + 99) // 100] AS p95_wait_ms
FROM days
"""

LOW_CONFIDENCE_FIELDS_SQL = " UNION ALL ".join(
    f"""
    SELECT operation_id, '{field}' AS field, {extract_field(field)} AS field_value,
        [l.confidence FOR l IN lines IF regexp_matches(l.text, '{pattern}')][1] AS confidence
    FROM {_FIRST_FINAL_POLLS} WHERE confidence < 0.8"""
    for field, pattern in FIELD_PATTERNS.items()
)
