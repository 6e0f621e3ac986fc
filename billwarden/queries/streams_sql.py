"""DuckDB reference SQL for the queries in ``streams``, written as batch queries over all rows."""

from billwarden.queries.common_sql import (
    FAILURE_COUNTS,
    DISTINCT_FIELDS,
    VALID_VERDICTS,
    VERDICTS,
    result_comment,
    key,
    strip,
)
from billwarden.queries.scans_sql import FILE_VERDICTS
from billwarden.queries.vendors_sql import LATEST_STATES

ARRIVED_FILE_VERDICTS_SQL = f"""
SELECT path, name, result_code, modified_at AS checked_at FROM {FILE_VERDICTS}
"""

STREAMED_AUDIT_SQL = f"""
SELECT invoice_id, checked_at AS date_of_check, name AS company,
    result_code < 2 AS validation_success, {result_comment("result_code")} AS comments,
    (result_code > 1)::BIGINT AS alerts
FROM ({VALID_VERDICTS})
"""

INCIDENTS_SQL = f"""
WITH marked AS (
    SELECT *, epoch_us(checked_at) - lag(epoch_us(checked_at))
        OVER (PARTITION BY name_key ORDER BY checked_at) > 6 * 3600000000 AS opens
    FROM (SELECT *, {key("name")} AS name_key FROM ({VALID_VERDICTS}) WHERE result_code > 1))
SELECT name_key, min(checked_at) AS started_at, max(checked_at) AS last_failed_at,
    count(*) AS failures, count(*) FILTER (result_code = 2) AS bank_failures
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY name_key ORDER BY checked_at) AS incident
    FROM marked)
GROUP BY name_key, incident
"""

VENDOR_STATES_SQL = f"""
SELECT vendor_id, if(deleted, NULL, name) AS name, if(deleted, NULL, bank_account) AS bank_account,
    if(deleted, NULL, email) AS email, if(deleted, NULL, phone) AS phone, deleted,
    change_id AS last_change_id
FROM {LATEST_STATES}
"""

HOURLY_VERDICTS_SQL = f"""
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS invoices,
    count(*) FILTER (result_code = 1) AS passed, count(*) FILTER (result_code = -1) unknown_vendor,
    count(*) FILTER (result_code = 0) AS rejected, {FAILURE_COUNTS}
FROM {VERDICTS} GROUP BY hour_start
"""

ACCOUNT_REGISTER_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY name_key ORDER BY first_received_at, first_invoice_id) > 1
    AS is_change
FROM (
    SELECT {key("name")} AS name_key, {strip("bank_account")} AS bank_account,
        first(invoice_id ORDER BY received_at, invoice_id) AS first_invoice_id,
        min(received_at) AS first_received_at, count(*) AS invoices
    FROM {DISTINCT_FIELDS} GROUP BY 1, 2)
WHERE name_key <> '' AND bank_account <> ''
"""
