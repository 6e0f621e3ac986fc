"""DuckDB reference SQL for the queries in ``unknown_senders``."""

from billwarden.queries.common_sql import (
    RESULT_CODE,
    TEXT_VERDICTS,
    VERDICTS,
    deduplicate_vendors,
    key,
    with_normalized_details,
)

UNKNOWN_INVOICES_SQL = f"""
SELECT invoice_id, name, name_key, bank_account, received_at FROM {VERDICTS} WHERE result_code = -1
"""

FREQUENT_NAMES_SQL = f"""
SELECT name_key, count(*) AS estimated_invoices FROM ({UNKNOWN_INVOICES_SQL})
GROUP BY name_key QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
"""

DETAIL_MATCHES_SQL = f"""
WITH pairs AS (
    SELECT i.invoice_id, v.vendor_id,
        (i.bank = v.bank AND regexp_matches(i.bank, '[1-9]'))::INT
        + (i.mail = v.mail AND contains(i.mail, '@'))::INT
        + (i.tel = v.tel AND regexp_matches(i.tel, '[1-9]'))::INT AS agreeing
    FROM (SELECT * FROM {VERDICTS} WHERE result_code = -1) i
    JOIN {with_normalized_details("vendor_master")} v ON i.bank = v.bank OR i.mail = v.mail)
SELECT invoice_id, first(vendor_id ORDER BY agreeing DESC, vendor_id) AS vendor_id,
    max(agreeing) AS agreeing_details, count(*) AS candidates
FROM pairs WHERE agreeing >= 2 GROUP BY invoice_id
"""

RECOVERED_VERDICTS_SQL = rf"""
WITH numbered AS (
    SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_number
    FROM (SELECT invoice_id, name, bank, mail, tel, regexp_extract_all(text, '[^\r\n]+') AS lines
        FROM {TEXT_VERDICTS} WHERE result_code = -1))
SELECT invoice_id, line_number, vendor_id, {RESULT_CODE} AS result_code
FROM numbered i JOIN {deduplicate_vendors()} v ON {key("line")} = lower(v.name) AND v.name <> ''
QUALIFY line_number = min(line_number) OVER (PARTITION BY invoice_id)
"""
