"""DuckDB reference SQL for the ``fraud`` queries."""

from billwarden.queries.common_sql import VERDICTS

SHARED_ACCOUNTS_SQL = f"""
SELECT bank AS bank_account, count(DISTINCT vendor_id) AS vendor_count, count(*) AS invoices,
    count(*) FILTER (result_code = 2) AS mismatched_invoices,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM {VERDICTS} WHERE vendor_id IS NOT NULL AND regexp_matches(bank, '[1-9]')
GROUP BY bank HAVING vendor_count > 1
"""

FRAUD_PER_CODE_SQL = f"""
SELECT result_code, count(*) AS invoices, count(is_fraud) AS reviewed,
    count(*) FILTER (is_fraud) AS frauds, frauds / nullif(reviewed, 0) AS fraud_rate
FROM {VERDICTS} LEFT JOIN invoice_reviews USING (invoice_id) GROUP BY result_code
"""
