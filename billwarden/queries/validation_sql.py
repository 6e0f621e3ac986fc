"""DuckDB reference SQL for the queries in ``validation``."""

from billwarden.queries.common_sql import (
    DISTINCT_FIELDS,
    RESULT_CODE,
    TEXT_VERDICTS,
    VERDICTS,
    result_comment,
    key,
    with_normalized_details,
)


def _strip_formatting(prefix: str) -> str:
    email = rf"regexp_replace({prefix}mail, '(?s)\A.*:', '')"
    trimmed_email = (
        rf"regexp_replace({email}, '\A[^A-Za-z0-9]+|[^A-Za-z0-9]+\z', '', 'g')"
    )
    return f"""[ltrim(regexp_replace({prefix}bank, '[^0-9]', '', 'g'), '0'),
        coalesce(nullif({trimmed_email}, 'none'), ''), regexp_replace({prefix}tel, '[^0-9]', '', 'g')]"""


EXPLAINED_VERDICTS_SQL = f"""
SELECT invoice_id, name, result_code, result_code IN (-1, 1) AS validation_success,
    {result_comment("result_code")} AS comments
FROM {TEXT_VERDICTS} WHERE name IS NOT NULL
"""

FIELD_VERDICTS_SQL = f"SELECT invoice_id, name, result_code FROM {VERDICTS}"

DETAIL_MISMATCHES_SQL = f"""
SELECT invoice_id, vendor_id, bank <> vendor.bank AS bank_differs,
    mail <> vendor.mail AS email_differs, tel <> vendor.tel AS phone_differs
FROM {VERDICTS}
"""

RELAXED_VERDICTS_SQL = f"""
SELECT invoice_id, result_code,
    CASE WHEN a[1] <> b[1] THEN 2 WHEN a[2] <> b[2] THEN 3 WHEN a[3] <> b[3] THEN 4 ELSE 1 END
        AS relaxed_code,
    a = b AS false_alarm
FROM (SELECT *, {_strip_formatting("")} AS a, {_strip_formatting("vendor.")} AS b FROM {VERDICTS})
WHERE result_code > 1
"""

PREVIOUS_INVOICE_VERDICTS_SQL = f"""
WITH invoices AS (
    SELECT *, CASE WHEN name IS NOT NULL THEN lag(invoice_id)
        OVER (PARTITION BY {key("name")} ORDER BY received_at, invoice_id) END AS previous_id
    FROM {with_normalized_details(DISTINCT_FIELDS)})
SELECT i.invoice_id, i.previous_id, {RESULT_CODE} AS result_code
FROM invoices i LEFT JOIN invoices v ON i.previous_id = v.invoice_id
"""

FIRST_INVOICES_SQL = f"""
SELECT invoice_id, (row_number() OVER (ORDER BY invoice_id))::INT AS position,
    name, phone, email, bank_account, result_code
FROM {TEXT_VERDICTS} QUALIFY position <= 3
"""
