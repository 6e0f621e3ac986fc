"""DuckDB reference SQL for the queries in ``texts``."""

from billwarden.queries.common_sql import (
    TEXT_VERDICTS,
    DISTINCT_TEXTS,
    key,
    strip,
    to_utc,
    with_fields,
    words,
)

EXTRACTED_FIELDS_SQL = f"""
SELECT invoice_id, name, phone, email, bank_account FROM {with_fields(DISTINCT_TEXTS)}
"""

FIELD_COVERAGE_SQL = f"""
SELECT coalesce({key("name")}, '') AS name_key, count(*) AS invoices, count(phone) AS with_phone,
    count(email) AS with_email, count(bank_account) AS with_account,
    count(phone || email || bank_account) AS complete,
    count(*) FILTER (bank_account IS NULL AND regexp_matches(text, '[Ii][Bb][Aa][Nn]'))
        AS missed_accounts
FROM {with_fields(DISTINCT_TEXTS)} GROUP BY name_key
"""

STANDARD_IBANS_SQL = f"""
WITH found AS (
    SELECT *, replace(regexp_extract(
        text, 'IBAN:? +([A-Z][A-Z][0-9][0-9]( ?[A-Z0-9]){{11,30}})', 1), ' ', '') AS iban
    FROM {TEXT_VERDICTS})
SELECT invoice_id, iban,
    list_reduce([ascii(c) - if(c < 'A', 48, 55) FOR c IN string_split(iban[5:] || iban[:4], '')],
        lambda rest, n: (rest * if(n < 10, 10, 100) + n) % 97) = 1 AS checksum_ok,
    vendor_id,
    CASE WHEN vendor_id IS NOT NULL THEN
        coalesce(iban = replace({strip("vendor.bank_account")}, ' ', ''), false) END matches_vendor
FROM found WHERE iban <> ''
"""

_BILLS = rf"""(
    SELECT *,
        upper([n FOR n IN [regexp_extract(l, '\A(?i:invoice (?:no\.|#)) *([A-Za-z0-9-]+)', 1)
            FOR l IN lines] IF n <> ''][1]) AS invoice_number,
        TRY_CAST(replace([a FOR a IN [regexp_extract(l, '\A(?i:total).*[ $](-?\d[\d,]*\.\d\d)\z', 1)
            FOR l IN lines] IF a <> ''][-1], ',', '') AS DECIMAL(12, 2)) AS total_cost
    FROM (SELECT *, regexp_split_to_array(text, '[\r\n]') AS lines FROM {with_fields(DISTINCT_TEXTS)}))"""

BILLING_DETAILS_SQL = f"SELECT invoice_id, invoice_number, total_cost FROM {_BILLS}"

DUPLICATE_BILLS_SQL = f"""
SELECT invoice_id, first_value(invoice_id) OVER bill AS original_id, invoice_number,
    total_cost = first_value(total_cost) OVER bill AS same_total,
    bank_account IS DISTINCT FROM first_value(bank_account) OVER bill AS account_changed
FROM {_BILLS} WHERE {key("name")} <> '' AND invoice_number IS NOT NULL
WINDOW bill AS (PARTITION BY {key("name")}, invoice_number ORDER BY received_at, invoice_id)
QUALIFY invoice_id <> original_id
"""

_TAX_PATTERN = r"(?i:tax|vat|gst|hst|sales tax|value added tax)\b"
_AMOUNT_PATTERN = r"[ $]-?\d[\d,]*\.\d\d"
_DATE_LINE_PATTERN = r"\D*(\d\d\d\d[-/.]\d\d[-/.]\d\d|\d\d[-/.]\d\d[-/.]\d\d\d\d)"

UNBALANCED_TOTALS_SQL = rf"""
WITH read AS (
    SELECT *, regexp_full_match(line, '({_TAX_PATTERN}.*|.*\d\.\d\d\D*){_AMOUNT_PATTERN}') AS is_charge,
        regexp_matches(line, '\d\.\S?\d|\.\d\d\b|\A{_TAX_PATTERN}.*%') AND NOT is_charge
            AND NOT regexp_full_match(line, '(?i:(sub ?)?total).*{_AMOUNT_PATTERN}|{_DATE_LINE_PATTERN}') AS unread
    FROM (SELECT invoice_id, total_cost, unnest(lines) AS line FROM {_BILLS}))
SELECT invoice_id, total_cost, (count(*) FILTER (is_charge))::INT AS lines,
    (sum(TRY_CAST(replace(regexp_extract(line, '[^ $]*\z'), ',', '') AS DECIMAL(12, 2)))
        FILTER (is_charge))::DECIMAL(22, 2) AS charged,
    (abs(total_cost) - abs(charged))::DECIMAL(22, 2) AS excess,
    CASE WHEN bool_or(unread) THEN 'unreadable_line' WHEN excess > 0 THEN 'overcharged'
        ELSE 'undercharged' END AS cause
FROM read GROUP BY invoice_id, total_cost HAVING excess <> 0
"""

DUE_DATES_SQL = rf"""
WITH printed AS (
    SELECT invoice_id, received_at, {key("name")} AS sender,
        [l FOR l IN lines IF regexp_full_match(l, '{_DATE_LINE_PATTERN}')][1] AS line,
        regexp_extract(line, '\D*') AS label, regexp_extract(line, '\d(\D)', 1) AS mark,
        regexp_extract_all(line, '\d+') AS n,
        CASE WHEN len(n[3]) < 4 THEN NULL WHEN n[1]::INT > 12 THEN -1 WHEN n[2]::INT > 12 THEN 1
            END AS vote,
        regexp_replace(
            array_to_string([l FOR l IN lines IF NOT regexp_matches(l, '\d\.\d\d\s*\z')], chr(10)),
            '\d+([.,]\d+)+', '#', 'g') AS prose,
        TRY_CAST(regexp_extract(
            regexp_extract(prose,
                '(?i)\b((net|due in|after day) \d\d?\d?|within \d\d?\d? days)\b')
            || ' ' || regexp_extract(prose, '(?i)\b\d\d?\d? days\b'), '\d+') AS INT) AS payment_days
    FROM {_BILLS}),
voted AS (
    SELECT *, coalesce(vote, nullif(sum(vote) OVER (PARTITION BY sender, label, mark), 0),
        nullif(sum(vote) OVER (PARTITION BY label, mark), 0), sum(vote) OVER (PARTITION BY label))
        > 0 AS month_first
    FROM printed)
SELECT invoice_id,
    TRY_CAST(array_to_string(
        CASE WHEN len(n[1]) = 4 THEN n WHEN month_first THEN [n[3], n[1], n[2]]
            ELSE list_reverse(n) END, '-') AS DATE) AS issued_on,
    payment_days, issued_on + payment_days AS due_on,
    (due_on - {to_utc("received_at")}::DATE)::INT AS days_left
FROM voted
"""

PAYMENT_DECISIONS_SQL = f"""
WITH decided AS (
    SELECT invoice_id, vendor_id, total_cost, {strip("vendor.bank_account")} AS account,
        CASE WHEN result_code = 0 THEN 'rejected' WHEN result_code = -1 THEN 'unknown_vendor'
            WHEN result_code > 1 THEN 'failed_validation'
            WHEN bank_account IS NULL THEN 'no_account'
            WHEN invoice_id IN (SELECT invoice_id FROM ({DUPLICATE_BILLS_SQL})) THEN 'duplicate'
            WHEN total_cost IS NULL THEN 'no_total'
            WHEN invoice_id IN (SELECT invoice_id FROM ({UNBALANCED_TOTALS_SQL})) THEN 'unbalanced'
            ELSE 'released' END AS decision
    FROM {TEXT_VERDICTS} JOIN ({BILLING_DETAILS_SQL}) USING (invoice_id)),
summed AS (
    SELECT *, sum(total_cost) OVER (PARTITION BY vendor_id, decision) AS amount,
        decision = 'released' AND amount > 0 AS paid
    FROM decided)
SELECT invoice_id, vendor_id, decision, total_cost, if(paid, account, NULL) AS transfer_account,
    if(paid, amount, NULL)::DECIMAL(22, 2) AS transfer_amount
FROM summed
"""

NEAR_DUPLICATE_PAIRS_SQL = f"""
WITH phrases AS (
    SELECT invoice_id, len(phrases) AS size, unnest(phrases) AS phrase
    FROM (
        SELECT invoice_id, list_distinct(
            [w[i] || ' ' || w[i + 1] || ' ' || w[i + 2] FOR i IN range(1, len(w) - 1)]) AS phrases
        FROM (SELECT invoice_id, {words("text")} AS w FROM {DISTINCT_TEXTS})))
SELECT a.invoice_id AS first_id, b.invoice_id AS second_id,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM phrases a JOIN phrases b ON a.phrase = b.phrase AND a.invoice_id < b.invoice_id
GROUP BY first_id, second_id, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)
"""
