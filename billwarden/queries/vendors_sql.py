"""DuckDB SQL equivalents of the ``vendors`` queries."""

from billwarden.queries.common_sql import (
    FAILURE_COUNTS,
    DISTINCT_FIELDS,
    FIELD_PATTERNS,
    RESULT_CODE,
    VERDICTS,
    normalize_detail,
    deduplicate_vendors,
    key,
    strip,
    with_normalized_details,
    with_verdicts,
)

DEDUPLICATED_VENDORS_SQL = f"""
SELECT lower(f.name) AS vendor_key, f.vendor_id, f.name, f.bank_account, f.email, f.phone,
    count(*) AS entries,
    bool_or(f.bank <> v.bank OR f.mail <> v.mail OR f.tel <> v.tel) AS conflicting
FROM {deduplicate_vendors()} f JOIN {with_normalized_details("vendor_master")} v ON lower(f.name) = lower(v.name)
GROUP BY ALL
"""

VENDOR_DEFECTS_SQL = rf"""
WITH v AS (SELECT *, coalesce({strip("name")}, '') AS bare FROM {with_normalized_details("vendor_master")})
SELECT vendor_id, 'no_name' AS defect, name AS stored_value FROM v WHERE bare = ''
UNION ALL SELECT vendor_id, 'padded_name', name FROM v WHERE bare NOT IN ('', name)
UNION ALL SELECT vendor_id, 'shadowed', name FROM v
    WHERE vendor_id > (SELECT min(vendor_id) FROM v o WHERE lower(o.name) = lower(v.name))
UNION ALL SELECT vendor_id, 'bad_account', bank_account FROM v
    WHERE NOT regexp_full_match(bank, 'None|\p{{Nd}}+')
UNION ALL SELECT vendor_id, 'bad_email', email FROM v
    WHERE NOT regexp_full_match(mail, 'none|{FIELD_PATTERNS["email"]}')
UNION ALL SELECT vendor_id, 'bad_phone', phone FROM v
    WHERE NOT regexp_full_match(tel, 'None|{FIELD_PATTERNS["phone"]}')
"""

SCORECARDS_SQL = f"""
SELECT vendor_id, count(invoice_id) AS invoices, count(*) FILTER (result_code = 1) AS passed,
    {FAILURE_COUNTS}, avg((result_code > 1)::INT) AS failure_rate,
    max(received_at) AS last_received_at
FROM vendor_master LEFT JOIN {VERDICTS} USING (vendor_id) GROUP BY vendor_id
"""

STALE_DETAILS_SQL = " UNION ALL ".join(
    f"""
    SELECT vendor_id, '{field}' AS field, vendor.{field} AS master_value, {normalized_col} AS proposed_value,
        count(*) AS run_length, min(received_at) AS run_started_at
    FROM (
        SELECT * FROM {VERDICTS} WHERE vendor_id IS NOT NULL AND {field} IS NOT NULL
        WINDOW since AS (PARTITION BY vendor_id ORDER BY received_at DESC, invoice_id DESC)
        QUALIFY min({normalized_col}) OVER since = max({normalized_col}) OVER since)
    WHERE {normalized_col} <> vendor.{normalized_col} GROUP BY ALL HAVING run_length >= 3"""
    for field, normalized_col in {
        "bank_account": "bank",
        "email": "mail",
        "phone": "tel",
    }.items()
)

ENROLLED_VENDORS_SQL = f"""
SELECT name_key,
    (SELECT coalesce(max(vendor_id), 0) FROM vendor_master) + row_number() OVER (ORDER BY name_key)
        AS vendor_id,
    {strip("name")} AS name, bank_account, email, phone, invoice_id AS first_invoice_id
FROM (SELECT DISTINCT ON (name_key) * FROM {VERDICTS} WHERE result_code = -1 AND name_key <> ''
    ORDER BY received_at, invoice_id)
"""

LATEST_STATES = """(
    SELECT DISTINCT ON (vendor_id) *, change_type IS NOT DISTINCT FROM 'delete' AS deleted
    FROM (SELECT * FROM vendor_master UNION ALL BY NAME SELECT * FROM vendor_changes)
    ORDER BY changed_at DESC NULLS LAST, change_id DESC)"""

MERGED_VENDORS_SQL = f"""
SELECT vendor_id, name, bank_account, email, phone, changed_at
FROM {LATEST_STATES} WHERE NOT deleted
"""

VENDOR_PERIODS_SQL = """
WITH moments AS (
    SELECT DISTINCT ON (vendor_id, changed_at) vendor_id, changed_at AS valid_from,
        CASE WHEN change_type IS DISTINCT FROM 'delete' THEN [name, bank_account, email, phone] END
            AS state
    FROM (SELECT * FROM vendor_master UNION ALL BY NAME SELECT * FROM vendor_changes)
    ORDER BY change_id DESC),
turns AS (
    SELECT * FROM moments QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY vendor_id ORDER BY valid_from NULLS FIRST)),
periods AS (
    SELECT *,
        lead(valid_from) OVER (PARTITION BY vendor_id ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM turns)
SELECT vendor_id,
    (row_number() OVER (PARTITION BY vendor_id ORDER BY valid_from NULLS FIRST))::INT AS version,
    state[1] AS name, state[2] AS bank_account, state[3] AS email, state[4] AS phone,
    valid_from, valid_to
FROM periods WHERE state IS NOT NULL
"""

_PERIODS = with_normalized_details(f"({VENDOR_PERIODS_SQL})")

REVERTED_ACCOUNTS_SQL = f"""
WITH marked AS (
    SELECT *,
        NOT coalesce(bank = lag(bank) OVER v AND valid_from = lag(valid_to) OVER v, false) AS opens
    FROM {_PERIODS} WINDOW v AS (PARTITION BY vendor_id ORDER BY version)),
spells AS (
    SELECT vendor_id, bank, first(valid_from ORDER BY version) AS starts,
        last(valid_to ORDER BY version) AS ends
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY vendor_id ORDER BY version) AS spell
        FROM marked)
    GROUP BY vendor_id, spell, bank)
SELECT s.vendor_id, s.starts AS changed_at, s.ends AS reverted_at, a.bank AS usual_account,
    s.bank AS interim_account
FROM spells s
JOIN spells a ON a.vendor_id = s.vendor_id AND a.ends = s.starts
JOIN spells b ON b.vendor_id = s.vendor_id AND b.starts = s.ends
WHERE a.bank = b.bank AND epoch_us(s.ends) - epoch_us(s.starts) <= 14 * 86400000000
"""

UNCONFIRMED_ACCOUNTS_SQL = f"""
SELECT vendor_id, v.name, m.bank_account AS previous_account, v.bank_account, changed_at
FROM {with_normalized_details(f"({MERGED_VENDORS_SQL})")} v LEFT JOIN vendor_master m USING (vendor_id)
WHERE regexp_matches(v.bank, '[1-9]') AND v.bank <> {normalize_detail("m.bank_account")} AND NOT EXISTS (
    SELECT 1 FROM {VERDICTS} i WHERE i.name_key = lower(v.name) AND i.bank = v.bank)
"""

BACKDATED_CHANGES_SQL = """
WITH witnessed AS (
    SELECT *, coalesce(
        list(changed_at) OVER (ORDER BY change_id ROWS BETWEEN 1 FOLLOWING AND 15 FOLLOWING), [])
        AS later
    FROM (SELECT DISTINCT * FROM vendor_changes))
SELECT change_id, vendor_id, change_type, changed_at,
    max(if(2 * len([t FOR t IN later IF t < changed_at]) <= len(later), changed_at, NULL))
        OVER (ORDER BY change_id) AS entered_about
FROM witnessed QUALIFY epoch_us(entered_about) - epoch_us(changed_at) > 86400000000
"""

AS_OF_VERDICTS_SQL = f"""
SELECT DISTINCT ON (invoice_id) invoice_id, vendor_id, {RESULT_CODE} AS result_code
FROM {with_normalized_details(DISTINCT_FIELDS)} i LEFT JOIN {_PERIODS} v ON {key("i.name")} = lower(v.name)
    AND received_at >= coalesce(valid_from, '-infinity')
    AND received_at < coalesce(valid_to, 'infinity')
ORDER BY vendor_id
"""

CHANGED_VERDICTS_SQL = f"""
SELECT invoice_id, a.result_code AS old_code, b.result_code AS new_code,
    CASE WHEN (old_code > 1) = (new_code > 1) THEN 'reclassified' WHEN old_code > 1 THEN 'cleared'
        ELSE 'newly_failed' END AS effect
FROM {VERDICTS} a JOIN {with_verdicts(DISTINCT_FIELDS, f"({MERGED_VENDORS_SQL})")} b USING (invoice_id)
WHERE old_code <> new_code
"""
