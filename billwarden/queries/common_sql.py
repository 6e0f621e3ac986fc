"""DuckDB SQL fragments shared by the reference queries. Written for clarity, not for scale."""

from billwarden.functions.verdicts import COMMENTS

_WHITESPACE_CHARS = r"\t-\r\x1C-\x1F\x85\p{Z}"

FIELD_PATTERNS = {
    "name": r"(?m)^([^\n\r]+)",
    "phone": r"(\p{Nd}{3}-\p{Nd}{3}-\p{Nd}{4})",
    "email": rf"([^{_WHITESPACE_CHARS}]+@[^{_WHITESPACE_CHARS}]+)",
    "bank_account": r"IBAN (\p{Nd}+)",
}


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return rf"regexp_replace({expr}, '\A[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+\z', '', 'g')"


def key(name_expr: str) -> str:
    """Return SQL that normalizes a name into a trimmed, lowercase join key."""
    return f"lower({strip(name_expr)})"


def words(text_expr: str) -> str:
    """Return SQL that tokenizes text into a list of lowercase words."""
    return f"regexp_extract_all(lower({text_expr}), '[^{_WHITESPACE_CHARS}]+')"


def normalize_detail(column: str) -> str:
    """Return SQL that normalizes a bank account, email or phone column for validation."""
    stripped = strip(f"coalesce({column}, 'None')")
    return f"lower({stripped})" if column.endswith("email") else stripped


def extract_field(field: str, text_expr: str = "text") -> str:
    """Return SQL that extracts one of the four invoice fields, or null if there is no match."""
    return f"nullif(regexp_extract({text_expr}, '{FIELD_PATTERNS[field]}', 1), '')"


def to_utc(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def month(timestamp_expr: str) -> str:
    """Return SQL that truncates a timestamp to the first day of its UTC month."""
    return f"date_trunc('month', {to_utc(timestamp_expr)})::DATE"


def result_comment(code_expr: str) -> str:
    """Return SQL that maps a result code to its audit comment."""
    cases = " ".join(
        f"WHEN {code} THEN '{comment}'" for code, comment in COMMENTS.items()
    )
    return f"CASE {code_expr} {cases} END"


def alert_body(timestamp_expr: str) -> str:
    """Return SQL that builds the alert body for a row with ``name`` and ``result_code``."""
    formatted_time = f"replace(strftime({to_utc(timestamp_expr)}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"
    reason = result_comment("result_code")
    return f"'Validation for ' || name || ' failed on ' || {formatted_time} || ' with reason: ' || {reason}"


def with_normalized_details(relation: str) -> str:
    """Return a subquery that adds the normalized details as ``bank``, ``mail`` and ``tel``."""
    return f"""(SELECT *, {normalize_detail("bank_account")} AS bank, {normalize_detail("email")} AS mail,
        {normalize_detail("phone")} AS tel FROM {relation})"""


def with_fields(texts: str) -> str:
    """Return a subquery that adds the four invoice fields extracted from ``text``."""
    columns = ", ".join(
        f"{extract_field(field)} AS {field}" for field in FIELD_PATTERNS
    )
    return f"(SELECT *, {columns} FROM {texts})"


def deduplicate_vendors(vendors: str = "vendor_master") -> str:
    """Return a subquery that keeps the vendor with the lowest id for each lowercase name."""
    return f"""(SELECT * FROM {with_normalized_details(vendors)} WHERE name IS NOT NULL
        QUALIFY vendor_id = min(vendor_id) OVER (PARTITION BY lower(name)))"""


# Result code for invoice ``i`` compared with reference row ``v``. Both need normalized details.
RESULT_CODE = """CASE WHEN i.name IS NULL THEN 0 WHEN v.bank IS NULL THEN -1
    WHEN i.bank <> v.bank THEN 2 WHEN i.mail <> v.mail THEN 3 WHEN i.tel <> v.tel THEN 4
    ELSE 1 END"""


def with_verdicts(fields: str, vendors: str = "vendor_master") -> str:
    """Return a subquery adding ``name_key``, ``vendor_id``, ``vendor`` and ``result_code``."""
    return f"""(
    SELECT i.*, v.vendor_id, v AS vendor, {RESULT_CODE} AS result_code
    FROM (SELECT *, {key("name")} AS name_key FROM {with_normalized_details(fields)}) i
    LEFT JOIN {deduplicate_vendors(vendors)} v ON i.name_key = lower(v.name))"""


DISTINCT_FIELDS = "(SELECT DISTINCT * FROM invoice_fields)"
DISTINCT_TEXTS = "(SELECT DISTINCT * FROM invoice_texts)"
VERDICTS = with_verdicts(DISTINCT_FIELDS)
TEXT_VERDICTS = with_verdicts(with_fields(DISTINCT_TEXTS))

FAILURE_COUNTS = """count(*) FILTER (result_code = 2) AS bank_failures,
    count(*) FILTER (result_code = 3) AS email_failures,
    count(*) FILTER (result_code = 4) AS phone_failures"""

PARSED_LINES = r"""
WITH split AS (
    SELECT DISTINCT *, regexp_extract(verdict_line, '(?s)\A(.*),', 1) AS head,
        trim(regexp_extract(verdict_line, '[^,]*\z'), ' ' || chr(9) || chr(10) || chr(13)) AS code
    FROM verdict_lines),
screened AS (
    SELECT *, CASE WHEN NOT contains(coalesce(verdict_line, ''), ',') THEN 'no_comma'
        WHEN head = '' THEN 'no_name'
        WHEN code NOT IN ('-1', '1', '2', '3', '4') THEN 'bad_code' END AS problem
    FROM split)
SELECT invoice_id, checked_at, CASE WHEN problem IS NULL THEN head END AS name,
    CASE WHEN problem IS NULL THEN TRY_CAST(code AS INT) END AS result_code, problem
FROM screened
"""
VALID_VERDICTS = (
    f"SELECT * EXCLUDE (problem) FROM ({PARSED_LINES}) WHERE problem IS NULL"
)
