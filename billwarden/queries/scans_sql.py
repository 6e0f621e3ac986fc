"""DuckDB reference SQL for the queries in ``scans``."""

from billwarden.queries.common_sql import (
    alert_body,
    result_comment,
    with_fields,
    with_verdicts,
)
from billwarden.queries.settings import CHECKED_AT

_CHECKED_AT = f"TIMESTAMPTZ '{CHECKED_AT.isoformat()}'"

_ARCHIVE = r"""(
    SELECT * FROM invoice_files
    WHERE NOT regexp_matches('/' || path, '/[_.]') AND octet_length(content) > 0
        AND regexp_matches(path, '(?i)\.(png|jpe?g|tiff?|pdf)\z'))"""

_ARCHIVE_OCR_RESULTS = rf"""(
    SELECT path, modified_at, content, if(decoded IS NULL, 'failed', 'succeeded') AS status,
        coalesce(len(string_split(decoded, chr(12))), 0)::INT AS page_count,
        coalesce(ltrim(regexp_replace(decoded || chr(10), '[\n\f]+', chr(10), 'g'), chr(10)), '')
            AS text
    FROM (SELECT *, TRY(decode(content)) AS decoded FROM {_ARCHIVE}))"""

_IMAGES = f"(SELECT * FROM {_ARCHIVE} WHERE NOT contains(path, '/'))"
_IMAGE_OCR_RESULTS = (
    f"(SELECT * FROM {_ARCHIVE_OCR_RESULTS} WHERE NOT contains(path, '/'))"
)

FILE_VERDICTS = with_verdicts(with_fields(_IMAGE_OCR_RESULTS))

IMAGE_LISTING_SQL = f"""
SELECT path, octet_length(content) AS size_bytes, sha256(content) AS content_sha256 FROM {_IMAGES}
"""

DUPLICATE_UPLOADS_SQL = f"""
SELECT path, first_value(path) OVER (PARTITION BY content ORDER BY modified_at, path) original_path,
    count(*) OVER (PARTITION BY content) AS group_size
FROM {_IMAGES} QUALIFY path <> original_path
"""

# The next two queries omit the ``error`` column because its message is backend-specific.
RECOGNIZED_TEXTS_SQL = (
    f"SELECT path, status, page_count, text FROM {_IMAGE_OCR_RESULTS}"
)

ARCHIVE_OCR_RESULTS_SQL = f"""
SELECT path,
    CASE WHEN hex(content) ^@ '89504E47' THEN 'png' WHEN hex(content) ^@ 'FFD8FF' THEN 'jpeg'
        WHEN hex(content)[:8] IN ('49492A00', '4D4D002A') THEN 'tiff'
        WHEN hex(content) ^@ hex('%PDF') THEN 'pdf' ELSE 'other' END AS file_format,
    sha256(content) AS content_sha256, status, page_count, NULL::DOUBLE AS lowest_confidence, text,
    1::BIGINT AS attempts
FROM {_ARCHIVE_OCR_RESULTS}
"""

FOLDER_OUTCOMES_SQL = f"""
SELECT path, name, result_code, nullif(result_code, 0) IN (-1, 1) AS validation_success,
    {result_comment("result_code")} AS comments,
    CASE WHEN result_code > 1 THEN {alert_body(_CHECKED_AT)} END AS alert_body
FROM {FILE_VERDICTS}
"""

STAGED_AUDIT_SQL = f"""
SELECT path, name AS company, validation_success, comments, {_CHECKED_AT} AS date_of_check,
    (result_code > 1)::BIGINT AS alerts
FROM ({FOLDER_OUTCOMES_SQL}) WHERE result_code <> 0
"""
