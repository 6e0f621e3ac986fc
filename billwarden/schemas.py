"""Schema definitions for the input tables, intermediate datasets and outputs."""

from pyspark.sql import DataFrame

OCR_PAGES = "array<struct<lines: array<struct<text: string, confidence: double>>>>"
VENDOR_VALUES = "name string, bank_account string, email string, phone string"
VENDORS = f"vendor_id bigint, {VENDOR_VALUES}"
MESSAGE = (
    "message_id string, sender string, recipient string, subject string, body string"
)
RECEIPT = "message_id string, attempted_at timestamp, answer string, error string"

# Per-invoice schemas omit the ID, which is numeric in SQL tables and a path for scanned files.
TEXT = "status string, page_count int, text string, error string"
FIELDS = "name string, phone string, email string, bank_account string"
VERDICT = "name string, result_code int"
AUDIT = "company string, validation_success boolean, comments string, date_of_check timestamp"
ALERT = f"checked_at timestamp, {MESSAGE}"
REJECT = "cause string, error string"

HISTORY = f"row_id bigint, {AUDIT}, total_cost decimal(12,2)"
OCR_RESULT = (
    f"content_sha256 string, read_at timestamp, lowest_confidence double, {TEXT}"
)
QUARANTINE = (
    "invoice_id bigint, checked_at timestamp, verdict_line string, problem string"
)
STATUS = (
    "invoice_id bigint, validation_success boolean, "
    "first_checked_at timestamp, last_checked_at timestamp"
)
VENDOR_STATES = (
    f"{VENDORS}, changed_at timestamp, last_change_id bigint, deleted boolean"
)
VENDOR_PERIODS = f"vendor_id bigint, version int, {VENDOR_VALUES}, valid_from timestamp, valid_to timestamp"

TABLES = {
    "invoice_files": "path string, modified_at timestamp, content binary",
    "ocr_submissions": "invoice_id bigint, submitted_at timestamp, operation_location string",
    "ocr_polls": f"operation_id string, polled_at timestamp, status string, pages {OCR_PAGES}",
    "invoice_texts": "invoice_id bigint, received_at timestamp, text string",
    "invoice_fields": f"invoice_id bigint, received_at timestamp, {FIELDS}",
    "invoice_reviews": "invoice_id bigint, is_fraud boolean",
    "vendor_master": VENDORS,
    "vendor_changes": (
        "change_id bigint, vendor_id bigint, changed_at timestamp, change_type string, "
        + VENDOR_VALUES
    ),
    "verdict_lines": "invoice_id bigint, checked_at timestamp, verdict_line string",
    "audit_log": f"invoice_id bigint, {AUDIT}",
    "validation_history": HISTORY,
    "company_rates": "company string, failure_rate double",
    "scan_archive": "path string, modified_at timestamp, content binary",
    "ocr_glyphs": "symbol string, ink bigint",
}


def with_invoice_id(columns: str, id_type: str = "bigint") -> str:
    """Prepend an ``invoice_id`` column of the given type to the DDL schema ``columns``."""
    return f"invoice_id {id_type}, {columns}"


def get_invoice_id_type(df: DataFrame) -> str:
    """Return the SQL type of the ``invoice_id`` column in ``df``."""
    return df.schema["invoice_id"].dataType.simpleString()
