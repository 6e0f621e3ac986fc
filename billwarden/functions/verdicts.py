"""Validation result codes and their mappings to comments and failure reasons."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from billwarden.functions.text import as_column

UNKNOWN_VENDOR = -1
REJECTED = 0
PASSED = 1
BANK_MISMATCH = 2
EMAIL_MISMATCH = 3
PHONE_MISMATCH = 4

PASSING_CODES = (UNKNOWN_VENDOR, PASSED)
FAILING_CODES = (BANK_MISMATCH, EMAIL_MISMATCH, PHONE_MISMATCH)

# The exact comment text stored in the audit table and quoted in alerts.
COMMENTS = {
    UNKNOWN_VENDOR: "First appearance in history. Nothing to validate towards.",
    PASSED: "Validation passed successfully",
    BANK_MISMATCH: "Validation failed as banking information not consistent with past invoices",
    EMAIL_MISMATCH: "Validation failed as email information not consistent with past invoices",
    PHONE_MISMATCH: "Validation failed as phone information not consistent with past invoices",
}

# Failure reason labels and count column names used in reports, keyed by result code.
FAILURE_REASONS = {
    BANK_MISMATCH: "banking",
    EMAIL_MISMATCH: "email",
    PHONE_MISMATCH: "phone",
}
COUNT_COLUMNS = {
    PASSED: "passed",
    UNKNOWN_VENDOR: "unknown_vendor",
    REJECTED: "rejected",
    BANK_MISMATCH: "bank_failures",
    EMAIL_MISMATCH: "email_failures",
    PHONE_MISMATCH: "phone_failures",
}


def first_mismatch_code(is_mismatch: Callable[[str], Column]) -> Column:
    """Return the result code of the first detail where ``is_mismatch`` is true, or ``PASSED``."""
    return (
        when(is_mismatch("bank_account"), BANK_MISMATCH)
        .when(is_mismatch("email"), EMAIL_MISMATCH)
        .when(is_mismatch("phone"), PHONE_MISMATCH)
        .otherwise(PASSED)
    )


def is_success(code: Column | str) -> Column:
    """Check whether the invoice may be paid. An unknown vendor counts as a success."""
    return as_column(code).isin(*PASSING_CODES)


def is_failure(code: Column | str) -> Column:
    """Check whether the code is a mismatch. ``REJECTED`` is neither a success nor a failure."""
    return as_column(code).isin(*FAILING_CODES)


def code_to_comment(code: Column | str) -> Column:
    """Map a result code to its comment; null if the code has none."""
    code = as_column(code)
    return coalesce(
        *(when(code == known_code, text) for known_code, text in COMMENTS.items())
    )


def comment_to_code(comments: Column | str) -> Column:
    """Map a comment to its result code; null for unrecognized text."""
    comments = as_column(comments)
    return coalesce(*(when(comments == text, code) for code, text in COMMENTS.items()))


def failure_reason(comments: Column | str) -> Column:
    """Map a failure comment to ``banking``, ``email`` or ``phone``; anything else to ``other``."""
    comments = as_column(comments)
    reasons = [
        when(comments == COMMENTS[code], label)
        for code, label in FAILURE_REASONS.items()
    ]
    return coalesce(*reasons, lit("other"))


def build_code_count_aggregates(*codes: int) -> list[Column]:
    """Build one row count aggregate for each of the given ``result_code`` values."""
    return [
        count_if(col("result_code") == code).alias(COUNT_COLUMNS[code])
        for code in codes
    ]
