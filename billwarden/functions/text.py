"""Whitespace handling, vendor name join keys and normalization of payment details."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    substring_index,
    when,
)

# Unicode whitespace plus U+001C to U+001F, as characters and as regex classes.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"
NON_SPACE = r"[^\p{IsWhite_Space}\x1C-\x1F]"

# Vendor detail fields, in validation order.
DETAIL_FIELDS = ("bank_account", "email", "phone")

# Placeholder substituted for a null detail in comparisons.
MISSING_PLACEHOLDER = "None"


def as_column(value: Column | str) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def strip(value: Column | str) -> Column:
    """Remove all leading and trailing whitespace; Spark's ``trim`` only removes spaces."""
    return btrim(value, lit(WHITESPACE))


def null_if_empty(value: Column | str) -> Column:
    """Replace the empty string with null."""
    return nullif(value, lit(""))


def name_key(name: Column | str) -> Column:
    """Build the join key for a vendor name on an invoice by stripping and lowercasing it."""
    name = as_column(name)
    # Hot path: most jobs run this on every row, and checking both ends is far cheaper than a strip.
    is_trimmed = name.between("!", "~") & substring(name.cast("binary"), -1, 1).between(
        b"!", b"~"
    )
    return lower(when(is_trimmed, name).otherwise(strip(name)))


def vendor_key(name: Column | str) -> Column:
    """Build the join key for a stored vendor name. Not stripped, so a padded name never matches."""
    return lower(name)


def compared(detail: str, value: Column | str | None = None) -> Column:
    """Normalize a detail for comparison: fill nulls with ``"None"``, strip, and lowercase emails.

    ``value`` defaults to the column named by ``detail``.
    """
    text = strip(coalesce(detail if value is None else value, lit(MISSING_PLACEHOLDER)))
    return lower(text) if detail == "email" else text


def null_if_placeholder(detail: str) -> Column:
    """Return the normalized detail, or null for non-identifying values such as ``n/a`` or zeros."""
    value = col(detail)
    is_identifying = value.contains("@") if detail == "email" else value.rlike("[1-9]")
    return when(is_identifying, compared(detail))


def normalize_detail_loosely(detail: str, value: Column | str) -> Column:
    """Normalize a detail and also remove punctuation, labels or leading zeros; empty if missing."""
    text = compared(detail, value)
    if detail == "email":
        address = _strip_trailing_non_alphanumeric(substring_index(text, ":", -1))
        return regexp_replace(address, r"\A[^a-z0-9]*(?:none\z)?", "")
    digits = regexp_replace(text, "[^0-9]+", "")
    return ltrim(digits, lit("0")) if detail == "bank_account" else digits


def extract_email_domain(email: Column | str) -> Column:
    """Extract the lowercased domain after the last ``@``, without trailing punctuation, or null."""
    domain = _strip_trailing_non_alphanumeric(
        substring_index(compared("email", email), "@", -1)
    )
    return null_if_empty(when(as_column(email).contains("@"), domain))


def split_lines(text: Column | str) -> Column:
    """Split text into non-empty lines on LF, CR or CRLF."""
    return array_remove(split(text, r"[\r\n]+"), "")


def words(text: Column | str) -> Column:
    """Split text on whitespace into lowercased words."""
    return array_remove(split(lower(text), f"{SPACE}+"), "")


def _strip_trailing_non_alphanumeric(text: Column) -> Column:
    return regexp_extract(text, r"(?s)\A.*[a-z0-9]", 0)
