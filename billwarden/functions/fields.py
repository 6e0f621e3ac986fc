"""Regex patterns and column expressions for extracting fields from invoice text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    exists,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    upper,
)

from billwarden.functions.text import NON_SPACE, as_column, null_if_empty, split_lines

# The format of each vendor detail on an invoice. Digits are Unicode decimal digits of any script.
DETAIL_PATTERNS = {
    "phone": r"\p{Nd}{3}-\p{Nd}{3}-\p{Nd}{4}",
    "email": rf"{NON_SPACE}+@{NON_SPACE}+",
    "bank_account": r"\p{Nd}+",
}

# Skips the lines before the first ``@``, then tries to match only at the start of a token. This
# keeps the email search linear on very long tokens.
_EMAIL_SEARCH_PREFIX = rf"(?s)\A(?:[^@]*\n)?+.*?(?<!{NON_SPACE})"

# The four validated fields; each is capture group 1 of its pattern's leftmost match.
FIELD_PATTERNS = {
    "name": r"(?:\A|\n)([^\n\r]+)",
    "phone": rf"({DETAIL_PATTERNS['phone']})",
    "email": rf"{_EMAIL_SEARCH_PREFIX}({DETAIL_PATTERNS['email']})",
    "bank_account": rf"IBAN ({DETAIL_PATTERNS['bank_account']})",
}

_TRAILING_AMOUNT_PATTERN = r"[ $](-?[0-9][0-9,]*\.[0-9]{2})(?![^\r\n])"

# Additional invoice fields, also in capture group 1. These match ASCII digits only.
INVOICE_NUMBER_PATTERN = r"(?i)(?:\A|[\r\n])Invoice (?:no\.|#) *([A-Z0-9-]+)"
STANDARD_IBAN_PATTERN = r"IBAN:? +([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})"
LAST_TOTAL_PATTERN = rf"(?is)\A(?:.*[\r\n])?Total[^\r\n]*{_TRAILING_AMOUNT_PATTERN}"

# Prefixes that identify a tax line.
TAX_LABELS = ("tax", "vat", "gst", "hst", "sales tax", "value added tax")

# A full line consisting of an optional label followed by a date.
DATE_LINE_PATTERN = r"(?<![^\r\n])([^\d\r\n]*+(?:\d{4}(?:[-/.]\d\d){2}|(?:\d\d[-/.]){2}\d{4}))(?![^\r\n])"

# Explicit payment terms such as ``net 30``, and a fallback that matches any day count.
_PAYMENT_TERMS_PATTERN = (
    r"(?i)\b(?:net|due in|after day|within(?= \d+ days\b)) (\d{1,3})\b(?![.,]\d)"
)
_DAY_COUNT_PATTERN = r"(?i)(?<!\d[.,])\b(\d{1,3}) days\b"

# A total or subtotal line, and any fragment that looks like a partial or garbled amount.
_TOTAL_LINE_PATTERN = rf"(?i)\A(?:sub ?)?total.*{_TRAILING_AMOUNT_PATTERN}"
_PARTIAL_AMOUNT_PATTERN = r"\d\.\S?\d|\.\d\d\b"


def extract_first_match(text: Column | str, pattern: str) -> Column:
    """Extract capture group 1 of the leftmost match of a Java regex, or null."""
    return null_if_empty(regexp_extract(text, pattern, 1))


def vendor_name(text: Column | str) -> Column:
    """Extract the vendor name: the first non-empty line, untrimmed."""
    return extract_first_match(text, FIELD_PATTERNS["name"])


def phone(text: Column | str) -> Column:
    """Extract the first phone number in 3-3-4 format, regardless of surrounding characters."""
    return extract_first_match(text, FIELD_PATTERNS["phone"])


def email(text: Column | str) -> Column:
    """Extract the first token with an interior ``@``, including any punctuation."""
    return extract_first_match(text, FIELD_PATTERNS["email"])


def bank_account(text: Column | str) -> Column:
    """Extract the digits after the first ``IBAN`` that is followed by one space and a digit."""
    return extract_first_match(text, FIELD_PATTERNS["bank_account"])


def remove_name_line(text: Column | str) -> Column:
    """Remove the line that ``vendor_name`` extracts from the text."""
    return array_join(split(text, FIELD_PATTERNS["name"], 2), "\n")


def invoice_number(text: Column | str) -> Column:
    """Extract the uppercased number from the first ``Invoice no.`` or ``Invoice #`` line."""
    return upper(extract_first_match(text, INVOICE_NUMBER_PATTERN))


def total_cost(text: Column | str) -> Column:
    """Extract the trailing amount of the last ``Total`` line; null on decimal overflow."""
    return as_amount(extract_first_match(text, LAST_TOTAL_PATTERN))


def charges(text: Column | str, tax_labels: Sequence[str] = TAX_LABELS) -> Column:
    """Extract all line item and tax amounts, which should add up to the total."""
    return transform(
        regexp_extract_all(text, lit(_build_charge_pattern(tax_labels))), as_amount
    )


def has_unparsed_amount(
    text: Column | str, tax_labels: Sequence[str] = TAX_LABELS
) -> Column:
    """Check whether any line looks monetary but does not parse as a charge, total or date."""
    monetary_pattern = (
        rf"(?i){_PARTIAL_AMOUNT_PATTERN}|{_build_tax_line_pattern(tax_labels)}%"
    )
    parsable_pattern = f"(?:{_build_charge_pattern(tax_labels)})|(?:{_TOTAL_LINE_PATTERN})|{DATE_LINE_PATTERN}"
    return exists(
        split_lines(text),
        lambda line: line.rlike(monetary_pattern) & ~line.rlike(parsable_pattern),
    )


def payment_days(text: Column | str) -> Column:
    """Extract the payment terms in days, ignoring lines that end in an amount (e.g. line items)."""
    terms_text = array_join(
        F.filter(split_lines(text), lambda line: ~line.rlike(r"\d\.\d\d\s*\z")), "\n"
    )
    return coalesce(
        extract_first_match(terms_text, _PAYMENT_TERMS_PATTERN),
        extract_first_match(terms_text, _DAY_COUNT_PATTERN),
    ).cast("int")


def as_amount(printed: Column) -> Column:
    """Parse an amount such as ``-1,200.50`` as ``decimal(12,2)``; null on overflow."""
    return replace(printed, lit(",")).try_cast("decimal(12,2)")


def extract_standard_iban(text: Column | str) -> Column:
    """Extract the first IBAN that starts with a country code, with spaces removed."""
    return replace(extract_first_match(text, STANDARD_IBAN_PATTERN), lit(" "))


def is_iban_checksum_valid(iban: Column | str) -> Column:
    """Check the ISO 13616 checksum: rotated left by four, the IBAN as a number is 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    iban = as_column(iban)
    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _build_tax_line_pattern(labels: Sequence[str]) -> str:
    return rf"(?<![^\r\n])(?:{'|'.join(map(re.escape, labels))})\b[^\r\n]*"


def _build_charge_pattern(tax_labels: Sequence[str]) -> str:
    """Build a regex for a tax line, or a line item ending in a unit price and an amount."""
    return rf"(?i)(?:{_build_tax_line_pattern(tax_labels)}|\d\.\d\d[^\d\r\n]*){_TRAILING_AMOUNT_PATTERN}"
