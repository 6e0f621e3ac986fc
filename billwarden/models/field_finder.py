"""Learned field extraction for invoice layouts that the fixed patterns parse incorrectly.

Permissive patterns generate candidates, such as both the phone and the fax number. Candidates are
labelled against the vendor master, so no manual annotation is needed. The model learns a confidence
(the ``trust`` column) for each *context*: the label before a value, or the token shapes of a line
and the next one. Inference does not need the vendor master, so it also works for unseen vendors.
"""

import unicodedata
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    translate,
    when,
)

from billwarden.functions.fields import FIELD_PATTERNS
from billwarden.functions.text import (
    DETAIL_FIELDS,
    name_key,
    normalize_detail_loosely,
    strip,
    split_lines,
)
from billwarden.functions.times import timestamp_literal
from billwarden.operators.extraction import once_per_invoice
from billwarden.operators.validation import match_vendors
from billwarden.scaling.joins import SORT_MERGE_HINT, lookup_join
from billwarden.sources.storage import materialize, materialize_with_stats

# Patterns for candidate values. They match more formats than validation accepts.
LOOSE_PATTERNS = {
    "phone": r"(?<!\d)\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}(?!\d)",
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+\.[\w.-]*\w",
    "bank_account": r"(?:(?<!\w)[A-Z]{2})?\d(?: ?\d){9,}+|(?<![\w.,/-])\d++(?![.,/-]\d|\w)",
}

# A shorter number is only accepted as an account if its context has enough learned confidence.
_USUAL_ACCOUNT_LENGTH = 10

# Non-ASCII decimal digits and their ASCII equivalents.
_OTHER_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x10000))))
_ASCII_DIGITS = "".join(str(unicodedata.decimal(digit)) for digit in _OTHER_DIGITS)


def find_candidates(texts: DataFrame) -> DataFrame:
    """Explode each ``text`` into rows of ``field``, ``value``, ``context`` and ``position``."""
    passthrough_cols = texts.drop("text").columns
    line = col("line")
    match = col("match")
    field = col("field")
    matches = (
        texts.withColumn("text", _normalize_text(col("text")))
        .withColumn("shapes", split_lines(_token_shape(col("text"))))
        .select(
            *passthrough_cols,
            "shapes",
            posexplode(split_lines("text")).alias("position", "line"),
        )
        .withColumn(
            "shapes", array_join(F.slice("shapes", col("position") + 1, 2), "|")
        )
        .select("*", inline(_match_line_candidates(line)))
        .withColumn("gaps", when(size("matches") > 0, split(line, col("pattern"))))
        .select("*", posexplode("matches").alias("index", "match"))
    )
    label = regexp_replace(lower(get("gaps", "index")), r"\P{L}+", "")
    label_context = concat_ws("|", label, _token_shape(match))
    context = when(field == "name", translate("shapes", " \t", "")).otherwise(
        label_context
    )
    return matches.select(
        *passthrough_cols,
        "position",
        "field",
        _normalize_match(match, field).alias("value"),
        context.alias("context"),
    )


def learn_context_confidence(candidates: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return ``(field, context, trust)``, the smoothed match rate against the vendor master."""
    field, value = col("field"), col("value")
    name_candidates = candidates.where(field == "name").select(
        "invoice_id", "position", value.alias("name")
    )
    master_record = struct(
        "name_key",
        *(
            normalize_detail_loosely(d, col("vendor")[d]).alias(d)
            for d in DETAIL_FIELDS
        ),
    )
    senders = (
        match_vendors(name_candidates, vendors, "inner")
        .groupBy("invoice_id")
        .agg(min_by(master_record, "position").alias("sender"))
    )
    sender = col("sender")
    is_correct = when(field == "name", name_key(value) == sender["name_key"])
    for detail in DETAIL_FIELDS:
        is_known = (field == detail) & (sender[detail] != "")
        is_correct = is_correct.when(
            is_known, normalize_detail_loosely(detail, value) == sender[detail]
        )
    return (
        candidates.join(senders.hint(SORT_MERGE_HINT), "invoice_id")
        .select(
            "field",
            "context",
            is_correct.alias("right"),
            _prior_confidence().alias("prior"),
        )
        .groupBy("field", "context")
        .agg(
            ((count_if("right") + F.max("prior")) / (count("right") + 1)).alias("trust")
        )
    )


def select_best_candidates(
    candidates: DataFrame, contexts: DataFrame, min_confidence: float = 0.2
) -> DataFrame:
    """Return the top candidate for each invoice and field, with its ``<field>_confidence``."""
    eligible = (
        lookup_join(candidates, contexts, ["context", "field"])
        .withColumn("trust", coalesce("trust", _prior_confidence()))
        .where((col("trust") >= min_confidence) & (col("value") != ""))
    )
    sort_key = struct("trust", -col("position"), "value")
    agg_exprs = []
    for field in FIELD_PATTERNS:
        best = F.max(when(col("field") == field, sort_key))
        agg_exprs += [
            best["value"].alias(field),
            best["trust"].alias(f"{field}_confidence"),
        ]
    return eligible.groupBy("invoice_id").agg(*agg_exprs)


def train_and_extract(
    texts: DataFrame, vendors: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on the invoices received before ``cutoff`` and extract fields from all invoices."""
    candidates = materialize(find_candidates(once_per_invoice(texts)))
    contexts = learn_context_confidence(
        candidates.where(col("received_at") < timestamp_literal(cutoff)), vendors
    )
    invoices = texts.select("invoice_id").distinct()
    return invoices.join(
        select_best_candidates(candidates, materialize_with_stats(contexts)),
        "invoice_id",
        "left",
    )


def _prior_confidence() -> Column:
    """Return the confidence for an unseen context.

    Names and short account numbers get a lower prior because every line and number is a candidate.
    """
    is_short = (col("field") == "bank_account") & (
        length("value") < _USUAL_ACCOUNT_LENGTH
    )
    return when(col("field") == "name", 0.25).when(is_short, 0.05).otherwise(0.5)


def _normalize_text(text: Column) -> Column:
    """Convert digits to ASCII and remove byte order marks."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, _OTHER_DIGITS + "\N{BYTE ORDER MARK}", _ASCII_DIGITS)
    return when(is_ascii, text).otherwise(translated)


def _match_line_candidates(line: Column) -> Column:
    """Return one ``(field, pattern, matches)`` struct per field for a line.

    The whole line is the candidate for the name field.
    """

    def build_struct(field: str, matches: Column) -> Column:
        pattern = lit(LOOSE_PATTERNS.get(field)).cast("string").alias("pattern")
        return struct(lit(field).alias("field"), pattern, matches.alias("matches"))

    field_matches = {
        field: regexp_extract_all(line, lit(p), 0)
        for field, p in LOOSE_PATTERNS.items()
    }
    return array(
        build_struct("name", array(line)),
        build_struct("phone", field_matches["phone"]),
        build_struct("email", when(line.contains("@"), field_matches["email"])),
        build_struct("bank_account", field_matches["bank_account"]),
    )


def _normalize_match(match: Column, field: Column) -> Column:
    """Normalize a match to the format used in the vendor master."""
    return (
        when(field == "bank_account", replace(match, lit(" ")))
        .when(
            field == "phone",
            regexp_replace(match, r"\D*(...)\D*(...)\D*(....)", "$1-$2-$3"),
        )
        .otherwise(strip(match))
    )


def _token_shape(text: Column) -> Column:
    """Map each run of words to ``a`` and each number to ``9``, so ``12 Mill Lane`` is ``9 a``."""
    words_masked = regexp_replace(text, r"\p{L}[\p{L} ,.&'-]*", "a")
    return regexp_replace(words_masked, r"\d[\d,.]*", "9")
