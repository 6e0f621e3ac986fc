"""Compute invoice due dates, which determine how long a failed check may stay unresolved.

Whether ``05/06/2023`` is in May or June depends on the template. Dates with a day above 12 are
unambiguous, and their majority vote sets the day/month order for similarly formatted dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    date_add,
    datediff,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    when,
)

from billwarden.functions.fields import (
    DATE_LINE_PATTERN,
    extract_first_match,
    payment_days,
    vendor_name,
)
from billwarden.functions.text import name_key
from billwarden.functions.times import to_utc_date
from billwarden.operators.extraction import once_per_invoice
from billwarden.scaling.joins import salted_lookup
from billwarden.sources.storage import materialize, materialize_with_stats

# Grouping keys for the majority vote, most specific first. The first vote without a tie is used.
_VOTE_GROUPING_KEYS = (
    ["name_key", "label", "separator"],
    ["label", "separator"],
    ["label"],
)


def compute_due_dates(texts: DataFrame) -> DataFrame:
    """Return each invoice's ``issued_on``, ``payment_days``, ``due_on`` and ``days_left`` at receipt."""
    first, second, third = (get("numbers", index) for index in range(3))
    is_year_first = length(first) == 4
    is_year_last = length(third) == 4
    order_vote = when(first.cast("int") > 12, -1).when(second.cast("int") > 12, 1)
    extracted = materialize(
        _extract_date_and_terms(texts).withColumn(
            "month_first", when(is_year_last, order_vote)
        )
    )
    resolved = extracted
    for keys in _VOTE_GROUPING_KEYS:
        votes = (
            extracted.groupBy(*keys)
            .agg(F.sum("month_first").alias("votes"))
            .where("votes != 0")
        )
        resolved = (
            salted_lookup(
                resolved, materialize_with_stats(votes), keys, origin=extracted
            )
            .withColumn("month_first", coalesce("month_first", "votes"))
            .drop("votes")
        )
    year_month_day = (
        when(is_year_first, array(first, second, third))
        .when(is_year_last & (col("month_first") > 0), array(third, first, second))
        .when(is_year_last, array(third, second, first))
    )
    return (
        resolved.withColumn(
            "issued_on", array_join(year_month_day, "-").try_cast("date")
        )
        .withColumn("due_on", date_add("issued_on", "payment_days"))
        .withColumn("days_left", datediff("due_on", to_utc_date("received_at")))
        .select("invoice_id", "issued_on", "payment_days", "due_on", "days_left")
    )


def _extract_date_and_terms(texts: DataFrame) -> DataFrame:
    """Extract the first date's ``label``, ``separator`` and ``numbers``, plus ``payment_days``."""
    terms = texts.select(
        "invoice_id",
        "received_at",
        name_key(vendor_name("text")).alias("name_key"),
        extract_first_match("text", DATE_LINE_PATTERN).alias("line"),
        payment_days("text").alias("payment_days"),
    )
    date_parts = {
        "label": regexp_extract("line", r"\D*", 0),
        "separator": regexp_extract("line", r"\d(\D)", 1),
        "numbers": regexp_extract_all("line", lit(r"\d+"), 0),
    }
    return once_per_invoice(terms).withColumns(date_parts).drop("line")
