"""Derive outcomes, texts and service levels from the OCR service's request and poll logs."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
)

from billwarden.functions.fields import FIELD_PATTERNS, extract_first_match
from billwarden.functions.ocr_pages import (
    has_succeeded,
    is_final,
    joined_text,
    recognized_lines,
)
from billwarden.functions.times import (
    elapsed_units,
    add_duration,
    time_bucket,
    to_utc_date,
)
from billwarden.scaling.joins import lookup_join
from billwarden.services.ocr import DEADLINE_SECONDS

DEADLINE = timedelta(seconds=DEADLINE_SECONDS)
SUBMISSION_COLUMNS = ("invoice_id", "submitted_at", "operation_id")

_DEADLINES_PER_BUCKET = 5

# Operation event types, in tie-breaking order for events with the same timestamp.
_SUBMITTED, _POLLED, _OVERDUE = range(3)


def add_operation_id(submissions: DataFrame) -> DataFrame:
    """Parse ``operation_id`` from the last segment of each submission's location; null if refused."""
    operation_id = substring_index("operation_location", "/", -1).alias("operation_id")
    return submissions.select("invoice_id", "submitted_at", operation_id)


def select_terminal_polls(polls: DataFrame) -> DataFrame:
    """Return the polls with a terminal status, with their pages flattened to ``text``."""
    text = joined_text(recognized_lines("status", "pages")).alias("text")
    return polls.where(is_final("status")).select(
        "operation_id", "polled_at", "status", text
    )


def submission_time_bucket(deadline: timedelta) -> Column:
    """Return a submission's time bucket. Bucketing spreads a hot operation id across partitions."""
    bucket = time_bucket("submitted_at", deadline * _DEADLINES_PER_BUCKET)
    # Refused submissions match no poll, so salt them to avoid skew on the null operation id.
    return when(isnull("operation_id"), xxhash64("invoice_id", bucket)).otherwise(
        bucket
    )


def poll_time_buckets(deadline: timedelta) -> Column:
    """Return a poll's time bucket, plus the previous one if it is within ``deadline`` of the poll."""
    bounds = (add_duration("polled_at", -deadline), "polled_at")
    return sequence(
        *(time_bucket(bound, deadline * _DEADLINES_PER_BUCKET) for bound in bounds)
    )


def resolve_operations(
    submissions: DataFrame, polls: DataFrame, deadline: timedelta = DEADLINE
) -> DataFrame:
    """Return each submission's ``outcome``, ``finished_at`` time and number of ``polls``.

    The outcome comes from the first terminal poll between the submission and its deadline. Joining
    the two logs would produce a Cartesian product for each reused operation id. Instead they are
    unioned, and a window in reverse time order gives each event access to the polls that follow it.
    """
    reverse_window = (
        Window.partitionBy("operation_id", "slot")
        .orderBy(desc("time"), desc("event"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    terminal_poll = when(
        isnotnull("succeeded"), struct("time", "succeeded", "polls_ahead")
    )
    submission_stats = (
        _build_event_timeline(submissions, polls, deadline)
        .withColumn(
            "polls_ahead", count_if(col("event") == _POLLED).over(reverse_window)
        )
        .withColumn("final", last(terminal_poll, ignorenulls=True).over(reverse_window))
        .where(col("event") != _POLLED)
        .groupBy("operation_id", "slot", "invoice_id", "submitted_at")
        .agg(
            F.max("polls_ahead").alias("from_start"),
            F.min("polls_ahead").alias("after_deadline"),
            when(F.min("final.time") <= F.max("time"), F.min("final")).alias("final"),
        )
    )
    outcome = (
        when(isnull("operation_id"), "refused")
        .when(isnull("final"), "timeout")
        .when(col("final.succeeded"), "succeeded")
        .otherwise("failed")
    )
    trailing_poll_count = coalesce(col("final.polls_ahead") - 1, col("after_deadline"))
    return submission_stats.select(
        *SUBMISSION_COLUMNS,
        outcome.alias("outcome"),
        col("final.time").alias("finished_at"),
        (col("from_start") - trailing_poll_count).alias("polls"),
    )


def resolve_submission_outcomes(
    submissions: DataFrame, polls: DataFrame, deadline: timedelta = DEADLINE
) -> DataFrame:
    """Run ``resolve_operations`` without the poll count, which requires only the terminal polls."""
    return resolve_operations(
        submissions, polls.where(is_final("status")), deadline
    ).drop("polls")


def extract_operation_texts(polls: DataFrame) -> DataFrame:
    """Return ``text`` and ``line_count`` from each operation's first terminal poll, ignoring deadlines."""
    text = joined_text("lines").alias("text")
    line_count = size("lines").alias("line_count")
    return _get_first_terminal_poll(polls, "status", text, line_count)


def get_latest_ocr_results(
    submissions: DataFrame, polls: DataFrame, deadline: timedelta = DEADLINE
) -> DataFrame:
    """Return each invoice's latest successful ``operation_id`` and its ``text`` (empty if none)."""
    poll_key = struct("operation_id", col("finished_at").alias("polled_at"))
    successful_submitted_at = when(col("outcome") == "succeeded", col("submitted_at"))
    latest = (
        resolve_submission_outcomes(submissions, polls, deadline)
        .groupBy("invoice_id")
        .agg(max_by(poll_key, successful_submitted_at).alias("reading"))
        .select("invoice_id", "reading.*")
    )
    texts = lookup_join(
        latest, select_terminal_polls(polls).distinct(), ["operation_id", "polled_at"]
    )
    return texts.select("invoice_id", "operation_id", "text").fillna({"text": ""})


def find_unrecognized_invoices(outcomes: DataFrame) -> DataFrame:
    """Return the invoices with no successful submission, with a summary of their attempts."""
    last_attempt = F.max(struct("submitted_at", "outcome"))
    return (
        outcomes.groupBy("invoice_id")
        .agg(
            count("*").alias("attempts"),
            F.min("submitted_at").alias("first_submitted_at"),
            last_attempt["submitted_at"].alias("last_submitted_at"),
            last_attempt["outcome"].alias("last_outcome"),
            bool_or(col("outcome") == "succeeded").alias("was_read"),
        )
        .where(~col("was_read"))
        .drop("was_read")
    )


def compute_daily_service_levels(operations: DataFrame) -> DataFrame:
    """Aggregate ``resolve_operations`` by day: volume, outcomes, polls and exact latency percentiles."""
    succeeded = col("outcome") == "succeeded"
    latency_ms = when(
        succeeded,
        elapsed_units("submitted_at", "finished_at", timedelta(milliseconds=1)),
    )
    # A day's histogram has at most one row per millisecond of the deadline, regardless of volume.
    histogram = operations.groupBy(
        to_utc_date("submitted_at").alias("day"), "outcome", latency_ms.alias("wait_ms")
    ).agg(count("*").alias("count"), F.sum("polls").alias("polls"))
    outcome_window = Window.partitionBy("day", "outcome")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(outcome_window.orderBy("wait_ms")),
            "total": F.sum("count").over(outcome_window),
        }
    )

    def count_outcome(outcome: str) -> Column:
        return F.sum(when(col("outcome") == outcome, col("count")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("reached") * 100 >= col("total") * percent, col("wait_ms"))
        )

    return cumulative.groupBy("day").agg(
        F.sum("count").alias("submissions"),
        count_outcome("succeeded").alias("succeeded"),
        count_outcome("failed").alias("failed"),
        count_outcome("timeout").alias("timed_out"),
        count_outcome("refused").alias("refused"),
        F.sum("polls").alias("polls"),
        percentile(50).alias("median_wait_ms"),
        percentile(95).alias("p95_wait_ms"),
    )


def find_low_confidence_fields(
    polls: DataFrame, min_confidence: float = 0.8
) -> DataFrame:
    """Return the extracted fields whose OCR line has a confidence below ``min_confidence``."""

    def matches_pattern(pattern: str, line: Column) -> Column:
        return line["text"].rlike(pattern)

    # Fields never span lines, so a text's first match is in the first matching line.
    def build_field_struct(field: str, pattern: str) -> Column:
        line = get(F.filter("lines", partial(matches_pattern, pattern)), 0)
        return struct(
            lit(field).alias("field"),
            extract_first_match(line["text"], pattern).alias("field_value"),
            line["confidence"].alias("confidence"),
        )

    field_structs = array(
        *(
            build_field_struct(field, pattern)
            for field, pattern in FIELD_PATTERNS.items()
        )
    )
    candidate_fields = when(
        array_min("lines.confidence") < min_confidence, field_structs
    )
    return (
        _get_first_terminal_poll(polls, candidate_fields.alias("sources"))
        .select("operation_id", inline("sources"))
        .where(col("confidence") < min_confidence)
    )


def _build_event_timeline(
    submissions: DataFrame, polls: DataFrame, deadline: timedelta
) -> DataFrame:
    """Union and deduplicate the events of both logs. ``succeeded`` is set only on terminal polls."""
    due_at = add_duration("submitted_at", deadline)
    event_times = create_map(lit(_SUBMITTED), "submitted_at", lit(_OVERDUE), due_at)
    submission_events = add_operation_id(submissions).select(
        "*",
        submission_time_bucket(deadline).alias("slot"),
        explode(event_times).alias("event", "time"),
    )
    poll_events = polls.select(
        "operation_id",
        explode(poll_time_buckets(deadline)).alias("slot"),
        lit(_POLLED).alias("event"),
        col("polled_at").alias("time"),
        when(is_final("status"), has_succeeded("status")).alias("succeeded"),
    )
    return submission_events.unionByName(
        poll_events, allowMissingColumns=True
    ).distinct()


def _get_first_terminal_poll(polls: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from each operation's first terminal poll. They may reference ``lines``."""
    return (
        polls.where(is_final("status"))
        .withColumn("lines", recognized_lines("status", "pages"))
        .select("operation_id", "polled_at", struct(*columns).alias("answer"))
        .groupBy("operation_id")
        .agg(min_by("answer", "polled_at").alias("answer"))
        .select("operation_id", "answer.*")
    )
