"""UTC date and timestamp arithmetic that does not depend on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    rpad,
    substring_index,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
)

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. A naive ``dt`` is interpreted as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def resolve_run_timestamp(checked_at: datetime | None = None) -> Column:
    """Return ``checked_at`` or the current time as a literal, so all outputs of a run share it."""
    return timestamp_literal(checked_at or datetime.now(UTC))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by local clock changes such as DST."""
    return timestamp_micros(unix_micros(timestamp) + to_microseconds(duration))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` containing ``timestamp``."""
    return _floor_divide(unix_micros(timestamp), width)


def elapsed_units(
    start: Column | str, end: Column | str, unit: timedelta = timedelta(microseconds=1)
) -> Column:
    """Return the elapsed time from ``start`` to ``end``, rounded down to whole units."""
    return _floor_divide(unix_micros(end) - unix_micros(start), unit)


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(time_bucket(timestamp, HOUR) * to_microseconds(HOUR))


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def truncate_to_utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(to_utc_date(timestamp), "month")


def format_month(timestamp: Column | str) -> Column:
    """Format the timestamp's UTC month as ``yyyy-MM``, e.g. ``2023-10``."""
    return substring_index(to_utc_date(timestamp).cast("string"), "-", 2)


def to_utc_midnight(date_col: Column | str) -> Column:
    """Convert a date to its midnight UTC timestamp."""
    return timestamp_micros(unix_date(date_col) * to_microseconds(DAY))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format in UTC as ``2023-06-01 09:05:07.250000``, omitting the fraction on whole seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    unpadded = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast(
        "string"
    )
    return when(unpadded.contains("."), rpad(unpadded, 26, "0")).otherwise(unpadded)


def _floor_divide(microseconds: Column, unit: timedelta) -> Column:
    divisor = lit(to_microseconds(unit))
    return call_function("div", microseconds - pmod(microseconds, divisor), divisor)
