"""Deterministic random sampling from a seed and row key, independent of partitioning or retries."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    floor,
    get,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from billwarden.functions.times import to_utc_midnight


def uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return a hash-based uniform value in [0, 1). Different salts give independent values."""
    hash_value = xxhash64(lit(f"{seed}:{salt}"), key)
    return shiftrightunsigned(hash_value, 11) / float(2**53)


def sample_index(uniform_value: Column, size: int) -> Column:
    """Sample an integer from 0 to ``size - 1``, inclusive."""
    return floor(uniform_value * size)


def sample_choice(uniform_value: Column, choices: Sequence[int | str]) -> Column:
    """Sample one element of ``choices``."""
    return get(
        lit(list(choices)), sample_index(uniform_value, len(choices)).cast("int")
    )


def sample_utc_midnight(uniform_value: Column, start: date, end: date) -> Column:
    """Sample a date in ``[start, end)`` and return its midnight UTC timestamp."""
    offset_days = sample_index(uniform_value, (end - start).days).cast("int")
    return to_utc_midnight(date_add(lit(start), offset_days))


def sample_amount(uniform_value: Column, low: int, high: int) -> Column:
    """Sample an amount from ``low`` to ``high``, inclusive, in one-cent increments."""
    cents = sample_index(uniform_value, (high - low) * 100 + 1) + low * 100
    return (cents * lit(Decimal("0.01"))).cast("decimal(12,2)")
