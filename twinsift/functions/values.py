"""Scalar column expressions for identifiers, dates and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    rlike,
    try_divide,
    try_multiply,
    unix_micros,
    upper,
    when,
)

MICROSECONDS_PER_DAY = 24 * 60 * 60 * 1_000_000


def normalize_identifier(value: Column | str) -> Column:
    """Keep only the ASCII letters and digits of ``value`` and convert them to uppercase.

    Return null for placeholders with no digit from 1 to 9, such as ``0000000000`` or ``PENDING``.
    """
    normalized = upper(regexp_replace(value, "[^A-Za-z0-9]", ""))
    return when(rlike(value, lit("[1-9]")), normalized)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROSECONDS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROSECONDS_PER_DAY).cast("int"))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(try_multiply(part, lit(100.0)), total)
