"""Scalar string expressions: lengths, words, character classes, time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Java regular expressions treat as line terminators, besides CRLF.
LINE_TERMINATORS = "\n\r\u0085\u2028\u2029"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_points(v: str | Column) -> Column:
    """Length in Unicode code points; an emoji counts one."""
    return F.length(col(v))


def words(v: str | Column) -> Column:
    """Pieces of the value split at every single U+0020, empty pieces kept."""
    return F.split(col(v), " ", -1)


def char_class(chars: str) -> str:
    """A Java regex character class matching exactly the given characters."""
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in sorted(set(chars))) + "]"


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the whole UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def delay_micros(start: str | Column, end: str | Column) -> Column:
    return F.unix_micros(col(end)) - F.unix_micros(col(start))


def is_late(seen_at: str | Column = "seen_at", loaded_at: str | Column = "loaded_at",
            max_delay_micros: int = MICROS_PER_DAY) -> Column:
    """True when a line reached us more than the allowed delay after capture."""
    return delay_micros(seen_at, loaded_at) > max_delay_micros
