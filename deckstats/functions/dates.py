"""Match time, day, week and month from the raw ``date`` string.

The date string is the match's grouping key and is never rewritten. For
calendar work it is read as a UTC instant when it has one of three forms:

* ``iso``      ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction and optional ``Z``
* ``space``    the same with a space instead of ``T``
* ``compact``  ``yyyyMMddTHHmmss.SSSZ``

Every other string (``unknown``, a bare number, ...) has no time. The result
does not depend on the session time zone: the parsed string always carries an
explicit ``Z``, and days are counted from the epoch in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of the accepted date strings.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"
SPACE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"
COMPACT_PATTERN = r"^[0-9]{8}T[0-9]{6}\.[0-9]{3}Z\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def date_shape(date: Column) -> Column:
    """``iso``, ``space``, ``compact`` or ``none`` by the string's shape alone."""
    return (
        F.when(date.rlike(ISO_PATTERN), F.lit("iso"))
        .when(date.rlike(SPACE_PATTERN), F.lit("space"))
        .when(date.rlike(COMPACT_PATTERN), F.lit("compact"))
        .otherwise(F.lit("none"))
    )


def _utc_text(date: Column) -> Column:
    """The date rewritten as ``yyyy-MM-ddTHH:mm:ss[.f]Z``; NULL for other shapes."""
    iso_like = F.concat(
        F.substring(date, 1, 10),
        F.lit("T"),
        F.regexp_replace(F.substring(date, F.lit(12), F.length(date)), "Z$", ""),
        F.lit("Z"),
    )
    compact = F.concat(
        F.substring(date, 1, 4), F.lit("-"), F.substring(date, 5, 2), F.lit("-"),
        F.substring(date, 7, 2), F.lit("T"), F.substring(date, 10, 2), F.lit(":"),
        F.substring(date, 12, 2), F.lit(":"), F.substring(date, 14, 2),
        F.substring(date, 16, 4), F.lit("Z"),
    )
    return (
        F.when(date.rlike(ISO_PATTERN) | date.rlike(SPACE_PATTERN), iso_like)
        .when(date.rlike(COMPACT_PATTERN), compact)
    )


def match_time(date: Column) -> Column:
    """The match's UTC instant, or NULL when the string has no time."""
    return _utc_text(date).try_cast("timestamp")


def date_form(date: Column) -> Column:
    """The shape of the string, ``none`` also when a well-shaped string is no real time."""
    return F.when(match_time(date).isNull(), F.lit("none")).otherwise(date_shape(date))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def week_start(day: Column) -> Column:
    """Monday of the week the day is in."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def is_utc_midnight(ts: Column) -> Column:
    return F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) == 0


def hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def day_prefix(date: Column) -> Column:
    """The first ten characters of the raw date string, unparsed."""
    return F.substring(date, 1, 10)
