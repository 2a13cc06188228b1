"""Helpers for bucketing timestamps by minute, hour, day and night.

All calculations use Unix time arithmetic, which is faster than calendar functions and gives UTC
results regardless of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# The site's local time zone, and the UTC hour at which one night ends and the next begins.
DEFAULT_TIMEZONE = "America/New_York"
NIGHT_ENDS_AT_HOUR = 16


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(timezone.utc).date()


def midnight(day: date) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.lit(datetime.combine(day, time(), timezone.utc))


def noon_to_noon(day: date) -> tuple[Column, Column]:
    """Return noon on the previous day and noon on ``day``, as ``TIMESTAMP_NTZ``."""
    start, end = (f"{d} 12:00:00" for d in (day - timedelta(days=1), day))
    return F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")


def period_number(ts: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` between the Unix epoch and ``ts``."""
    return F.floor(F.unix_seconds(ts) / seconds)


def period_start(ts: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    return F.timestamp_seconds(period_number(ts, seconds) * seconds)


def minute_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return period_start(ts, MINUTE)


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return period_start(ts, HOUR)


def hour_of_day(ts: Column | str) -> Column:
    """Return a timestamp's UTC hour of the day, 0 to 23."""
    return F.pmod(period_number(ts, HOUR), F.lit(24)).cast("int")


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp."""
    offset_micros = F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return F.timestamp_micros(F.unix_micros(ts) + offset_micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_date(ts: Column | str) -> Column:
    """Return a timestamp's UTC date."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def night_date(ts: Column | str, ends_at_hour: int = NIGHT_ENDS_AT_HOUR) -> Column:
    """Return the end date of the night that contains ``ts``.

    The pets are nocturnal, so a midnight boundary would split most of their runs in two.
    """
    return utc_date(add_seconds(ts, (24 - ends_at_hour) * HOUR))


def format_month(day: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.format_string("%04d-%02d", F.year(day), F.month(day))


def date_partition_columns(ts: Column | str) -> list[Column]:
    """Return the ``year``, ``month`` and ``day`` partition columns for a timestamp."""
    day = utc_date(ts)
    return [
        F.year(day).cast("smallint").alias("year"),
        F.month(day).cast("tinyint").alias("month"),
        F.dayofmonth(day).cast("tinyint").alias("day"),
    ]


def to_utc_ntz(ts: Column | str) -> Column:
    """Convert a timestamp to UTC wall-clock time, as ``TIMESTAMP_NTZ``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def to_local_ntz(ts: Column | str, tz: str = DEFAULT_TIMEZONE) -> Column:
    """Convert a timestamp to wall-clock time in ``tz``, as ``TIMESTAMP_NTZ``."""
    return to_utc_ntz(F.from_utc_timestamp(ts, tz))
