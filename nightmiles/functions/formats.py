"""Parse and format device timestamps, counts, hour labels, file names and object keys.

Parsers are strict and return null for malformed input. A power failure can truncate text at any
byte, and a lenient parser would read a truncated ``2024-11`` as the first of November.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightmiles.functions.clock import period_start, to_utc_ntz, utc_date

HOUR_FILE_SUFFIX = ".csv"
MARKER_FILE_NAME = "MARKER"
STORE_PREFIX = "rotations/"
DAY_PARTITION_FORMAT = "year=%04d/month=%02d/day=%02d"

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d"
TIMESTAMP_PATTERN = rf"{DATE_PATTERN}T{TIME_PATTERN}(?:\.\d{{3}})?(?:Z|[+-]\d\d:\d\d)"

# 1-based separator positions in a timestamp such as 2024-07-18T04:29:40Z.
_UTC_TIMESTAMP_SEPARATORS = {5: "-", 8: "-", 11: "T", 14: ":", 17: ":", 20: "Z"}


def timestamp_parser_sql(text: str) -> str:
    """Build SQL that parses the string expression ``text`` to a timestamp, or null if invalid.

    The format is ``YYYY-MM-DDTHH:MM:SS``, optional milliseconds, and ``Z`` or an offset. Nearly all
    values use the 20-byte UTC form. A fast path detects that form by its separators and skips the
    regex and time zone lookup, which would otherwise dominate every scan of the raw table.
    """
    raw_bytes = f"CAST({text} AS BINARY)"
    separator_checks = " AND ".join(
        f"substr({raw_bytes}, {position}, 1) = binary('{separator}')"
        for position, separator in _UTC_TIMESTAMP_SEPARATORS.items()
    )
    timestamp_ntz = f"try_cast(string(substr({raw_bytes}, 1, 19)) AS TIMESTAMP_NTZ)"
    return rf"""
        CASE
          WHEN octet_length({text}) = 20 AND {text} >= '0001' AND {separator_checks}
               AND substr({raw_bytes}, 19, 1) BETWEEN binary('0') AND binary('9')
            THEN timestamp_seconds(unix_timestamp({timestamp_ntz}))
          WHEN {text} RLIKE r'\A{TIMESTAMP_PATTERN}\z'
            THEN try_cast({text} AS TIMESTAMP)
        END"""


def parse_timestamp(column_name: str) -> Column:
    """Parse an ISO-8601 string column to a timestamp, or null if invalid."""
    return F.expr(timestamp_parser_sql(f"`{column_name}`"))


def parse_count(text: Column) -> Column:
    """Parse a digits-only count from 1 to 32767, returning null for anything else."""
    count = F.when(text.rlike(r"\A0*[1-9]\d{0,4}\z"), text.try_cast("smallint"))
    return count.cast("bigint")


def parse_hour_label(text: Column) -> Column:
    """Parse ``YYYY-MM-DD-HH`` to the start of that UTC hour, or null if invalid."""
    iso_text = F.concat(F.overlay(text, F.lit("T"), 11), F.lit(":00:00Z"))
    return F.when(
        text.rlike(rf"\A{DATE_PATTERN}-\d\d\z"), iso_text.try_cast("timestamp")
    )


def parse_hour_name(name: Column) -> Column:
    """Parse a ``YYYY-MM-DD-HH.csv`` file name to its hour, or null if invalid."""
    is_candidate = (F.length(name) == 17) & name.endswith(HOUR_FILE_SUFFIX)
    return F.when(is_candidate, parse_hour_label(F.substring(name, 1, 13)))


def parse_hour_key(key: Column) -> Column:
    """Return the hour of an object key whose day partition matches its file name, or null."""
    pattern = (
        rf"\A{STORE_PREFIX}year=(\d{{4}})/month=(\d\d)/day=(\d\d)/\1-\2-\3-\d\d\.csv\z"
    )
    return F.when(key.rlike(pattern), parse_hour_label(F.substring(key, -17, 13)))


def parse_marker(text: Column) -> Column:
    """Parse a device marker to the hour that is still open, or null if invalid.

    A marker truncated to its date parses as midnight. This errs on the early side, so it can
    delay a complete hour but never release an incomplete one.
    """
    return parse_hour_label(
        F.when(F.length(text) == 10, F.concat(text, F.lit("-00"))).otherwise(text)
    )


def _format_datetime(ts: Column | str, separator: str) -> Column:
    text = to_utc_ntz(period_start(ts, 1)).cast("string")
    return F.replace(text, F.lit(" "), F.lit(separator))


def format_stamp(ts: Column | str) -> Column:
    """Format a timestamp as devices do, truncated to seconds: ``2024-11-01T05:07:09Z``."""
    return F.concat(_format_datetime(ts, "T"), F.lit("Z"))


def format_report_time(ts: Column | str) -> Column:
    """Format a timestamp for reports: ``2024-11-01T05:07:09.000Z``."""
    millis = F.lpad(F.pmod(F.unix_millis(ts), F.lit(1000)).cast("string"), 3, "0")
    return F.concat(_format_datetime(ts, "T"), F.lit("."), millis, F.lit("Z"))


def format_hour_label(ts: Column | str) -> Column:
    """Format a timestamp's UTC hour as ``YYYY-MM-DD-HH``."""
    return F.substring_index(_format_datetime(ts, "-"), ":", 1)


def format_hour_name(ts: Column | str) -> Column:
    """Return the file name for a timestamp's UTC hour."""
    return F.concat(format_hour_label(ts), F.lit(HOUR_FILE_SUFFIX))


def format_day_partition(ts: Column | str) -> Column:
    """Return the zero-padded ``year=YYYY/month=MM/day=DD`` partition path for a timestamp."""
    day = utc_date(ts)
    return F.format_string(
        DAY_PARTITION_FORMAT, F.year(day), F.month(day), F.dayofmonth(day)
    )


def hour_key(ts: Column | str) -> Column:
    """Return the object key of the file for a timestamp's UTC hour."""
    return F.concat(
        F.lit(STORE_PREFIX), format_day_partition(ts), F.lit("/"), format_hour_name(ts)
    )
