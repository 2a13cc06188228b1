"""Parse hour files into lines and readings, and serialize readings back into files.

Input files have ``content`` and ``source_hour``, the hour parsed from the file name. All other
columns are passed through to each line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightmiles.functions.arrays import evaluate_once
from nightmiles.functions.clock import HOUR, hour_start
from nightmiles.functions.content import lines_of, encode_to_bytes, split_fields
from nightmiles.functions.formats import (
    DATE_PATTERN,
    TIME_PATTERN,
    format_stamp,
    parse_count,
    parse_timestamp,
)
from nightmiles.operators.hubs import split_hot_devices


def split_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty ``line``, with a 1-based ``line_no`` within its file."""
    exploded = files.select(
        "*", F.posexplode(lines_of("content")).alias("line_no", "line")
    )
    return exploded.drop("content").withColumn("line_no", F.col("line_no") + 1)


def validate_lines(files: DataFrame) -> DataFrame:
    """Return every line with a ``verdict``, plus ``ts`` and ``rotations`` if both can be parsed.

    The verdict is the first of ``bad_fields``, ``bad_stamp``, ``bad_count`` and ``wrong_hour``
    that applies, or else ``good``. ``line`` holds the raw bytes for invalid lines only.
    """
    ts, rotations = F.col("ts"), F.col("rotations")
    raw_timestamp, raw_count = split_fields(F.col("line"))
    parsed = (
        split_lines(files)
        .withColumns({"stamp": raw_timestamp, "rotations": parse_count(raw_count)})
        .withColumn("ts", evaluate_once(parse_timestamp("stamp")))
    )
    verdict = (
        F.when(F.col("stamp").isNull(), "bad_fields")
        .when(ts.isNull(), "bad_stamp")
        .when(rotations.isNull(), "bad_count")
        .when(hour_start(ts) != F.col("source_hour"), "wrong_hour")
        .otherwise("good")
    )
    output_columns = {
        "ts": F.when(rotations.isNotNull(), ts),
        "rotations": F.when(ts.isNotNull(), rotations),
        "line": F.when(~is_valid_line(), encode_to_bytes("line")),
    }
    return (
        parsed.withColumn("verdict", verdict).withColumns(output_columns).drop("stamp")
    )


def is_valid_line() -> Column:
    """Return whether a line passed validation."""
    return F.col("verdict") == "good"


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return lines.filter(~is_valid_line()).drop("ts", "rotations")


def recover_corrupt_lines(files: DataFrame) -> DataFrame:
    """Recover intact readings appended to truncated lines, with the number of bytes before each.

    After a power failure the device appends to an unterminated line. Only the last reading on such
    a line is trusted, since an earlier count may have lost digits.
    """
    trailing_reading = F.regexp_extract(
        "line", rf"{DATE_PATTERN}T{TIME_PATTERN}Z,\d++\z", 0
    )
    return (
        split_lines(files)
        .withColumn("ending", evaluate_once(trailing_reading))
        .withColumn(
            "lost_bytes", (F.length("line") - F.length("ending")).cast("bigint")
        )
        .filter("lost_bytes > 0")
        .withColumn("stamp", F.substring_index("ending", ",", 1))
        .withColumn("ts", evaluate_once(parse_timestamp("stamp")))
        .withColumn("rotations", parse_count(F.substring_index("ending", ",", -1)))
        .filter(
            F.col("rotations").isNotNull() & (hour_start("ts") == F.col("source_hour"))
        )
        .drop("line", "ending", "stamp")
    )


def render_hour_files(
    readings: DataFrame, hot_devices: Sequence[int] | None = None
) -> DataFrame:
    """Serialize readings into one clean file per device and hour of ``ts``.

    Returns ``(device_id, source_hour, n_lines, content)``. Duplicate lines are pre-aggregated into
    counts so that a file's task receives each distinct line once, which costs an extra shuffle. If
    ``hot_devices`` is given, all other devices skip that step.
    """
    file_keys = ["device_id", "source_hour"]
    second_of_hour = F.pmod(F.unix_seconds("ts"), F.lit(HOUR))
    # Timestamps within an hour differ only in minute and second, so the prefix is formatted once.
    line_expr = """
        concat(stem, lpad(line.second DIV 60, 2, '0'), ':', lpad(line.second % 60, 2, '0'),
               'Z,', line.rotations, '\n')"""
    lines = readings.withColumns(
        {"source_hour": hour_start("ts"), "second": second_of_hour}
    )
    hot_lines, other_lines = split_hot_devices(
        lines.select(*file_keys, "second", "rotations"), hot_devices
    )
    return (
        hot_lines.groupBy(*file_keys, "second", "rotations")
        .agg(F.count("*").alias("n"))
        .unionByName(other_lines.withColumn("n", F.lit(1)))
        .groupBy(*file_keys)
        .agg(
            F.sum("n").alias("n_lines"),
            F.sort_array(F.collect_list(F.struct("second", "rotations", "n"))).alias(
                "lines"
            ),
        )
        .withColumn(
            "stem",
            evaluate_once(F.replace(format_stamp("source_hour"), F.lit("00:00Z"))),
        )
        .selectExpr(
            *file_keys,
            "n_lines",
            f"array_join(transform(lines, line -> repeat({line_expr}, int(line.n))), '') AS content",
        )
    )
