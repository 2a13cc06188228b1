"""Audit, repair and reconcile the archive of raw hourly files uploaded by devices."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightmiles.functions.arrays import evaluate_once
from nightmiles.functions.clock import hour_of_day, utc_date
from nightmiles.functions.content import byte_count, lines_of, nul_count, strip_nul
from nightmiles.functions.formats import (
    DAY_PARTITION_FORMAT,
    STORE_PREFIX,
    parse_hour_key,
)
from nightmiles.operators.key_bitmap import KeyBloomFilter
from nightmiles.operators.lines import is_valid_line, validate_lines


def select_archived_hours(objects: DataFrame) -> DataFrame:
    """Return the objects with a valid hour key, adding the parsed hour as ``source_hour``."""
    hour = evaluate_once(parse_hour_key(F.col("object_key")))
    return objects.withColumn("source_hour", hour).dropna(subset="source_hour")


def select_hours_in_range(
    objects: DataFrame, days: tuple[date, date], hours: tuple[int, int] = (0, 23)
) -> DataFrame:
    """Apply `select_archived_hours` within inclusive ranges of days and hours of the day.

    Keys sort by date, so the day range becomes a key range that can be pushed down to the scan.
    """

    def day_prefix(day: date) -> str:
        return STORE_PREFIX + DAY_PARTITION_FORMAT % (day.year, day.month, day.day)

    key = F.col("object_key")
    is_in_range = (key >= day_prefix(days[0])) & (
        key < day_prefix(days[1] + timedelta(days=1))
    )
    return select_archived_hours(objects.filter(is_in_range)).filter(
        hour_of_day("source_hour").between(*hours)
    )


def audit(objects: DataFrame) -> DataFrame:
    """Report each hourly file's size and NUL byte count, flagging files with NULs as corrupt."""
    return (
        select_archived_hours(objects)
        .select(
            "device_id",
            "object_key",
            F.col("source_hour").alias("file_hour"),
            byte_count("content").alias("n_bytes"),
            nul_count("content").alias("n_nul"),
        )
        .withColumn("is_corrupt", F.col("n_nul") > 0)
    )


def compute_repairs(objects: DataFrame) -> DataFrame:
    """Return corrupt hourly files with NULs stripped from ``content`` and counted in ``n_removed``."""
    corrupt = select_archived_hours(objects.filter("contains(content, X'00')")).drop(
        "source_hour"
    )
    return corrupt.withColumns(
        {"n_removed": nul_count("content"), "content": strip_nul("content")}
    )


def summarize_daily_counts(
    files: DataFrame, readings: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count files, bytes, lines, readings, rejected lines and rotations per device and date."""
    day_keys = ["device_id", utc_date("source_hour").alias("file_date")]
    size_cols = byte_count("content").alias("bytes"), F.size(lines_of("content")).alias(
        "lines"
    )
    return (
        files.select(*day_keys, *size_cols)
        .unionByName(readings.select(*day_keys, "rotations"), allowMissingColumns=True)
        .unionByName(rejected.select(*day_keys, "verdict"), allowMissingColumns=True)
        .groupBy("device_id", "file_date")
        .agg(
            F.count("bytes").alias("n_files"),
            F.zeroifnull(F.sum("bytes")).alias("n_bytes"),
            F.zeroifnull(F.sum("lines")).alias("n_lines"),
            F.count("rotations").alias("n_readings"),
            F.count("verdict").alias("n_rejected"),
            F.zeroifnull(F.sum("rotations")).alias("rotations"),
        )
    )


def reconcile(objects: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare each archived hour's valid lines with the readings loaded for the same source hour.

    Readings match on timestamp and rotations, and duplicates match one-to-one. ``state`` is
    ``in_step`` if all match, ``not_loaded`` if the table has no rows for the hour,
    ``archive_empty`` if the file has no valid lines but the table has rows, and ``differs``
    otherwise. A Bloom filter prunes readings from other hours during the scan.
    """
    hour_keys = ["device_id", "source_hour"]
    files = select_archived_hours(objects).select(*hour_keys, "content")
    archived = (
        validate_lines(files)
        .filter(is_valid_line())
        .withColumn("is_archived", F.lit(True))
    )
    candidates = KeyBloomFilter(files.select(*hour_keys)).matching(readings)
    loaded = candidates.withColumn("is_archived", F.lit(False))
    reading_keys = [*hour_keys, "ts", "rotations"]
    counts = (
        archived.select(*reading_keys, "is_archived")
        .union(loaded.select(*reading_keys, "is_archived"))
        .groupBy(*reading_keys)
        .agg(
            F.count_if("is_archived").alias("a"),
            F.expr("count_if(NOT is_archived) AS b"),
        )
        .groupBy(*hour_keys)
        .agg(
            F.expr("sum(least(a, b)) AS n_matched"),
            F.expr("sum(greatest(a - b, 0)) AS n_only_archived"),
            F.expr("sum(greatest(b - a, 0)) AS n_only_loaded"),
            F.expr("sum(greatest(a - b, 0) * rotations) AS unloaded_rotations"),
        )
    )
    state = F.expr("""CASE WHEN n_only_archived + n_only_loaded = 0 THEN 'in_step'
                WHEN n_matched + n_only_loaded = 0 THEN 'not_loaded'
                WHEN n_matched + n_only_archived = 0 THEN 'archive_empty'
                ELSE 'differs' END""")
    return (
        files.select(*hour_keys)
        .join(counts, hour_keys, "left")
        .fillna(0)
        .withColumn("state", state)
    )
