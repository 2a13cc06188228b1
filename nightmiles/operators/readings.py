"""Parse raw rows with string timestamps into typed readings and compute common aggregates.

Typed readings have ``device_id, ts, rotations, source_hour, year, month, day``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightmiles.functions.arrays import evaluate_once
from nightmiles.functions.clock import (
    HOUR,
    hour_start,
    midnight,
    night_date,
    add_seconds,
)
from nightmiles.functions.formats import parse_timestamp

DEVICE_KEYS = ("device_id",)
FLEET_KEYS = ()


def parse_valid_readings(raw: DataFrame, since: date | None = None) -> DataFrame:
    """Return typed readings with a valid timestamp and at least one rotation. Duplicates are kept.

    If ``since`` is set, keep only readings on or after that UTC date. A timestamp string starts
    with a date less than a day from its UTC instant, so older rows are filtered out in the scan,
    before parsing.
    """
    filtered = raw.filter("device_id IS NOT NULL AND rotations >= 1")
    if since is not None:
        filtered = filtered.filter(
            F.col("datetime") >= (since - timedelta(days=1)).isoformat()
        )
    parsed = filtered.withColumn(
        "ts", evaluate_once(parse_timestamp("datetime"))
    ).selectExpr(
        "device_id",
        "ts",
        "bigint(rotations) AS rotations",
        "source_hour",
        "year",
        "month",
        "day",
    )
    ts = F.col("ts")
    return parsed.filter(ts.isNotNull() if since is None else ts >= midnight(since))


def validate_readings(raw: DataFrame) -> DataFrame:
    """Add the parsed ``ts`` and a ``verdict``: the row's first failed check, or ``loaded``."""
    ts = F.col("ts")
    is_in_source_hour = (ts >= F.col("source_hour")) & (
        ts < add_seconds("source_hour", HOUR)
    )
    validation_status = (
        F.when(ts.isNull(), "bad_stamp")
        .when(F.coalesce("rotations", F.lit(0)) < 1, "bad_count")
        .when(~is_in_source_hour, "wrong_hour")
        .otherwise("loaded")
    )
    parsed = raw.withColumn("ts", evaluate_once(parse_timestamp("datetime")))
    return parsed.withColumn("verdict", validation_status)


def sum_rotations_if(condition: Column) -> Column:
    """Return an aggregate that sums ``rotations`` where ``condition`` holds, defaulting to 0."""
    return F.coalesce(F.sum(F.when(condition, F.col("rotations"))), F.lit(0))


def sum_rotations_by(readings: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum ``rotations`` per group."""
    return readings.groupBy(*group_cols).agg(F.sum("rotations").alias("rotations"))


def hourly_sums(readings: DataFrame, keys: Sequence[str] = DEVICE_KEYS) -> DataFrame:
    """Return ``(keys, hour_utc, rotations)`` for every active UTC hour."""
    return sum_rotations_by(readings, *keys, hour_start("ts").alias("hour_utc"))


def sum_by_night(readings: DataFrame, keys: Sequence[str] = DEVICE_KEYS) -> DataFrame:
    """Return ``(keys, night, rotations)`` for every active night."""
    return sum_rotations_by(readings, *keys, night_date("ts").alias("night"))


def sum_by_timestamp(readings: DataFrame) -> DataFrame:
    """Return ``(device_id, ts, rotations)`` for every distinct device and reading timestamp."""
    return sum_rotations_by(readings, "device_id", "ts")


def find_duplicate_timestamps(readings: DataFrame) -> DataFrame:
    """Return timestamps a device reported more than once, with the possibly overcounted rotations."""
    reading_counts = readings.groupBy("device_id", "ts", "rotations").agg(
        F.count("*").alias("n")
    )
    return (
        reading_counts.groupBy("device_id", "ts")
        .agg(
            F.sum("n").alias("n_copies"),
            F.count("*").alias("n_counts"),
            F.max("rotations").alias("max_rotations"),
            (F.sum(F.col("n") * F.col("rotations")) - F.max("rotations")).alias(
                "excess_rotations"
            ),
        )
        .filter("n_copies > 1")
    )
