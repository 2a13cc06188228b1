"""Cumulative lifetime rotation counts per device.

Each step is a row with its own ``rotations`` and the running total excluding (``before``) and
including (``through``) them. A running total over every timestamp would sort all readings, so
searches first filter by hour and then examine timestamps only within the few candidate hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightmiles.functions.clock import hour_start
from nightmiles.operators.key_bitmap import KeyBloomFilter
from nightmiles.operators.readings import DEVICE_KEYS, hourly_sums, sum_rotations_by
from nightmiles.operators.running_totals import so_far
from nightmiles.session import materialize


def build_period_steps(period_totals: DataFrame, period_col: str) -> DataFrame:
    """Add per-device running totals to hourly or nightly ``period_totals``."""
    cumulative = period_totals.withColumn(
        "through", F.sum("rotations").over(so_far(DEVICE_KEYS, period_col))
    )
    return cumulative.withColumn("before", F.expr("through - rotations"))


def build_hourly_steps(readings: DataFrame) -> DataFrame:
    """Return one step per device and active ``hour_utc``."""
    return build_period_steps(hourly_sums(readings), "hour_utc")


def build_timestamp_steps(readings: DataFrame, hourly_steps: DataFrame) -> DataFrame:
    """Return one step per device and ``ts`` within a subset of `build_hourly_steps` rows."""
    hour_keys = ["device_id", "hour_utc"]
    hour_offsets = materialize(hourly_steps.select(*hour_keys, "before").distinct())
    with_hour = readings.select(
        "device_id", hour_start("ts").alias("hour_utc"), "ts", "rotations"
    )
    return (
        sum_rotations_by(
            KeyBloomFilter(hour_offsets.select(*hour_keys)).matching(with_hour),
            *hour_keys,
            "ts",
        )
        .join(hour_offsets, hour_keys)
        .withColumn(
            "through",
            F.col("before") + F.sum("rotations").over(so_far(hour_keys, "ts")),
        )
        .withColumn("before", F.expr("through - rotations"))
    )
