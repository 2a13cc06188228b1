"""Aggregations in each device's local time zone."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightmiles.functions.arrays import collect_dense_array
from nightmiles.functions.clock import (
    DEFAULT_TIMEZONE,
    MINUTE,
    hour_of_day,
    hour_start,
    midnight,
    night_date,
    period_start,
)
from nightmiles.functions.distance import rotations_to_miles
from nightmiles.operators.readings import sum_rotations_if, sum_rotations_by

LOCAL_NIGHT_ENDS_AT_HOUR = 12

# Since these dates, all zones' offsets and transitions align to whole minutes and quarter hours.
_WHOLE_MINUTES_SINCE = date(1972, 1, 8)
_QUARTER_HOURS_SINCE = date(2022, 10, 2)

# IANA names that Spark resolves although the JVM leaves them out of its list of zones.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def _get_supported_time_zones(spark: SparkSession) -> list[str]:
    """Return the IANA zone names that Spark supports. Any other name would fail the whole job."""
    jvm_zone_ids = spark._jvm.java.time.ZoneId.getAvailableZoneIds().toString()
    names = re.findall(r"[\w/+-]+", jvm_zone_ids)
    return [
        *(name for name in names if not name.startswith("SystemV/")),
        *_UNLISTED_ZONES,
    ]


def aggregate_with_local_time(
    readings: DataFrame, devices: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate readings into time buckets that never cross an hour boundary in any time zone.

    Returns ``device_id, ts, rotations``, the ``extra_aggs``, ``time_zone``, and ``local_ts``, which
    is ``ts`` shifted so that it reads as local wall-clock time in UTC. Unregistered devices and
    those without a valid zone name use the default time zone.
    """
    zone_names_sql = ", ".join(
        f"'{name}'" for name in _get_supported_time_zones(devices.sparkSession)
    )
    device_zones = devices.filter(f"time_zone IN ({zone_names_sql})").select(
        "device_id", "time_zone"
    )
    ts = F.col("ts")
    time_bucket = (
        F.when(ts >= midnight(_QUARTER_HOURS_SINCE), period_start(ts, 15 * MINUTE))
        .when(ts >= midnight(_WHOLE_MINUTES_SINCE), period_start(ts, MINUTE))
        .otherwise(period_start(ts, 1))
    )
    return (
        readings.groupBy("device_id", time_bucket.alias("ts"))
        .agg(F.sum("rotations").alias("rotations"), *extra_aggs)
        .join(device_zones, "device_id", "left")
        .fillna(DEFAULT_TIMEZONE, "time_zone")
        .withColumn("local_ts", F.from_utc_timestamp("ts", F.col("time_zone")))
    )


def aggregate_local_nights(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return local noon-to-noon totals, with the rotations that fall in a different UTC night."""
    return (
        aggregate_with_local_time(readings, devices)
        .withColumn("night", night_date("local_ts", LOCAL_NIGHT_ENDS_AT_HOUR))
        .groupBy("device_id", "night", "time_zone")
        .agg(
            F.sum("rotations").alias("rotations"),
            rotations_to_miles(F.sum("rotations")).alias("miles"),
            sum_rotations_if(night_date("ts") != F.col("night")).alias(
                "moved_rotations"
            ),
        )
    )


def build_hour_of_day_profile(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each device's rotations, active days and share of its total for all 24 local hours."""
    local_totals = aggregate_with_local_time(readings, devices)
    hourly_totals = (
        sum_rotations_by(
            local_totals, "device_id", hour_start("local_ts").alias("hour")
        )
        .repartition("device_id")
        .groupBy("device_id", hour_of_day("hour").alias("slot"))
        .agg(F.sum("rotations").alias("rotations"), F.count("*").alias("days"))
    )
    profiles = hourly_totals.groupBy("device_id").agg(
        collect_dense_array(F.col("slot"), F.col("rotations"), 24).alias("sums"),
        collect_dense_array(F.col("slot"), F.col("days"), 24).alias("days"),
        F.sum("rotations").alias("total"),
    )
    return profiles.select(
        "*", F.posexplode("sums").alias("hour_of_day", "rotations")
    ).selectExpr(
        "device_id",
        "hour_of_day",
        "rotations",
        "days[hour_of_day] AS active_days",
        "rotations / total AS share",
    )
