"""Batch transformations for the ``(device_id, ts, weight, received_at)`` sensor feed.

Weight 1 is a pulse (one rotation). Weight 0 is a tick of the timer that saves the count about once
a minute, even while the wheel is idle. The row filters also work on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightmiles.functions.clock import (
    HOUR,
    MINUTE,
    hour_start,
    minute_start,
    period_number,
    add_seconds,
    seconds_between,
    utc_date,
)
from nightmiles.functions.formats import format_stamp, format_hour_name, parse_marker
from nightmiles.operators.runs import merge_runs

TICK, PULSE = 0, 1
MAX_DELAY_SECONDS = 10 * MINUTE
OUTAGE_SECONDS = 3 * MINUTE


def filter_pulses_and_ticks(feed: DataFrame) -> DataFrame:
    """Keep rows with a timestamp and a valid weight. Summing the weights gives the pulse count."""
    return feed.filter(f"ts IS NOT NULL AND weight IN ({TICK}, {PULSE})")


def filter_pulses(feed: DataFrame) -> DataFrame:
    """Keep pulses with a non-null timestamp."""
    return feed.filter(f"ts IS NOT NULL AND weight = {PULSE}")


def is_late() -> Column:
    """Return whether a row's arrival delay exceeds the lateness allowed by streaming jobs."""
    return F.col("received_at") > add_seconds("ts", MAX_DELAY_SECONDS)


def aggregate_observed_minutes(feed: DataFrame) -> DataFrame:
    """Return ``(device_id, minute_start, rotations)`` for every minute with a pulse or a tick."""
    return (
        filter_pulses_and_ticks(feed)
        .groupBy("device_id", minute_start("ts").alias("minute_start"))
        .agg(F.sum("weight").alias("rotations"))
    )


def count_pulses_per_minute(feed: DataFrame) -> DataFrame:
    """Return one reading per device and minute with a pulse, timestamped at the minute's end."""
    minute_end = format_stamp(add_seconds("minute_start", MINUTE))
    return aggregate_observed_minutes(filter_pulses(feed)).select(
        "device_id", "minute_start", minute_end.alias("datetime"), "rotations"
    )


def build_tick_intervals(feed: DataFrame) -> DataFrame:
    """Pair each tick with the previous one, counting pulses strictly between them and at the tick."""
    is_tick = F.min("weight") == TICK
    n_pulses = F.sum("weight")
    timestamp_counts = (
        filter_pulses_and_ticks(feed)
        .groupBy("device_id", F.col("ts").alias("start"))
        .agg(
            is_tick.alias("is_tick"),
            F.when(is_tick, 0).otherwise(n_pulses).alias("pulses_inside"),
            F.when(is_tick, n_pulses).otherwise(0).alias("pulses_on_tick"),
        )
        .withColumn("end", F.col("start"))
    )
    intervals = merge_runs(
        timestamp_counts,
        starts_run=lambda lag: lag("is_tick"),
        merges={"is_tick": F.max, "pulses_inside": F.sum, "pulses_on_tick": F.sum},
        block_seconds=HOUR,
    )
    return intervals.filter("is_tick").select(
        "device_id",
        F.col("previous_end").alias("previous_tick"),
        F.col("end").alias("tick_at"),
        "pulses_inside",
        "pulses_on_tick",
    )


def count_pulses_per_tick(feed: DataFrame) -> DataFrame:
    """Reconstruct the readings a device saves by counting the pulses since the previous tick."""
    return (
        build_tick_intervals(feed)
        .select(
            "device_id",
            "tick_at",
            format_stamp("tick_at").alias("datetime"),
            format_hour_name("tick_at").alias("file_name"),
            (F.col("pulses_inside") + F.col("pulses_on_tick")).alias("rotations"),
        )
        .filter("rotations > 0")
    )


def detect_outages(
    feed: DataFrame, threshold_seconds: int = OUTAGE_SECONDS
) -> DataFrame:
    """Return each device's tick gaps longer than ``threshold_seconds``, with their pulse counts."""
    return (
        build_tick_intervals(feed)
        .select(
            "device_id",
            F.col("previous_tick").alias("last_tick"),
            F.col("tick_at").alias("next_tick"),
            seconds_between("previous_tick", "tick_at").alias("gap_seconds"),
            "pulses_inside",
        )
        .filter(F.col("gap_seconds") > threshold_seconds)
    )


def compute_marker_lag(feed: DataFrame, markers: DataFrame) -> DataFrame:
    """Return each device's latest hour in the feed and how far its stored marker lags behind it.

    A lagging marker holds back completed hours. A marker that is ahead releases an incomplete hour.
    """
    latest_timestamps = (
        filter_pulses_and_ticks(feed).groupBy("device_id").agg(F.max("ts").alias("ts"))
    )
    marker_hours = markers.select(
        "device_id", parse_marker(F.col("content")).alias("marker_hour")
    )
    return latest_timestamps.join(marker_hours, "device_id", "left").select(
        "device_id",
        hour_start("ts").alias("open_hour"),
        "marker_hour",
        (period_number("ts", HOUR) - period_number("marker_hour", HOUR)).alias(
            "hours_behind"
        ),
    )


def compute_clock_health(feed: DataFrame) -> DataFrame:
    """Compute clock skew and late-arrival metrics per device and arrival date.

    Events cannot arrive before they occur, so the most negative delay gives a lower bound on how
    far the clock is ahead. A clock that is ahead assigns pulses to the wrong minute; late pulses
    are missing from streaming counts.
    """
    delay = seconds_between("ts", "received_at")
    return (
        filter_pulses_and_ticks(feed)
        .groupBy("device_id", utc_date("received_at").alias("day"))
        .agg(
            F.sum("weight").alias("n_pulses"),
            F.count_if(is_late() & (F.col("weight") == PULSE)).alias("n_late_pulses"),
            F.greatest(0 - F.min(delay), F.lit(0.0)).alias("clock_lead_seconds"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
