"""Batch jobs over a backlog of the sensor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightmiles.models import lost_rotations
from nightmiles.operators import pulses
from nightmiles.operators.debounce import count_debounced_pulses
from nightmiles.plans.inputs import read_readings
from nightmiles.sources.tables import read_table


def minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pulses into one reading per active clock minute, timestamped at its end."""
    return pulses.count_pulses_per_minute(read_table(spark, data_dir, "pulses"))


def tick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pulses into the readings each device's own drifting timer would have recorded."""
    return pulses.count_pulses_per_tick(read_table(spark, data_dir, "pulses"))


def debounce_pulses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pulses per minute before and after debouncing and deduplication."""
    return count_debounced_pulses(read_table(spark, data_dir, "pulses"))


def device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect device outages from missing timer ticks, as distinct from pet inactivity."""
    return pulses.detect_outages(read_table(spark, data_dir, "pulses"))


def hour_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the open hour derived from each device's feed with its stored marker."""
    markers = read_table(spark, data_dir, "markers")
    return pulses.compute_marker_lag(read_table(spark, data_dir, "pulses"), markers)


def device_clock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily clock skew and latency per device, which bound the accuracy of live counts."""
    return pulses.compute_clock_health(read_table(spark, data_dir, "pulses"))


def estimate_lost_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pet's rotations lost to power outages and its adjusted lifetime miles."""
    feed, sessions = (
        read_table(spark, data_dir, name) for name in ("pulses", "feed_sessions")
    )
    return lost_rotations.estimate(feed, read_readings(spark, data_dir), sessions)
