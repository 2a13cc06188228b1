"""Estimate the rotations that went unrecorded during device power outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightmiles.functions.clock import HOUR, period_number, seconds_between
from nightmiles.functions.distance import rotations_to_miles
from nightmiles.models.rhythm import average_day
from nightmiles.operators.key_bitmap import KeyBloomFilter
from nightmiles.operators.pulses import detect_outages
from nightmiles.operators.ranges import explode_range
from nightmiles.operators.readings import hourly_sums, sum_rotations_by
from nightmiles.session import materialize

_MAX_BIGINT = 2**63 - 1


def estimate(feed: DataFrame, readings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Estimate lost rotations and corrected miles for each device with a gap in its ticks.

    A gap of any length is a power outage if the feed was enabled throughout. Expected rotations
    come from the same hours of the pet's average day. Rotations recorded during the outage, as
    live pulses or stored readings, are not counted as lost. For all other gaps the power state is
    unknown, and they are reported as ``n_unwatched_gaps`` and ``seconds_unwatched``.
    """
    history = materialize(hourly_sums(readings))
    gaps = materialize(_flag_outages(detect_outages(feed), sessions))
    first_hour, last_hour = (
        period_number(tick, HOUR) for tick in ("last_tick", "next_tick")
    )
    outage_hours = explode_range(gaps.filter("is_cut"), "hour", first_hour, last_hour)
    gap_keys = ["device_id", "last_tick"]
    expected = F.zeroifnull("expected")
    counted = F.when(
        F.col("is_cut"), F.greatest("pulses_inside", "rotations")
    ).otherwise(0)
    per_device = (
        gaps.join(
            _estimate_outage_rotations(outage_hours, average_day(history)),
            gap_keys,
            "left",
        )
        .join(_sum_stored_outage_rotations(outage_hours, readings), gap_keys, "left")
        .groupBy("device_id")
        .agg(
            F.count_if("is_cut").alias("n_power_cuts"),
            F.expr("sum(IF(is_cut, gap_seconds, 0)) AS seconds_off"),
            F.sum(expected).alias("expected_rotations"),
            F.sum(counted).alias("counted_rotations"),
            F.sum(F.greatest(expected - counted, F.lit(0.0))).alias("lost_rotations"),
            F.expr("count_if(NOT is_cut) AS n_unwatched_gaps"),
            F.expr("sum(IF(is_cut, 0, gap_seconds)) AS seconds_unwatched"),
        )
    )
    total = F.zeroifnull("rotations")
    return (
        per_device.join(sum_rotations_by(history, "device_id"), "device_id", "left")
        .withColumn("total_miles", rotations_to_miles(total))
        .withColumn(
            "corrected_miles", rotations_to_miles(total + F.col("lost_rotations"))
        )
        .drop("rotations")
    )


def _flag_outages(gaps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``is_cut``, which is true if a gap falls entirely within one of its device's sessions.

    A session with no recorded end is assumed to last until just before the next one starts.
    """
    start_window = Window.partitionBy("device_id").orderBy("start")
    sessions_by_start = sessions.dropna(subset="switched_on").groupBy(
        "device_id", F.unix_micros("switched_on").alias("start")
    )
    sessions_by_start = sessions_by_start.agg(
        F.max(F.unix_micros("switched_off")).alias("end"),
        F.bool_or(F.isnull("switched_off")).alias("is_open"),
    )
    inferred_end = F.when(
        F.col("is_open"), F.lead("start", default=_MAX_BIGINT).over(start_window) - 1
    )
    session_intervals = sessions_by_start.select(
        "device_id", "start", F.greatest("end", inferred_end).alias("end")
    )
    is_outage = F.max("end").over(start_window) >= F.unix_micros("next_tick")
    return (
        gaps.withColumn("start", F.unix_micros("last_tick"))
        .unionByName(session_intervals, allowMissingColumns=True)
        .select(*gaps.columns, F.coalesce(is_outage, F.lit(False)).alias("is_cut"))
        .dropna(subset="last_tick")
    )


def _estimate_outage_rotations(
    outage_hours: DataFrame, hourly_averages: DataFrame
) -> DataFrame:
    hour = F.col("hour")
    overlap_seconds = seconds_between(
        F.greatest("last_tick", F.timestamp_seconds(hour * HOUR)),
        F.least("next_tick", F.timestamp_seconds((hour + 1) * HOUR)),
    )
    return (
        outage_hours.withColumn("hour_of_day", F.pmod(hour, F.lit(24)).cast("int"))
        .join(hourly_averages, ["device_id", "hour_of_day"], "left")
        .groupBy("device_id", "last_tick")
        .agg(F.sum(F.zeroifnull("level") * overlap_seconds / HOUR).alias("expected"))
    )


def _sum_stored_outage_rotations(
    outage_hours: DataFrame, readings: DataFrame
) -> DataFrame:
    """Sum the rotations in the stored readings that fall within each outage.

    Outages do not overlap and last minutes or more, so the join on hour has a small fan-out.
    """
    join_keys = ["device_id", "hour"]
    keyed_readings = readings.select(
        "device_id", period_number("ts", HOUR).alias("hour"), "ts", "rotations"
    )
    sums_by_ts = sum_rotations_by(
        KeyBloomFilter(outage_hours.select(*join_keys)).matching(keyed_readings),
        *join_keys,
        "ts",
    )
    outage_readings = sums_by_ts.join(outage_hours, join_keys).filter(
        "ts > last_tick AND ts < next_tick"
    )
    return sum_rotations_by(outage_readings, "device_id", "last_tick")
