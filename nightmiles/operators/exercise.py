"""Exercise metrics from per-minute readings: bouts, nightly pace, fastest mile, calibrated miles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nightmiles.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    hour_start,
    night_date,
    period_number,
    seconds_between,
)
from nightmiles.functions.distance import (
    ROTATIONS_PER_MILE,
    WHEEL_DIAMETER_INCHES,
    rotations_to_miles,
)
from nightmiles.operators import odometer
from nightmiles.operators.hubs import split_hot_devices
from nightmiles.operators.key_bitmap import KeyBloomFilter
from nightmiles.operators.readings import (
    sum_by_timestamp,
    sum_rotations_if,
    sum_rotations_by,
)
from nightmiles.operators.running_totals import so_far
from nightmiles.operators.runs import merge_runs

# Readings are a minute apart, subject to timer drift. A longer gap implies an idle minute.
BOUT_GAP_SECONDS = 90

# Diameters outside this range are data entry errors, such as millimetres entered as inches.
PLAUSIBLE_DIAMETER_INCHES = (1, 60)

_STRETCHES_PER_SECTION = 32


def sessionize_bouts(
    readings: DataFrame, gap_seconds: int = BOUT_GAP_SECONDS
) -> DataFrame:
    """Group each device's readings into bouts of continuous running, with the preceding rest time."""
    # A bucket no wider than the gap cannot contain a bout boundary, so it is safe to pre-aggregate.
    buckets = readings.groupBy(
        "device_id", period_number("ts", gap_seconds).alias("cell")
    ).agg(
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
        F.count("*").alias("n_readings"),
        F.sum("rotations").alias("rotations"),
        F.max("rotations").alias("peak_rotations"),
    )
    bouts = merge_runs(
        buckets,
        starts_run=lambda previous: seconds_between(previous("end"), "start")
        > gap_seconds,
        merges={"n_readings": F.sum, "rotations": F.sum, "peak_rotations": F.max},
        block_seconds=DAY,
    )
    return bouts.select(
        "device_id",
        F.col("start").alias("bout_start"),
        F.col("end").alias("bout_end"),
        "n_readings",
        "rotations",
        "peak_rotations",
        F.floor(seconds_between("previous_end", "start")).alias("rest_seconds"),
    )


def build_night_summaries(
    readings: DataFrame, hot_devices: Sequence[int] | None = None
) -> DataFrame:
    """Return the start, halfway and end times and the running speeds per device and night.

    Readings are pre-aggregated by timestamp to bound the rows per night, which costs an extra
    shuffle. If ``hot_devices`` is given, all other devices skip that step, and their readings are
    shuffled as one array per night.
    """
    hot_readings, other_readings = split_hot_devices(readings, hot_devices)
    timestamp_totals = sum_by_timestamp(hot_readings).withColumn(
        "night", night_date("ts")
    )
    regrouped_readings = (
        other_readings.groupBy("device_id", night_date("ts").alias("night"))
        .agg(F.collect_list(F.struct("ts", "rotations")).alias("readings"))
        .select("device_id", "night", F.inline("readings"))
    )
    return _summarize_nights(timestamp_totals).unionByName(
        _summarize_nights(regrouped_readings)
    )


def _summarize_nights(readings: DataFrame) -> DataFrame:
    """Aggregate readings per device and night.

    All windows share one sort. Counts are positive, so the order of ties does not matter.
    """
    night_keys = ["device_id", "night"]
    running_window = so_far(night_keys, ["minute", "ts"])
    night_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    minute_window = Window.partitionBy(*night_keys).orderBy("minute")
    rotations = F.sum("rotations")
    active_minutes = F.max("minute_no").cast("bigint")
    return (
        readings.withColumn("minute", period_number("ts", MINUTE))
        .withColumn(
            "is_half_done",
            2 * rotations.over(running_window) >= rotations.over(night_window),
        )
        .withColumn("in_minute", rotations.over(minute_window.rangeBetween(0, 0)))
        .withColumn("minute_no", F.dense_rank().over(minute_window))
        .groupBy(*night_keys)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min(F.when(F.col("is_half_done"), F.col("ts"))).alias("halfway_ts"),
            rotations.alias("rotations"),
            active_minutes.alias("active_minutes"),
            (60 * rotations_to_miles(rotations) / active_minutes).alias("mean_mph"),
            (60 * rotations_to_miles(F.max("in_minute"))).alias("top_mph"),
        )
    )


def _goal_range_window(keys: list[str], goal: int) -> WindowSpec:
    """Return a window up to the last odometer step starting less than ``goal`` past the current."""
    odometer_window = Window.partitionBy(*keys).orderBy("before")
    return odometer_window.rangeBetween(Window.unboundedPreceding, goal - 1)


def _find_candidate_hours(hourly_steps: DataFrame, goal: int) -> DataFrame:
    """Filter hourly odometer steps to those that could be part of a device's fastest stretch.

    A duration counted in whole hours is off by less than one. The fastest stretch therefore starts
    in an hour whose count is at most one above the minimum, and ends within that many hours.
    """
    hour = period_number("hour_utc", HOUR)
    goal_window = _goal_range_window(["device_id"], goal)
    reaches_goal = F.max("through").over(goal_window) - F.col("before") >= goal
    candidate_start = F.when(F.col("length") <= F.col("longest"), hour)
    return (
        hourly_steps.withColumn(
            "length", F.when(reaches_goal, F.max(hour).over(goal_window) - hour)
        )
        .withColumn(
            "longest", F.min("length").over(Window.partitionBy("device_id")) + 1
        )
        .withColumn(
            "hours_in",
            hour - F.max(candidate_start).over(so_far(["device_id"], "before")),
        )
        .filter("hours_in <= longest")
    )


def find_fastest_stretch(
    readings: DataFrame, goal: int = ROTATIONS_PER_MILE
) -> DataFrame:
    """Return each device's shortest interval covering ``goal`` rotations, a mile by default.

    The odometer is partitioned into sections that overlap by ``goal``, so that every stretch is
    fully contained in one section and partitions stay small.
    """
    section_size = goal * _STRETCHES_PER_SECTION
    sections = F.expr(
        f"sequence(greatest(before - {goal}, 0) DIV {section_size}, before DIV {section_size})"
    )
    goal_window = _goal_range_window(["device_id", "section"], goal)
    stretches = (
        odometer.build_timestamp_steps(
            readings, _find_candidate_hours(odometer.build_hourly_steps(readings), goal)
        )
        .withColumn("section", F.explode(sections))
        .select(
            "device_id",
            F.col("ts").alias("start_ts"),
            F.max("ts").over(goal_window).alias("end_ts"),
            (F.max("through").over(goal_window) - F.col("before")).alias("rotations"),
        )
        .filter(F.col("rotations") >= goal)
        .withColumn("elapsed_seconds", seconds_between("start_ts", "end_ts") + MINUTE)
    )
    fastest = F.min(
        F.struct("elapsed_seconds", "start_ts", "end_ts", "rotations")
    ).alias("best")
    fastest_stretches = (
        stretches.groupBy("device_id").agg(fastest).select("device_id", "best.*")
    )
    return fastest_stretches.select(*stretches.columns)


def compute_calibrated_nightly_miles(
    readings: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Compute nightly miles using the latest wheel diameter measured as of each reading.

    The as-of join runs in two steps. Readings are first matched to measurements from the same
    night. Readings before the night's first measurement are then summed and use the diameter
    forward-filled from earlier nights. Most nights have no measurement, so they reduce to one row
    before the shuffle.
    """
    night_keys = ["device_id", "night"]
    diameters = (
        measurements.dropna(subset="measured_at")
        .filter(F.col("diameter_inches").between(*PLAUSIBLE_DIAMETER_INCHES))
        .groupBy("device_id", F.col("measured_at").alias("ts"))
        .agg(F.max_by("diameter_inches", "measurement_id").alias("diameter"))
        .withColumn("night", night_date("ts"))
    )
    enriched = readings.withColumns(
        {"night": night_date("ts"), "hour": hour_start("ts")}
    )
    enriched = KeyBloomFilter(diameters.select(*night_keys)).mark(
        enriched, "in_measured_night"
    )
    measured_hours = diameters.select("device_id", hour_start("ts").alias("hour"))
    enriched = KeyBloomFilter(measured_hours).mark(enriched, "in_measured_hour")
    # Use a finer time granularity for readings that may be close to a measurement.
    time_bucket = F.expr(
        "CASE WHEN in_measured_hour THEN ts WHEN in_measured_night THEN hour END AS ts"
    )
    bucket_totals = sum_rotations_by(enriched, *night_keys, time_bucket)
    # Use a range frame so that a measurement also applies to readings with the same timestamp.
    as_of_window = Window.partitionBy(*night_keys).orderBy(F.asc_nulls_first("ts"))
    diameter = F.col("diameter")
    nightly_totals = (
        bucket_totals.unionByName(diameters, allowMissingColumns=True)
        .withColumn("diameter", F.last(diameter, ignorenulls=True).over(as_of_window))
        .groupBy(*night_keys)
        .agg(
            F.sum("rotations").alias("rotations"),
            F.sum(rotations_to_miles(F.col("rotations"), diameter)).alias(
                "measured_miles"
            ),
            sum_rotations_if(diameter.isNull()).alias("early"),
            F.max_by(diameter, "ts").alias("closing"),
        )
    )
    prior_nights_window = so_far(["device_id"], "night").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pre_measurement_miles = rotations_to_miles(
        F.col("early"), F.coalesce("opening", F.lit(WHEEL_DIAMETER_INCHES))
    )
    return (
        nightly_totals.withColumn(
            "opening", F.last("closing", ignorenulls=True).over(prior_nights_window)
        )
        .dropna(subset="rotations")
        .select(
            *night_keys,
            "rotations",
            F.expr("IF(opening IS NULL, early, 0) AS default_rotations"),
            (pre_measurement_miles + F.zeroifnull("measured_miles")).alias("miles"),
        )
    )
