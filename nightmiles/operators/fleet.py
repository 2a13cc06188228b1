"""Fleet-wide metrics that compare or aggregate devices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightmiles.functions.clock import DAY, format_month, utc_date
from nightmiles.functions.distance import rotations_to_miles
from nightmiles.operators.joins import broadcast_if_small, lookup_join
from nightmiles.operators.quantiles import compute_histogram_percentiles
from nightmiles.operators.readings import hourly_sums, sum_by_night, sum_rotations_by
from nightmiles.operators.running_totals import with_running_totals
from nightmiles.session import materialize

UNKNOWN_SPECIES = "unknown"

# A sketch is exact up to 2^14 devices. Beyond that its standard error is 0.8%, at 128 KB.
_SKETCH_LOG_SIZE = 14


def build_progress_curve(readings: DataFrame) -> DataFrame:
    """Return fleet-wide totals per active hour, with cumulative miles and device counts."""
    device_window = Window.partitionBy("device_id").orderBy("hour_utc")
    hourly_totals = (
        hourly_sums(readings)
        .withColumn("is_debut", F.row_number().over(device_window) == 1)
        .groupBy("hour_utc")
        .agg(
            F.sum("rotations").alias("sum_rotations"),
            F.count("*").alias("active_devices"),
            F.count_if("is_debut").alias("new_devices"),
        )
    )
    cumulative_columns = {
        "cumsum_rotations": "sum_rotations",
        "devices_so_far": "new_devices",
    }
    return with_running_totals(
        hourly_totals, (), "hour_utc", cumulative_columns, 30 * DAY
    ).select(
        "hour_utc",
        "sum_rotations",
        "active_devices",
        "cumsum_rotations",
        rotations_to_miles(F.col("cumsum_rotations")).alias("miles"),
        "devices_so_far",
    )


def build_leaderboard(
    readings: DataFrame, devices: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each night's top devices, with their fleet-wide rank on the previous night.

    Ranking a whole night would sort the fleet in one task. Instead each task keeps only its local
    ``top_n``, and a leader's previous rank is the count of devices ranked at or above it.
    """
    nightly_totals = materialize(sum_by_night(readings))
    rank_window = Window.partitionBy("night").orderBy(F.desc("rotations"), "device_id")
    ranked = nightly_totals.withColumn("standing", F.row_number().over(rank_window))
    leaders = materialize(ranked.filter(F.col("standing") <= top_n))
    join_keys = ["night", "device_id"]

    previous_scores = nightly_totals.selectExpr(
        "night + 1 AS night", "device_id", "rotations AS score"
    )
    leader_scores = materialize(
        previous_scores.join(broadcast_if_small(leaders), join_keys, "left_semi")
    )
    rival_scores = previous_scores.toDF("night", "rival_id", "rival_score")
    previous_ranks = (
        lookup_join(rival_scores, leader_scores, ["night"], "inner")
        .filter(
            "rival_score > score OR (rival_score = score AND rival_id <= device_id)"
        )
        .groupBy(*join_keys)
        .agg(F.count("*").cast("int").alias("previous_standing"))
    )
    return (
        leaders.join(previous_ranks, join_keys, "left")
        .join(devices.select("device_id", "name"), "device_id", "left")
        .select(
            "night", "standing", "device_id", "name", "rotations", "previous_standing"
        )
    )


def _with_species(device_totals: DataFrame, devices: DataFrame) -> DataFrame:
    enriched = device_totals.join(
        devices.select("device_id", "species"), "device_id", "left"
    )
    return enriched.fillna(UNKNOWN_SPECIES, "species")


def compute_species_totals(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute monthly, yearly and all-time totals, per species and across all species."""
    sums = [F.sum(name).alias(name) for name in ("n_nights", "rotations")]
    periods = F.array(
        format_month("month"), F.format_string("%04d", F.year("month")), F.lit("all")
    )
    # With one row per device and period, the row count equals the distinct device count.
    device_periods = (
        sum_by_night(readings)
        .repartition("device_id")
        .groupBy("device_id", F.trunc("night", "month").alias("month"))
        .agg(F.count("*").alias("n_nights"), F.sum("rotations").alias("rotations"))
        .withColumn("period", F.explode(periods))
        .groupBy("device_id", "period")
        .agg(*sums)
    )
    return (
        _with_species(device_periods, devices)
        .groupingSets([("species", "period"), ("period",)], "species", "period")
        .agg(F.count("*").alias("n_devices"), *sums)
        .select(
            F.col("species").isNull().alias("all_species"),
            F.coalesce("species", F.lit("all")).alias("species"),
            "period",
            "n_devices",
            "n_nights",
            "rotations",
            (rotations_to_miles(F.col("rotations")) / F.col("n_nights")).alias(
                "miles_per_night"
            ),
        )
    )


def compute_pace_percentiles(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 of rotations per reading, by species and month.

    Rotation counts are 16-bit, so a group's exact histogram is as small as a sketch would be.
    """
    month = F.trunc(utc_date("ts"), "month").alias("month")
    pace_counts = readings.groupBy("device_id", month, "rotations").agg(
        F.count("*").alias("n")
    )
    histogram = (
        _with_species(pace_counts, devices)
        .groupBy("species", "month", "rotations")
        .agg(F.sum("n").alias("n"))
        .withColumn("period", format_month("month"))
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    return compute_histogram_percentiles(
        histogram,
        ["species", "period"],
        "rotations",
        percentiles,
        F.sum("n").alias("n_readings"),
    )


def build_night_sketches(readings: DataFrame) -> DataFrame:
    """Return ``(night, rotations, devices)``, with active devices as a mergeable theta sketch."""
    return (
        sum_by_night(readings)
        .groupBy("night")
        .agg(
            F.sum("rotations").alias("rotations"),
            F.theta_sketch_agg("device_id", _SKETCH_LOG_SIZE).alias("devices"),
        )
    )


def _approx_distinct_devices(condition: Column) -> Column:
    """Return an aggregate estimating distinct devices across sketches matching ``condition``."""
    merged_sketch = F.theta_union_agg(
        F.when(condition, F.col("devices")), _SKETCH_LOG_SIZE
    )
    return F.theta_sketch_estimate(merged_sketch)


def estimate_devices_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated active ``devices`` in an inclusive range of nights."""
    return sketches.agg(
        _approx_distinct_devices(F.col("night").between(start_date, end_date)).alias(
            "devices"
        )
    )


def estimate_active_devices(
    sketches: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """For each night in ``sketches``, estimate active devices over trailing windows of nights."""
    age = F.col("age")
    estimates = [
        _approx_distinct_devices(age < size).alias(f"devices_{size}")
        for size in window_sizes
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
        )
        .groupBy(F.date_add("night", age).alias("night"))
        .agg(F.sum(F.when(age == 0, F.col("rotations"))).alias("rotations"), *estimates)
        .dropna(subset="rotations")
    )


def build_retention_cohorts(readings: DataFrame) -> DataFrame:
    """Group devices into cohorts by first active month and compute their monthly retention.

    Months are derived from ``source_hour``, since an unset clock would date a reading to 1970.
    """
    month = F.trunc(utc_date("source_hour"), "month").alias("active_month")
    cohort_activity = (
        sum_rotations_by(readings, "device_id", month)
        .withColumn(
            "first_month", F.min("active_month").over(Window.partitionBy("device_id"))
        )
        .groupBy("first_month", "active_month")
        .agg(
            F.count("*").alias("active_devices"), F.sum("rotations").alias("rotations")
        )
    )
    cohort_size = F.max("active_devices").over(Window.partitionBy("first_month"))
    return cohort_activity.select(
        format_month("first_month").alias("cohort"),
        F.round(F.months_between("active_month", "first_month"))
        .cast("int")
        .alias("months_since"),
        cohort_size.alias("cohort_devices"),
        "active_devices",
        (F.col("active_devices") / cohort_size).alias("retention"),
        "rotations",
    )
