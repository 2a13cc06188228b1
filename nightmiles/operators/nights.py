"""Nightly activity analytics. Each function takes ``(device_id, night, rotations)`` totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nightmiles.functions.arrays import collect_dense_array, median_of_sorted
from nightmiles.functions.distance import rotations_to_miles

CALENDAR_SHADES = 4

# A night's baseline is the median of the active nights in the preceding lookback window.
BASELINE_NIGHTS = 14
BASELINE_MIN_ACTIVE_NIGHTS = 7
LOW_FACTOR = 0.25
HIGH_FACTOR = 3


def _device_night_window() -> WindowSpec:
    return Window.partitionBy("device_id").orderBy("night")


def find_streaks(nights: DataFrame, as_of: date) -> DataFrame:
    """Find consecutive active nights, flagging the longest streak and the one covering ``as_of``."""
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_key = F.date_sub("night", F.row_number().over(_device_night_window()))
    longest_first = Window.partitionBy("device_id").orderBy(
        F.desc("n_nights"), "first_night"
    )
    return (
        nights.withColumn("streak", streak_key)
        .groupBy("device_id", "streak")
        .agg(
            F.min("night").alias("first_night"),
            F.max("night").alias("last_night"),
            F.count("*").alias("n_nights"),
            F.sum("rotations").alias("rotations"),
        )
        .withColumn("is_longest", F.row_number().over(longest_first) == 1)
        .withColumn(
            "is_current",
            F.lit(as_of).between(F.col("first_night"), F.col("last_night")),
        )
        .drop("streak")
    )


def find_record_nights(nights: DataFrame) -> DataFrame:
    """Return the nights that set a new device record, with the number of days each record stood."""
    preceding_window = _device_night_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        nights.withColumn("previous_record", F.max("rotations").over(preceding_window))
        .filter("previous_record IS NULL OR rotations > previous_record")
        .withColumn(
            "days_held",
            F.datediff(F.lead("night").over(_device_night_window()), "night"),
        )
    )


def detect_anomalous_nights(nights: DataFrame, until: date) -> DataFrame:
    """Return nights, including idle ones, far below or above the device's rolling median."""
    next_active_night = F.lead("night").over(_device_night_window())
    n_idle_after = F.least(
        F.datediff(next_active_night, "night") - 1,
        F.datediff(F.lit(until), "night"),
        F.lit(BASELINE_NIGHTS),
    )
    gap_filled = (
        nights.filter(F.col("night") <= until)
        .withColumn("n_idle_after", n_idle_after)
        .withColumn("later", F.explode(F.sequence(F.lit(0), "n_idle_after")))
        .withColumn("night", F.date_add("night", "later"))
        .withColumn("rotations", F.expr("IF(later = 0, rotations, 0)"))
        .drop("n_idle_after", "later")
    )
    baseline_window = (
        Window.partitionBy("device_id")
        .orderBy(F.unix_date("night"))
        .rangeBetween(-BASELINE_NIGHTS, -1)
    )
    rotations = F.col("rotations")
    baseline = F.col("baseline")
    flag = F.when(rotations < baseline * LOW_FACTOR, "low").when(
        rotations > baseline * HIGH_FACTOR, "high"
    )
    recent_totals = F.sort_array(
        F.collect_list(F.nullifzero(rotations)).over(baseline_window)
    )
    return (
        gap_filled.withColumn("sums", recent_totals)
        .filter(F.size("sums") >= BASELINE_MIN_ACTIVE_NIGHTS)
        .withColumn("baseline", median_of_sorted(F.col("sums")))
        .drop("sums")
        .withColumn("flag", flag)
        .dropna(subset="flag")
    )


def build_calendar_heatmap(nights: DataFrame, year: int) -> DataFrame:
    """Return every date of ``year`` per device active that year, shaded relative to its best night."""
    year_start = date(year, 1, 1)
    n_days = (date(year + 1, 1, 1) - year_start).days
    device_totals = (
        nights.filter(F.year("night") == year)
        .groupBy("device_id")
        .agg(
            collect_dense_array(
                F.dayofyear("night") - 1, F.col("rotations"), n_days
            ).alias("sums"),
            F.max("rotations").alias("best"),
        )
    )
    return device_totals.select(
        "device_id", "best", F.posexplode("sums").alias("day", "rotations")
    ).select(
        "device_id",
        F.date_add(F.lit(year_start), "day").alias("night"),
        "rotations",
        rotations_to_miles(F.col("rotations")).alias("miles"),
        F.expr(f"int(({CALENDAR_SHADES} * rotations + best - 1) DIV best) AS shade"),
    )
