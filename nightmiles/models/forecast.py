"""Forecast each pet's activity for the next seven nights.

A forecast is the pet's recent activity level times a factor learned from the whole fleet. The factor
depends on the number of active nights last week and on the forecast horizon. It is the median ratio
of actual to level over all matching past weeks, since the median minimises absolute error.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightmiles.functions.arrays import collect_dense_array, median_of_sorted
from nightmiles.operators.quantiles import compute_histogram_percentiles
from nightmiles.session import materialize

MIN_ACTIVE_NIGHTS = 3
LEVEL_WEEKS = 4

# Strength of the prior, in weeks of pseudo-observations, that shrinks each factor towards 1.
_PRIOR_WEEKS = 20
_FACTOR_KEYS = ["n_active", "ahead"]


def forecast_next_week(nights: DataFrame, cutoff_date: date) -> DataFrame:
    """Forecast the seven nights after ``cutoff_date`` from the nightly sums up to that date.

    Only devices with enough active nights in the last week are included. ``baseline`` is the naive
    forecast (the last active night's sum), and ``actual`` is the sum observed after the cutoff.
    """
    outcomes = materialize(_build_weekly_history(nights, cutoff_date)).select(
        "*", F.posexplode("following").alias("ahead", "actual")
    )
    # Small enough to broadcast: at most 7 x 7 key combinations, with one factor each.
    factors = F.broadcast(_learn_factors(outcomes.filter("week < 0")))
    return (
        outcomes.filter("week = 0")
        .join(factors, _FACTOR_KEYS, "left")
        .select(
            "device_id",
            F.date_add(F.lit(cutoff_date), F.col("ahead") + 1).alias("night"),
            F.expr("level * coalesce(factor, 1) AS predicted"),
            "baseline",
            "actual",
        )
    )


def _build_weekly_history(nights: DataFrame, cutoff_date: date) -> DataFrame:
    """Pair each sufficiently active device-week with the next 7 nightly sums. Week 0 is the latest."""
    day_offset = F.datediff("night", F.lit(cutoff_date)) + 6
    week_window = Window.partitionBy("device_id").orderBy("week")
    recent_sums = F.flatten(
        F.collect_list("active").over(week_window.rangeBetween(1 - LEVEL_WEEKS, 0))
    )
    has_next_week = F.lead("week").over(week_window) == F.col("week") + 1
    idle_week = F.array_repeat(F.lit(0).cast("bigint"), 7)
    next_week_sums = F.when(has_next_week, F.lead("sums").over(week_window)).otherwise(
        idle_week
    )
    return (
        nights.withColumn("week", F.floor(day_offset / 7))
        .filter("week <= 1")
        .repartition("device_id")
        .groupBy("device_id", "week")
        .agg(
            collect_dense_array(
                F.pmod(day_offset, F.lit(7)), F.col("rotations"), 7
            ).alias("sums")
        )
        .withColumn("active", F.array_remove("sums", 0))
        .withColumn("recent", F.sort_array(recent_sums))
        .withColumn("following", next_week_sums)
        .filter((F.col("week") <= 0) & (F.size("active") >= MIN_ACTIVE_NIGHTS))
        .select(
            "device_id",
            "week",
            F.size("active").alias("n_active"),
            F.element_at("active", -1).alias("baseline"),
            _estimate_level(F.col("active"), F.col("recent")).alias("level"),
            "following",
        )
    )


def _estimate_level(this_week: Column, recent_sorted: Column) -> Column:
    """Estimate a typical active night as a weighted mean of the weekly and multi-week medians.

    The multi-week median is more stable but lags behind a real change. Its weight reflects how much
    of the difference between the two is explained by sampling noise.
    """
    short_median = median_of_sorted(F.sort_array(this_week))
    long_median = median_of_sorted(recent_sorted)
    n = F.size(this_week)
    sum_squares = F.aggregate(
        this_week, F.lit(0.0), lambda acc, x: acc + F.log(x / short_median) ** 2
    )
    median_variance = math.pi / 2 * sum_squares / (n * (n - 1))
    weight = F.try_divide(
        median_variance, median_variance + F.log(short_median / long_median) ** 2
    )
    return short_median + F.zeroifnull(weight) * (long_median - short_median)


def _learn_factors(outcomes: DataFrame) -> DataFrame:
    percent = F.rint(100 * F.col("actual") / F.col("level")).alias("percent")
    histogram = outcomes.groupBy(*_FACTOR_KEYS, percent).agg(F.count("*").alias("n"))
    medians = compute_histogram_percentiles(
        histogram, _FACTOR_KEYS, "percent", {"median": 50}, F.sum("n").alias("n")
    )
    return medians.selectExpr(
        *_FACTOR_KEYS,
        f"(n * median / 100 + {_PRIOR_WEEKS}) / (n + {_PRIOR_WEEKS}) AS factor",
    )
