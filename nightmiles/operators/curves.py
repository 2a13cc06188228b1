"""Cumulative progress curves and distances over local time ranges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightmiles.functions.clock import (
    DEFAULT_TIMEZONE,
    HOUR,
    hour_start,
    to_local_ntz,
    noon_to_noon,
    period_number,
)
from nightmiles.functions.distance import rotations_to_miles
from nightmiles.functions.formats import parse_timestamp
from nightmiles.operators.joins import lookup_join
from nightmiles.operators.ranges import explode_range
from nightmiles.operators.readings import (
    DEVICE_KEYS,
    hourly_sums,
    sum_rotations_if,
    sum_rotations_by,
)
from nightmiles.operators.reports import is_before_window, is_in_window
from nightmiles.operators.running_totals import so_far
from nightmiles.session import materialize


def _build_cumulative_curve(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the lifetime running total at each hour. A null input hour holds all prior rotations."""
    running_total = F.sum("rotations").over(so_far(keys, F.asc_nulls_first("hour_utc")))
    return hourly.select(
        *keys,
        "hour_utc",
        F.col("rotations").alias("sum_rotations"),
        running_total.alias("lifetime_rotations"),
    ).dropna(subset="hour_utc")


def curve_from_reports(
    weekly: DataFrame, prior: DataFrame, keys: Sequence[str] = DEVICE_KEYS
) -> DataFrame:
    """Build ``(keys, hour_utc, sum_rotations, lifetime_rotations)`` from the published reports."""
    hourly = weekly.select(
        *keys,
        parse_timestamp("datetime_hour").alias("hour_utc"),
        F.col("sum_rotations").alias("rotations"),
    )
    prior_totals = prior.select(*keys, F.col("prior_rotations").alias("rotations"))
    return _build_cumulative_curve(
        hourly.unionByName(prior_totals, allowMissingColumns=True), keys
    )


def curve_from_readings(
    readings: DataFrame, as_of: date, keys: Sequence[str] = DEVICE_KEYS
) -> DataFrame:
    """Build the same curve as `curve_from_reports` in a single scan of the readings."""
    included = readings.filter(is_before_window(as_of) | is_in_window(as_of))
    hour = F.when(~is_before_window(as_of), hour_start("ts"))
    return _build_cumulative_curve(
        sum_rotations_by(included, *keys, hour.alias("hour_utc")), keys
    )


def fill_idle_hours(curve: DataFrame, keys: Sequence[str] = DEVICE_KEYS) -> DataFrame:
    """Add a row for every missing hour within a curve, forward-filling the running total.

    A bad device clock can create a gap of centuries, so long gaps are split across many tasks.
    """
    current_hour = period_number("hour_utc", HOUR)
    next_hour = F.lead(current_hour).over(Window.partitionBy(*keys).orderBy("hour_utc"))
    gaps = curve.withColumns(
        {"first": current_hour, "last": F.coalesce(next_hour - 1, current_hour)}
    )
    return explode_range(gaps, "hour", F.col("first"), F.col("last")).select(
        *keys,
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_utc"),
        F.expr("IF(hour = first, sum_rotations, 0) AS sum_rotations"),
        "lifetime_rotations",
    )


def with_plot_axes(
    curve: DataFrame,
    keys: Sequence[str] = DEVICE_KEYS,
    timezone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Add the chart axes to a curve: local wall-clock time and lifetime miles."""
    return curve.select(
        *keys,
        "hour_utc",
        to_local_ntz("hour_utc", timezone).alias("local_hour"),
        "sum_rotations",
        "lifetime_rotations",
        rotations_to_miles(F.col("lifetime_rotations")).alias("miles"),
    )


def summarize_progress(
    total: DataFrame, weekly: DataFrame, keys: Sequence[str] = DEVICE_KEYS
) -> DataFrame:
    """Compute lifetime miles and the weekly curve's time span from the two published reports."""
    hours = weekly.select(*keys, parse_timestamp("datetime_hour").alias("hour_utc"))
    first_hour = F.min("hour_utc")
    last_hour = F.max("hour_utc")
    return (
        total.unionByName(hours, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            rotations_to_miles(F.max("total")).alias("total_miles"),
            first_hour.alias("first_hour"),
            last_hour.alias("last_hour"),
            (F.unix_seconds(last_hour) - F.unix_seconds(first_hour)).alias(
                "span_seconds"
            ),
        )
    )


def downsample_curve(readings: DataFrame, n_bands: int = 100) -> DataFrame:
    """Downsample each lifetime curve with a bounded linear interpolation error.

    The curve is non-decreasing. Its range is split into ``n_bands`` equal bands, and the first and
    last point of each band are kept, so the error at a dropped point is at most one band's height.
    """
    hour_window = Window.partitionBy("device_id").orderBy("hour_utc")
    points = hourly_sums(readings).withColumns(
        {
            "cumsum_rotations": F.sum("rotations").over(
                so_far(DEVICE_KEYS, "hour_utc")
            ),
            "total": F.sum("rotations").over(Window.partitionBy("device_id")),
        }
    )
    band = F.expr(f"cumsum_rotations * {n_bands} DIV total")
    is_inside_band = F.lag(band, 1, -1).over(hour_window) == F.lead(band, 1, -2).over(
        hour_window
    )
    return (
        points.withColumn("is_dropped", is_inside_band)
        .filter("NOT is_dropped")
        .select("device_id", "hour_utc", "cumsum_rotations")
    )


def last_night_distance(
    readings: DataFrame,
    as_of: date,
    keys: Sequence[str] = DEVICE_KEYS,
    timezone: str = DEFAULT_TIMEZONE,
    inclusive_end: bool = True,
) -> DataFrame:
    """Sum the distance over the 25 hours that start from local noon yesterday through noon today.

    If ``inclusive_end`` is false, the hour starting at noon today belongs only to the next night.
    """
    start, end = noon_to_noon(as_of)
    if not inclusive_end:
        end -= F.expr("INTERVAL 1 SECOND")
    hourly = hourly_sums(readings.filter(is_in_window(as_of)), keys)
    return distance_between(hourly, start, end, keys, timezone)


def distance_between(
    hourly: DataFrame,
    start_local: Column,
    end_local: Column,
    keys: Sequence[str] = DEVICE_KEYS,
    timezone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Sum the distance over the hours that start within an inclusive local time range."""
    is_in_range = to_local_ntz("hour_utc", timezone).between(start_local, end_local)
    return hourly.groupBy(*keys).agg(
        F.count_if(is_in_range).alias("active_hours"),
        sum_rotations_if(is_in_range).alias("rotations"),
        rotations_to_miles(sum_rotations_if(is_in_range)).alias("miles"),
    )


def compute_requested_distances(
    readings: DataFrame, requests: DataFrame, timezone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Compute `distance_between` for each request. A null bound leaves that side unbounded.

    Each result is the difference between the device's running totals at the two bounds, so a
    request costs two lookups regardless of the length of its range.
    """
    bounds = requests.selectExpr(
        "request_id",
        "device_id",
        """stack(2,
             -1, coalesce(start_local - INTERVAL 1 MICROSECOND, TIMESTAMP_NTZ '-0001-01-01'),
             +1, coalesce(end_local, TIMESTAMP_NTZ '+10001-01-01')) AS (sign, bound)""",
    ).withColumn("local_day", F.col("bound").cast("date"))
    day_totals = materialize(_compute_boundary_day_totals(readings, bounds, timezone))
    hours_up_to_bound = F.filter("hours", lambda hour: hour.start <= F.col("bound"))
    cumulative_hours = F.col("hours_before") + F.size(hours_up_to_bound)
    cumulative_rotations = F.aggregate(
        hours_up_to_bound, "rotations_before", lambda acc, hour: acc + hour.rotations
    )

    def diff_between_bounds(running_total: Column) -> Column:
        return F.greatest(F.sum(F.col("sign") * running_total), F.lit(0))

    return (
        lookup_join(bounds, day_totals, ["device_id", "local_day"])
        .groupBy("request_id", "device_id")
        .agg(
            diff_between_bounds(cumulative_hours).alias("active_hours"),
            diff_between_bounds(cumulative_rotations).alias("rotations"),
        )
        .withColumn("miles", rotations_to_miles(F.col("rotations")))
    )


def _compute_boundary_day_totals(
    readings: DataFrame, bounds: DataFrame, timezone: str
) -> DataFrame:
    """Return hourly sums and totals of all earlier days for each device and local day in ``bounds``."""
    local_start = to_local_ntz("hour_utc", timezone)
    active_hours = hourly_sums(readings).select(
        "device_id",
        local_start.cast("date").alias("local_day"),
        F.struct(local_start.alias("start"), "rotations").alias("hour"),
    )
    boundary_days = bounds.select("device_id", "local_day").distinct()
    prior_days_window = so_far(DEVICE_KEYS, "local_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        active_hours.unionByName(boundary_days, allowMissingColumns=True)
        .repartition("device_id")
        .groupBy("device_id", "local_day")
        .agg(
            F.collect_list("hour").alias("hours"),
            F.sum("hour.rotations").alias("rotations"),
            F.bool_or(F.col("hour").isNull()).alias("is_asked"),
        )
        .withColumn(
            "hours_before", F.zeroifnull(F.sum(F.size("hours")).over(prior_days_window))
        )
        .withColumn(
            "rotations_before", F.zeroifnull(F.sum("rotations").over(prior_days_window))
        )
        .filter("is_asked")
        .drop("rotations", "is_asked")
    )
