"""Standard reports. Pass ``keys=()`` to aggregate all readings as a single group."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightmiles.functions.arrays import collect_dense_array
from nightmiles.functions.clock import (
    HOUR,
    hour_start,
    to_local_ntz,
    midnight,
    noon_to_noon,
    period_number,
    utc_date,
)
from nightmiles.functions.distance import rotations_to_miles
from nightmiles.functions.formats import format_report_time
from nightmiles.operators.readings import (
    DEVICE_KEYS,
    hourly_sums,
    sum_by_night,
    sum_rotations_if,
    sum_rotations_by,
)
from nightmiles.operators.running_totals import so_far

WINDOW_DAYS = 7


def window_start(as_of: date) -> date:
    """Return the start date of the open-ended reporting window, seven days before ``as_of``."""
    return as_of - timedelta(days=WINDOW_DAYS)


def is_before_window(as_of: date) -> Column:
    """Return whether a reading's timestamp is before the reporting window."""
    return F.col("ts") < midnight(window_start(as_of))


def is_partition_since_last_year(as_of: date) -> Column:
    """Return a partition filter for last year onward, which prunes older partitions."""
    return F.col("year") >= as_of.year - 1


def last_month_start(as_of: date) -> date:
    """Return the first day of the previous month, relative to ``as_of``."""
    return (as_of.replace(day=1) - timedelta(days=1)).replace(day=1)


def is_partition_since_last_month(as_of: date) -> Column:
    """Return a partition filter for last month onward, limited to the current year."""
    return (F.col("year") == as_of.year) & (F.col("month") >= as_of.month - 1)


def is_in_window(as_of: date) -> Column:
    """Return whether a reading belongs in the weekly report."""
    return is_partition_since_last_year(as_of) & ~is_before_window(as_of)


def roll_up_hourly(readings: DataFrame, keys: Sequence[str] = DEVICE_KEYS) -> DataFrame:
    """Pre-aggregate readings to one row per key, year partition and hour.

    All boundaries in the standard reports are hour-aligned, so this much smaller table produces
    the same results.
    """
    return sum_rotations_by(readings, *keys, "year", hour_start("ts").alias("ts"))


def compute_total_rotations(
    readings: DataFrame, keys: Sequence[str] = DEVICE_KEYS
) -> DataFrame:
    """Return ``(keys, total)`` over all history."""
    return readings.groupBy(*keys).agg(F.sum("rotations").alias("total"))


def prior_rotations(
    readings: DataFrame, as_of: date, keys: Sequence[str] = DEVICE_KEYS
) -> DataFrame:
    """Return ``(keys, prior_rotations)``: the total before the reporting window, or null if none."""
    prior_total = F.sum(F.when(is_before_window(as_of), F.col("rotations")))
    return readings.groupBy(*keys).agg(prior_total.alias("prior_rotations"))


def weekly_report(
    readings: DataFrame, as_of: date, keys: Sequence[str] = DEVICE_KEYS
) -> DataFrame:
    """Return the active hours in the reporting window, with a running total from its start."""
    return hourly_sums(readings.filter(is_in_window(as_of)), keys).select(
        *keys,
        F.col("rotations").alias("sum_rotations"),
        format_report_time("hour_utc").alias("datetime_hour"),
        F.sum("rotations").over(so_far(keys, "hour_utc")).alias("cumsum_rotations"),
    )


def nightly_report(readings: DataFrame, keys: Sequence[str] = DEVICE_KEYS) -> DataFrame:
    """Return the total rotations for each active night as ``(keys, value, day)``."""
    return sum_by_night(readings, keys).selectExpr(
        *keys, "rotations AS value", "night AS day"
    )


def yearly_report(
    readings: DataFrame, as_of: date, keys: Sequence[str] = DEVICE_KEYS
) -> DataFrame:
    """Return `nightly_report` for the partitions from 1 January of last year onward."""
    return nightly_report(readings.filter(is_partition_since_last_year(as_of)), keys)


def get_most_recent_activity(
    readings: DataFrame,
    as_of: date,
    keys: Sequence[str] = DEVICE_KEYS,
    cross_year: bool = False,
) -> DataFrame:
    """Return the latest timestamp in this year's partitions from last month onward.

    In January this excludes the previous December unless ``cross_year`` is set.
    """
    is_recent = is_partition_since_last_month(as_of)
    if cross_year and as_of.month == 1:
        is_recent |= (F.col("year") == as_of.year - 1) & (F.col("month") == 12)
    return (
        readings.filter(is_recent)
        .groupBy(*keys)
        .agg(F.max("ts").alias("most_recent_activity"))
    )


def find_partition_filter_mismatches(readings: DataFrame, as_of: date) -> DataFrame:
    """Count readings whose timestamp disagrees with the partition filter, per report and device.

    A reading is ``missed`` if its timestamp is in the report's range but its partition is pruned,
    and ``stray`` if its partition is read but its timestamp is before the range.
    """
    ts = F.col("ts")
    filters_by_report = {
        "7-day-window": (~is_before_window(as_of), is_in_window(as_of)),
        "1-year-window": (
            ts >= midnight(date(as_of.year - 1, 1, 1)),
            is_partition_since_last_year(as_of),
        ),
        "most-recent-activity": (
            ts >= midnight(last_month_start(as_of)),
            is_partition_since_last_month(as_of),
        ),
    }
    stack_args = (
        arg
        for name, filters in filters_by_report.items()
        for arg in (F.lit(name), *filters)
    )
    filter_results = F.stack(F.lit(len(filters_by_report)), *stack_args).alias(
        "report", "meant", "kept"
    )
    return (
        readings.select("device_id", "rotations", filter_results)
        .filter("meant <> kept")
        .groupBy("report", "device_id")
        .agg(
            F.count_if("meant").alias("n_missed"),
            sum_rotations_if(F.col("meant")).alias("missed_rotations"),
            F.count_if("kept").alias("n_stray"),
            sum_rotations_if(F.col("kept")).alias("stray_rotations"),
        )
    )


def build_report_history(readings: DataFrame, until: date) -> DataFrame:
    """Return end-of-day summary metrics for each day whose reporting window contains a reading."""
    daily_totals = (
        hourly_sums(readings)
        .repartition("device_id")
        .groupBy("device_id", utc_date("hour_utc").alias("day"))
        .agg(F.sum("rotations").alias("rotations"), F.count("*").alias("hours"))
        .withColumn("through", F.sum("rotations").over(so_far(DEVICE_KEYS, "day")))
    )
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(WINDOW_DAYS)))
    return (
        daily_totals.withColumn("days_later", day_offset)
        .withColumn("as_of", F.date_add("day", "days_later"))
        .filter(F.col("as_of") <= until)
        .groupBy("device_id", "as_of")
        .agg(
            F.nullifzero(F.max("through") - F.sum("rotations")).alias(
                "prior_rotations"
            ),
            F.sum("rotations").alias("window_rotations"),
            F.sum("hours").alias("window_hours"),
            F.max("through").alias("total"),
        )
    )


def build_site_snapshot(
    readings: DataFrame, devices: DataFrame, as_of: date
) -> DataFrame:
    """Return one record per registered device with all the data shown on its web page."""
    n_hours = 24 * (WINDOW_DAYS + 1)
    # Aggregate all history before the window into one row per device, with a null hour.
    hourly_totals = readings.groupBy(
        "device_id", F.when(~is_before_window(as_of), hour_start("ts")).alias("hour")
    ).agg(F.sum("rotations").alias("rotations"), F.max("ts").alias("ts"))
    hour_index = period_number("hour", HOUR) - period_number(
        midnight(window_start(as_of)), HOUR
    )
    metrics = hourly_totals.groupBy("device_id").agg(
        rotations_to_miles(F.sum("rotations")).alias("total_miles"),
        rotations_to_miles(
            sum_rotations_if(to_local_ntz("hour").between(*noon_to_noon(as_of)))
        ).alias("last_night_miles"),
        sum_rotations_if(F.col("hour").isNull()).alias("prior_rotations"),
        F.max("ts").alias("latest_activity"),
        collect_dense_array(hour_index, F.col("rotations"), n_hours).alias(
            "week_rotations"
        ),
    )
    idle_week = F.array_repeat(F.lit(0).cast("bigint"), n_hours)
    return (
        devices.select("device_id", "name")
        .join(metrics, "device_id", "left")
        .fillna(0, ["total_miles", "last_night_miles", "prior_rotations"])
        .withColumn("week_rotations", F.coalesce("week_rotations", idle_week))
    )
