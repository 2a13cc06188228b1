"""Jobs that publish the website's reports and derive progress curves and distances from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from nightmiles.operators import curves, reports
from nightmiles.plans import DEFAULT_AS_OF
from nightmiles.plans.inputs import read_readings
from nightmiles.plans.standing_reports import (
    LIFETIME,
    PRIOR,
    STANDING_REPORTS,
    TOTAL,
    WEEKLY,
    YEARLY,
    Report,
    ReportSet,
)
from nightmiles.session import materialize, new_work_dir
from nightmiles.sources.publishing import Publisher
from nightmiles.sources.report_store import ReportStore
from nightmiles.sources.tables import read_table, table_path

SNAPSHOT_NAME = "site-snapshot.json"


def _publish(
    readings: DataFrame,
    selected_reports: Sequence[Report],
    output_dir: str | None,
    as_of: date = DEFAULT_AS_OF,
) -> ReportSet:
    spark = readings.sparkSession
    report_set = ReportSet(
        ReportStore.inside(spark, output_dir or new_work_dir(spark, "reports"))
    )
    report_set.refresh(readings, as_of, selected_reports)
    return report_set


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the total, prior, weekly and yearly reports of all devices as one consistent set."""
    spark.catalog.refreshByPath(table_path(data_dir, "readings"))
    return _publish(
        read_readings(spark, data_dir), STANDING_REPORTS, output_dir, as_of
    ).read_standing()


def publish_to_public_store(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2024, 10, 5), date(2024, 10, 6), DEFAULT_AS_OF),
    output_dir: str | None = None,
    public_dir: str | None = None,
) -> DataFrame:
    """Publish reports for each run date in order and return the final inventory of both stores."""
    base_dir = output_dir or new_work_dir(spark, "reports")
    store = ReportStore(
        spark, join(base_dir, "results"), public_dir or join(base_dir, "public")
    )
    hourly_totals = materialize(reports.roll_up_hourly(read_readings(spark, data_dir)))
    for as_of in run_dates:
        ReportSet(store).refresh(hourly_totals, as_of)
    return ReportSet(store).inventory()


def folder_filter_audit(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find mispartitioned readings that report partition filters wrongly include or exclude."""
    return reports.find_partition_filter_mismatches(
        read_readings(spark, data_dir), as_of
    )


def total_rotations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each device's lifetime rotation total."""
    return _publish(read_readings(spark, data_dir), [TOTAL], output_dir).read(TOTAL)


def prior_rotations(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the baseline rotation total for each device's weekly curve."""
    return _publish(read_readings(spark, data_dir), [PRIOR], output_dir, as_of).read(
        PRIOR
    )


def hourly_cumulative(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each device's active hours of the past week, with a running total."""
    recent_readings = read_readings(spark, data_dir, since=reports.window_start(as_of))
    return _publish(recent_readings, [WEEKLY], output_dir, as_of).read(WEEKLY)


def nightly_rotations_year(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each device's nightly totals for the current and previous calendar years."""
    return _publish(read_readings(spark, data_dir), [YEARLY], output_dir, as_of).read(
        YEARLY
    )


def nightly_rotations_lifetime(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each device's nightly totals since its first reading."""
    return _publish(read_readings(spark, data_dir), [LIFETIME], output_dir).read(
        LIFETIME
    )


def most_recent_activity(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each device's latest activity within the current and previous month's partitions."""
    return reports.get_most_recent_activity(read_readings(spark, data_dir), as_of)


def report_history_backfill(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Recompute the total, prior and weekly reports as of the end of each past day."""
    return reports.build_report_history(read_readings(spark, data_dir), as_of)


def site_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one JSON record per registered device with all the data for its web page."""
    devices = read_table(spark, data_dir, "devices")
    records = reports.build_site_snapshot(
        read_readings(spark, data_dir), devices, as_of
    )
    publisher = Publisher.inside(spark, output_dir or new_work_dir(spark, "reports"))
    with publisher.run() as run_dir:
        records.write.option("timeZone", "UTC").json(join(run_dir, SNAPSHOT_NAME))
    return spark.read.json(
        publisher.path(SNAPSHOT_NAME), records.schema, mode="FAILFAST"
    )


def progress_curve(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the weekly curve of lifetime miles in local time from the published reports."""
    report_set = _publish(
        read_readings(spark, data_dir), [PRIOR, WEEKLY], output_dir, as_of
    )
    curve = curves.curve_from_reports(report_set.read(WEEKLY), report_set.read(PRIOR))
    return curves.with_plot_axes(curve).drop("sum_rotations")


def progress_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarize lifetime miles and the weekly curve's range from the published reports."""
    report_set = _publish(
        read_readings(spark, data_dir), [TOTAL, WEEKLY], output_dir, as_of
    )
    return curves.summarize_progress(report_set.read(TOTAL), report_set.read(WEEKLY))


def filled_progress_curve(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the weekly curve with idle hours forward-filled so that they plot as flat segments."""
    curve = curves.curve_from_readings(read_readings(spark, data_dir), as_of)
    return curves.with_plot_axes(curves.fill_idle_hours(curve))


def simplified_lifetime_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each lifetime curve to at most ~200 points, with error within 1% of its height."""
    return curves.downsample_curve(read_readings(spark, data_dir))


def last_night_distance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the distance run between the last two local noons by each pet active this week."""
    recent_readings = read_readings(spark, data_dir, since=reports.window_start(as_of))
    return curves.last_night_distance(recent_readings, as_of)


def range_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance for each local time range requested by a site visitor."""
    requests = read_table(spark, data_dir, "range_requests")
    return curves.compute_requested_distances(read_readings(spark, data_dir), requests)
