"""Streaming jobs that read from a data directory.

Each job processes the available rows and returns its result. Jobs that are given an
``interval``, such as ``"10 minutes"``, instead keep polling for new files until they are stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from itertools import pairwise
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightmiles.functions.clock import today
from nightmiles.operators.hour_files import (
    FILE_VERSION_KEYS,
    DEVICE_HOUR_KEYS,
    is_awaiting_marker,
    classify_files,
)
from nightmiles.operators.lines import split_lines
from nightmiles.operators.readings import (
    FLEET_KEYS,
    sum_rotations_if,
    sum_rotations_by,
    parse_valid_readings,
)
from nightmiles.plans import DEFAULT_AS_OF
from nightmiles.plans.inputs import read_readings
from nightmiles.plans.standing_reports import PRIOR, WEEKLY, ReportSet
from nightmiles.session import new_run_name, new_work_dir
from nightmiles.sources import paths
from nightmiles.sources.device_folders import read_pending_files
from nightmiles.sources.fact_table import FactTable
from nightmiles.sources.report_store import ReportStore
from nightmiles.sources.tables import read_table, stream_table, table_path
from nightmiles.streaming import live_tables
from nightmiles.streaming.collector import collect
from nightmiles.streaming.pulse_windows import PulseWindows
from nightmiles.streaming.uploader import Uploader

_MAX_TIMESTAMP = datetime(9999, 12, 31, tzinfo=timezone.utc)
DEFAULT_PASS_TIMES = (
    datetime(2024, 10, 29, 2, tzinfo=timezone.utc),
    datetime(2024, 10, 31, 6, tzinfo=timezone.utc),
    _MAX_TIMESTAMP,
    _MAX_TIMESTAMP,
)


def _run_collector(
    spark: SparkSession, data_dir: str, folder: str, interval: str | None = None
) -> str:
    devices_dir = join(folder, "devices")
    pulses = stream_table(spark, data_dir, "pulses")
    collect(pulses, devices_dir, join(folder, "collector"), interval)
    return devices_dir


def _create_uploader(spark: SparkSession, folder: str) -> Uploader:
    return Uploader(FactTable(spark, join(folder, "table")), join(folder, "uploader"))


def _run_windowed_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    end_feed: bool,
    advance: Callable[[PulseWindows], None],
    closed: Callable[[PulseWindows], DataFrame],
    so_far: Callable[[PulseWindows, DataFrame], DataFrame],
) -> DataFrame:
    """Run a windowed streaming job and return all its windows.

    A job with an explicit ``output_dir`` can be resumed, so its feed ends only if ``end_feed`` is set.
    Open windows remain in the streaming state and are returned with their partial results.
    """
    work_dir = output_dir or new_work_dir(spark, "windows")
    windows = PulseWindows(stream_table(spark, data_dir, "pulses"), work_dir)
    if is_last_run := end_feed or output_dir is None:
        windows.end_feed()
    advance(windows)
    if is_last_run:
        return closed(windows)
    return so_far(windows, read_table(spark, data_dir, "pulses"))


def monitor_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Run the collector and return the lines it wrote, joined with each device's marker."""
    devices_dir = _run_collector(
        spark, data_dir, output_dir or new_work_dir(spark, "collector"), interval
    )
    files, markers = read_pending_files(spark, devices_dir)
    files = files.join(markers.withColumnRenamed("content", "marker"), "device_id")
    hour_label = F.substring_index("file_name", ".", 1).alias("hour_label")
    return split_lines(files).select("device_id", "line", hour_label, "marker")


def serve_uploads(
    uploader: Uploader,
    data_dir: str,
    report_set: ReportSet,
    as_of: date | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Ingest incoming hour files into the fact table and refresh its reports.

    A new table is seeded from the readings in ``data_dir``, if any. Without ``as_of``, each refresh
    uses the date on which it runs.
    """
    table = uploader.table
    spark = uploader.table.spark
    if paths.exists(spark, table_path(data_dir, "readings")):
        table.seed(read_readings(spark, data_dir))
    uploader.serve(
        stream_table(spark, data_dir, "hour_files", files_per_batch),
        partial(read_table, spark, data_dir, "markers"),
        refresh=lambda: report_set.refresh(table.hourly_sums(), as_of or today()),
        interval=interval,
    )


def upload_service(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the uploader on the pending files and return the published fleet-wide reports."""
    work_dir = output_dir or new_work_dir(spark, "uploader")
    report_set = ReportSet(ReportStore.inside(spark, work_dir), FLEET_KEYS)
    serve_uploads(_create_uploader(spark, work_dir), data_dir, report_set, as_of)
    return report_set.read_standing()


def pulses_to_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline from pulses, via hour files and the fact table, to the weekly report."""
    work_dir = output_dir or new_work_dir(spark, "end_to_end")
    devices_dir = _run_collector(spark, data_dir, work_dir)
    uploader = _create_uploader(spark, work_dir)
    uploader.run_folder_pass(devices_dir)
    report_set = ReportSet(ReportStore.inside(spark, work_dir))
    report_set.refresh(uploader.table.hourly_sums(), as_of)
    columns = ("device_id", "datetime_hour", "sum_rotations", "cumsum_rotations")
    return (
        report_set.read(WEEKLY)
        .select(*columns)
        .join(report_set.read(PRIOR), "device_id")
    )


def folder_polling_service(
    spark: SparkSession,
    data_dir: str,
    pass_times: Sequence[datetime] = DEFAULT_PASS_TIMES,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay pulses through the collector and polling uploader, and report which passes loaded each hour.

    Before each pass, the collector processes the rows received before that pass's timestamp.
    """
    work_dir = output_dir or new_work_dir(spark, "polling")
    uploader = _create_uploader(spark, work_dir)
    report_set = ReportSet(ReportStore.inside(spark, work_dir))
    inbox_dir, devices_dir, snapshots_dir = (
        join(work_dir, name) for name in ("inbox", "devices", "ledgers")
    )
    pulses = read_table(spark, data_dir, "pulses")
    received_at = F.col("received_at")

    def refresh_reports() -> None:
        report_set.refresh(uploader.table.hourly_sums(), as_of)

    refresh_reports()
    for pass_number, (start, end) in enumerate(pairwise([None, *pass_times]), 1):
        if paths.exists(
            spark, snapshot_path := join(snapshots_dir, f"pass={pass_number}")
        ):
            continue
        if start != end:
            new_pulses = pulses.filter(
                (received_at < end) & (start is None or received_at >= start)
            )
            _write_if_absent(
                new_pulses,
                table_path(join(inbox_dir, str(pass_number)), "pulses"),
                work_dir,
            )
            _run_collector(spark, join(inbox_dir, "*"), work_dir)
        uploader.poll_folder(devices_dir, refresh_reports)
        _write_if_absent(
            uploader.table.files().select(FILE_VERSION_KEYS), snapshot_path, work_dir
        )

    first_seen = (
        spark.read.parquet(snapshots_dir)
        .groupBy(FILE_VERSION_KEYS)
        .agg(F.min("pass").alias("pass"))
    )
    passes = first_seen.groupBy(DEVICE_HOUR_KEYS).agg(
        F.expr("sort_array(collect_list(pass)) AS passes")
    )
    lines = split_lines(classify_files(*read_pending_files(spark, devices_dir)))
    return (
        lines.withColumn("rotations", F.substring_index("line", ",", -1).cast("bigint"))
        .groupBy(DEVICE_HOUR_KEYS)
        .agg(sum_rotations_if(is_awaiting_marker()).alias("waiting_rotations"))
        .join(passes, DEVICE_HOUR_KEYS, "left")
        .join(
            sum_rotations_by(uploader.table.readings(), *DEVICE_HOUR_KEYS),
            DEVICE_HOUR_KEYS,
            "left",
        )
        .selectExpr(
            "device_id",
            "source_hour AS hour_utc",
            "coalesce(passes, array()) AS stored_in",
            "zeroifnull(rotations) AS stored_rotations",
            "waiting_rotations",
        )
    )


def _write_if_absent(rows: DataFrame, path: str, folder: str) -> None:
    """Write ``rows`` to a staging directory and move it to ``path``, unless ``path`` already exists."""
    if not paths.exists(rows.sparkSession, path):
        staging_path = join(folder, "drafts", new_run_name())
        rows.write.parquet(staging_path)
        paths.move(rows.sparkSession, staging_path, path)


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Load incoming hour files into a fact table exactly once and return its readings."""
    uploader = _create_uploader(spark, output_dir or new_work_dir(spark, "ingest"))
    files = stream_table(spark, data_dir, "hour_files")
    uploader.serve(
        files, partial(read_table, spark, data_dir, "markers"), interval=interval
    )
    return uploader.table.readings()


def stream_minute_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end_feed: bool = False,
) -> DataFrame:
    """Count on-time pulses per minute, separating out late arrivals."""
    steps = (
        PulseWindows.count_minutes,
        PulseWindows.minutes,
        PulseWindows.minutes_so_far,
    )
    return _run_windowed_job(spark, data_dir, output_dir, end_feed, *steps)


def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end_feed: bool = False,
) -> DataFrame:
    """Emit each hourly window, with all 60 minutes, once its device has advanced past that hour."""
    steps = PulseWindows.release_hours, PulseWindows.hours, PulseWindows.hours_so_far
    return _run_windowed_job(spark, data_dir, output_dir, end_feed, *steps)


def stream_running_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end_feed: bool = False,
) -> DataFrame:
    """Sessionize pulses into periods of continuous rotation and compute the speed of each."""
    steps = PulseWindows.detect_spells, PulseWindows.spells, PulseWindows.spells_so_far
    return _run_windowed_job(spark, data_dir, output_dir, end_feed, *steps)


def stream_device_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of each device's status: running, idle or silent."""
    work_dir = join(output_dir or new_work_dir(spark, "live"), "device_status")
    return live_tables.maintain_device_status(
        stream_table(spark, data_dir, "pulses"), work_dir, interval
    )


def stream_nightly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of nightly totals, updating past nights when late readings arrive."""
    work_dir = join(output_dir or new_work_dir(spark, "live"), "nightly_totals")
    readings = parse_valid_readings(stream_table(spark, data_dir, "readings"))
    return live_tables.maintain_nightly_totals(readings, work_dir, interval)


def stream_live_distance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of lifetime miles that updates as pulses arrive, without waiting for uploads."""
    work_dir = join(output_dir or new_work_dir(spark, "live"), "live_distance")
    pulses = stream_table(spark, data_dir, "pulses")
    return live_tables.maintain_live_distance(
        pulses, read_readings(spark, data_dir), work_dir, interval
    )
