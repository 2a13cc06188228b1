"""Determine which pending files are ready to ingest, based on file names and device markers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightmiles.functions.arrays import evaluate_once
from nightmiles.functions.clock import HOUR, MINUTE, utc_date
from nightmiles.functions.formats import (
    HOUR_FILE_SUFFIX,
    format_day_partition,
    parse_hour_label,
    parse_hour_name,
    parse_marker,
)
from nightmiles.operators.joins import lookup_join
from nightmiles.operators.quantiles import compute_histogram_percentiles

DEVICE_HOUR_KEYS = ["device_id", "source_hour"]
FILE_VERSION_KEYS = [*DEVICE_HOUR_KEYS, "file_id"]

UPLOAD_INTERVAL_SECONDS = 10 * MINUTE
# A completed hour should arrive within one tick, which advances the marker, plus one upload cycle.
ON_TIME_THRESHOLD_SECONDS = MINUTE + UPLOAD_INTERVAL_SECONDS


def with_source_hour(files: DataFrame) -> DataFrame:
    """Add ``source_hour``, parsed from the file name; null if the name cannot be parsed."""
    return files.withColumn(
        "source_hour", evaluate_once(parse_hour_name(F.col("file_name")))
    )


def classify_files(files: DataFrame, markers: DataFrame) -> DataFrame:
    """Add ``source_hour`` and ``status``. Only ``closed`` files are safe to ingest.

    The others are ``ignored`` (not CSV), ``bad_name``, ``no_marker`` or ``open`` (may still grow).
    """
    open_hours = markers.select(
        "device_id", parse_marker(F.col("content")).alias("open_hour")
    )
    hour = F.col("source_hour")
    open_hour = F.col("open_hour")
    status = (
        F.when(~F.col("file_name").endswith(HOUR_FILE_SUFFIX), "ignored")
        .when(hour.isNull(), "bad_name")
        .when(open_hour.isNull(), "no_marker")
        .when(hour >= open_hour, "open")
        .otherwise("closed")
    )
    files_with_markers = lookup_join(with_source_hour(files), open_hours, ["device_id"])
    return files_with_markers.withColumn("status", status).drop("open_hour")


def is_closed() -> Column:
    """Return whether a classified file contains a completed hour."""
    return F.col("status") == "closed"


def is_awaiting_marker() -> Column:
    """Return whether a classified file is only waiting for its device's marker to advance."""
    return F.col("status").isin("open", "no_marker")


def get_latest_versions(files: DataFrame) -> DataFrame:
    """Return the latest file's ``received_at`` and ``file_id`` per device-hour. Reads no content."""
    latest = F.max(F.struct("received_at", "file_id")).alias("newest")
    return (
        files.groupBy(*DEVICE_HOUR_KEYS)
        .agg(latest)
        .select(*DEVICE_HOUR_KEYS, "newest.*")
    )


def receipts(classified_files: DataFrame, stored_hours: DataFrame) -> DataFrame:
    """Return each file's outcome, given the fact table's ledger after loading the closed files.

    A closed file is ``ingested`` if the table contains it, and ``replaced`` if the table has a
    newer version. Either way it is ``released``: its owner can safely delete it.
    """
    stored_versions = stored_hours.select(*FILE_VERSION_KEYS, "n_rows", "n_rejected")
    is_ingested = is_closed() & F.col("n_rows").isNotNull()
    status = (
        F.when(is_ingested, "ingested")
        .when(is_closed(), "replaced")
        .otherwise(F.col("status"))
    )
    return classified_files.join(stored_versions, FILE_VERSION_KEYS, "left").select(
        "file_id",
        "device_id",
        "file_name",
        F.col("source_hour").alias("file_hour"),
        status.alias("status"),
        F.when(is_ingested, format_day_partition("source_hour")).alias("folder"),
        F.when(is_ingested, F.col("n_rows")).otherwise(0).alias("n_rows"),
        F.when(is_ingested, F.col("n_rejected")).otherwise(0).alias("n_rejected"),
        is_closed().alias("released"),
    )


def summarize_backlog(files: DataFrame, markers: DataFrame) -> DataFrame:
    """Return each device's marker state and the number of hours ready to ingest or held back."""
    content = F.col("content")
    hour = F.col("source_hour")
    marker_state = (
        F.when(parse_hour_label(content).isNotNull(), "hour")
        .when(parse_marker(content).isNotNull(), "date_only")
        .otherwise("unusable")
    )
    marker_states = markers.select(
        "device_id",
        marker_state.alias("marker_state"),
        parse_marker(content).alias("open_hour"),
    )
    file_counts = (
        with_source_hour(files)
        .groupBy(*DEVICE_HOUR_KEYS)
        .agg(F.count("*").alias("n_files"))
    )
    closed_hour = F.when(hour < F.col("open_hour"), hour)
    return (
        file_counts.join(marker_states, "device_id", "full")
        .fillna("missing", "marker_state")
        .groupBy("device_id", "marker_state", "open_hour")
        .agg(
            F.count(closed_hour).alias("closed_hours"),
            (F.count(hour) - F.count(closed_hour)).alias("held_hours"),
            F.min(closed_hour).alias("oldest_closed_hour"),
            F.zeroifnull(F.sum(F.when(hour.isNull(), F.col("n_files")))).alias(
                "stray_files"
            ),
        )
    )


def summarize_arrival_delays(files: DataFrame) -> DataFrame:
    """Summarize, per date, the delay from the end of each device-hour to its first file's arrival."""
    delay = F.unix_seconds(F.min("received_at")) - F.unix_seconds("source_hour") - HOUR
    histogram = (
        with_source_hour(files)
        .dropna(subset="source_hour")
        .groupBy(*DEVICE_HOUR_KEYS)
        .agg(delay.alias("delay"), (F.count("*") > 1).alias("is_resent"))
        .groupBy(utc_date("source_hour").alias("file_date"), "delay")
        .agg(F.count("*").alias("n"), F.count_if("is_resent").alias("n_resent"))
    )
    return compute_histogram_percentiles(
        histogram,
        ["file_date"],
        "delay",
        {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100},
        F.sum("n").alias("n_hours"),
        F.sum("n_resent").alias("n_resent"),
        F.expr(f"sum(IF(delay > {ON_TIME_THRESHOLD_SECONDS}, n, 0)) AS n_late"),
    )
