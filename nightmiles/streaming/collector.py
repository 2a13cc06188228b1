"""Streaming collector that writes the sensor feed to per-device hour files and markers."""

from __future__ import annotations

from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightmiles.functions.clock import hour_start, utc_date
from nightmiles.functions.formats import (
    MARKER_FILE_NAME,
    format_hour_label,
    format_hour_name,
)
from nightmiles.operators.hour_files import DEVICE_HOUR_KEYS
from nightmiles.operators.lines import render_hour_files
from nightmiles.operators.pulses import aggregate_observed_minutes
from nightmiles.session import materialize
from nightmiles.sources import paths
from nightmiles.sources.device_folders import write_files
from nightmiles.sources.keyed_table import KeyedTable
from nightmiles.streaming.queries import for_each_batch


def collect(
    feed: DataFrame, devices_dir: str, state_dir: str, interval: str | None = None
) -> None:
    """Write per-minute counts from a stream of pulses to ``devices_dir/<device>/<hour>.csv``.

    Pulses can arrive arbitrarily late, so a minute's count is never final. Counts are therefore
    stored in a table instead of streaming state, and each micro-batch rewrites the affected hours.
    """
    paths.make_folder(feed.sparkSession, devices_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observed_minutes = materialize(
            aggregate_observed_minutes(batch_df).withColumnRenamed("minute_start", "ts")
        )
        # A marker closes all earlier hours, so advance it only after their files are written.
        write_files(
            _update_hour_files(observed_minutes, state_dir, batch_id), devices_dir
        )
        write_files(_update_markers(observed_minutes, state_dir, batch_id), devices_dir)

    for_each_batch(feed, process_batch, state_dir, interval)


def _update_hour_files(
    observed_minutes: DataFrame, state_dir: str, batch_id: int
) -> DataFrame:
    counts_table = KeyedTable(
        observed_minutes.sparkSession,
        join(state_dir, "minutes"),
        "device_id BIGINT, ts TIMESTAMP, rotations BIGINT, day DATE",
        keys=["device_id", "day", "ts"],
        date_column="day",
    )
    active_minutes = observed_minutes.filter("rotations > 0").withColumn(
        "day", utc_date("ts")
    )
    counts_table.accumulate(active_minutes, {"rotations": F.sum}, batch_id)
    source_hour = hour_start("ts")
    affected_counts = (
        counts_table.read_on_dates_of(active_minutes)
        .withColumn("source_hour", source_hour)
        .join(
            active_minutes.withColumn("source_hour", source_hour),
            DEVICE_HOUR_KEYS,
            "left_semi",
        )
    )
    return render_hour_files(affected_counts).withColumn(
        "name", format_hour_name("source_hour")
    )


def _update_markers(
    observed_minutes: DataFrame, state_dir: str, batch_id: int
) -> DataFrame:
    last_seen_table = KeyedTable(
        observed_minutes.sparkSession,
        join(state_dir, "clocks"),
        "device_id BIGINT, ts TIMESTAMP",
        keys=["device_id"],
    )
    latest_minutes = observed_minutes.groupBy("device_id").agg(F.max("ts").alias("ts"))
    last_seen_table.accumulate(latest_minutes, {"ts": F.max}, batch_id)
    return (
        last_seen_table.read()
        .join(latest_minutes, "device_id", "left_semi")
        .withColumns(
            {"name": F.lit(MARKER_FILE_NAME), "content": format_hour_label("ts")}
        )
    )
