"""Streaming minute, hour and spell (session) aggregations. Each window is appended once, when final.

The feed must be ordered by arrival time. Rows delayed by more than ten minutes are excluded, so a
window is final once arrival times are ten minutes past its end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from posixpath import dirname, join

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightmiles.functions.arrays import collect_dense_array
from nightmiles.functions.clock import (
    HOUR,
    MINUTE,
    hour_start,
    period_number,
    add_seconds,
    seconds_between,
)
from nightmiles.functions.distance import rotations_to_miles
from nightmiles.operators.joins import lookup_join
from nightmiles.operators.pulses import (
    MAX_DELAY_SECONDS,
    TICK,
    is_late,
    filter_pulses_and_ticks,
    filter_pulses,
)
from nightmiles.session import materialize, scoped_settings
from nightmiles.sources import paths
from nightmiles.sources.keyed_table import KeyedTable
from nightmiles.streaming.queries import append_to_table, start_batches, wait_for
from nightmiles.streaming.stretches import pulse_stretches

SESSION_GAP_SECONDS = 10

# The maximum delay plus one second, because a row exactly on the watermark must still be counted.
_WATERMARK = f"{MAX_DELAY_SECONDS + 1} seconds"

_STREAM_SETTINGS = {
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # Sessions are partitioned by device only. Merging before the shuffle reduces skew from hubs.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_SCHEMAS = {
    "minutes": "device_id BIGINT, minute_start TIMESTAMP, rotations BIGINT",
    "late_pulses": "device_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP",
    "hours": (
        "device_id BIGINT, hour_utc TIMESTAMP, active_minutes INT, rotations BIGINT, "
        "minute_rotations ARRAY<BIGINT>"
    ),
    "open_hours": (
        "device_id BIGINT, minutes ARRAY<STRUCT<minute_start: TIMESTAMP, rotations: BIGINT>>"
    ),
    "spells": (
        "device_id BIGINT, spell_start TIMESTAMP, spell_end TIMESTAMP, rotations BIGINT, mph DOUBLE"
    ),
}


class PulseWindows:
    """Runs windowed aggregations over a streaming ``feed`` and writes their tables to ``folder``.

    With an ``interval``, jobs run until stopped. Otherwise they process the available data and exit.
    """

    def __init__(
        self, feed: DataFrame, folder: str, interval: str | None = None
    ) -> None:
        self.spark = feed.sparkSession
        self.feed = feed
        self.folder = folder
        self.interval = interval
        self._released = self._keyed_table("hours", "device_id", "hour_utc")

    def end_feed(self) -> None:
        """Mark the feed as ended: each job treats its next batch as the last and closes all windows.

        A job that has processed the end of the feed raises an error if more rows arrive.
        """
        paths.make_folder(self.spark, self._path("ended"))

    def count_minutes(self) -> None:
        """Append each closed minute to `minutes` and route late pulses to `late_pulses`."""
        late_df = filter_pulses(self.feed).filter(is_late()).drop("weight")
        with self._on_time_rows("minutes") as rows:
            minutes_query = self._append(_aggregate_observed_minutes(rows), "minutes")
            wait_for(minutes_query, self._append(late_df, "late_pulses"))

    def release_hours(self) -> None:
        """Append each complete hour to `hours` once its device reports an event in a later hour.

        Minutes close in event-time order, so all but a device's latest hour are complete. The
        minutes of that open hour are buffered in a state table with one row per device.
        """
        open_hours_table = self._keyed_table("open_hours", "device_id")
        open_minutes = F.collect_list(F.struct("minute_start", "rotations")).alias(
            "minutes"
        )

        def upsert_hours(batch_df: DataFrame, batch_id: int) -> None:
            closed_df = materialize(batch_df)
            if closed_df.isEmpty():
                return
            # Spark estimates batch size from new input, not from the minutes emitted from the
            # state store. Without the merge hint, it would broadcast an entire backlog.
            devices = closed_df.select("device_id").distinct().hint("merge")
            buffered_df = open_hours_table.read().join(
                devices, "device_id", "left_semi"
            )
            minutes = closed_df.union(
                buffered_df.select("device_id", F.inline("minutes"))
            )
            minutes = minutes.withColumn("is_open", _is_in_open_hour())
            self._released.upsert(
                _build_dense_hours(minutes.filter("NOT is_open")), batch_id
            )
            open_df = minutes.filter("is_open").groupBy("device_id").agg(open_minutes)
            open_hours_table.upsert(open_df, batch_id)

        with self._on_time_rows("hours") as rows:
            closed_minutes = _aggregate_observed_minutes(rows)
            with scoped_settings(self.spark, _STREAM_SETTINGS):
                query = start_batches(
                    closed_minutes, upsert_hours, self._path("hours"), self.interval
                )
            wait_for(query)

    def detect_spells(self, gap_seconds: int = SESSION_GAP_SECONDS) -> None:
        """Sessionize pulses at most ``gap_seconds`` apart and append the sessions to `spells`."""
        pre_aggregate = partial(pulse_stretches, gap_seconds=gap_seconds)
        with self._on_time_rows("spells", pre_aggregate) as stretches:
            wait_for(self._append(_spells(stretches, gap_seconds), "spells"))

    def minutes(self) -> DataFrame:
        """Return the closed minutes with at least one pulse."""
        return self._read("minutes").filter("rotations > 0")

    def late_pulses(self) -> DataFrame:
        """Return the pulses that arrived too late to be counted."""
        return self._read("late_pulses")

    def hours(self) -> DataFrame:
        """Return the finalized hours, each with its 60 per-minute counts."""
        return self._released.read()

    def spells(self) -> DataFrame:
        """Return the closed spells."""
        return self._read("spells")

    def minutes_so_far(self, recorded_df: DataFrame) -> DataFrame:
        """Return `minutes` plus the open minutes computed from the feed rows in ``recorded_df``."""
        pending_df = _get_open_window_rows(
            recorded_df, self.minutes(), add_seconds("minute_start", MINUTE)
        )
        return self.minutes().union(
            _aggregate_observed_minutes(pending_df).filter("rotations > 0")
        )

    def hours_so_far(self, recorded_df: DataFrame) -> DataFrame:
        """Return `hours` plus those before each device's latest hour that may still get delayed rows."""
        pending_df = _get_open_window_rows(
            recorded_df, self.hours(), add_seconds("hour_utc", HOUR)
        )
        minutes = _aggregate_observed_minutes(pending_df).withColumn(
            "is_open", _is_in_open_hour()
        )
        return self.hours().unionByName(
            _build_dense_hours(minutes.filter("NOT is_open"))
        )

    def spells_so_far(
        self, recorded_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
    ) -> DataFrame:
        """Return `spells` plus the open spells computed from the feed rows in ``recorded_df``."""
        exclusive_end = F.timestamp_micros(F.unix_micros("spell_end") + 1)
        pending_df = _get_open_window_rows(recorded_df, self.spells(), exclusive_end)
        return self.spells().union(
            _spells(pulse_stretches(pending_df, gap_seconds), gap_seconds)
        )

    @contextmanager
    def _on_time_rows(
        self,
        job: str,
        pre_aggregate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> Iterator[DataFrame]:
        """Yield the on-time pulses and ticks with a watermark that tolerates device clock skew.

        A fast clock would advance a watermark on ``ts`` past other devices' on-time rows. To
        prevent this, arrival times are unioned in as ticks with their own watermark, and Spark
        uses the minimum of the two. A far-future sentinel tick marks the end of the feed.

        ``pre_aggregate`` is applied to the on-time rows first. Columns it adds are null in those ticks.
        """
        feed = self.feed
        sentinel_dir = self._path(f"end_of_feed/{job}")
        end_flag_path = self._path(f"ended/{job}")
        feed_ended, end_processed = (
            paths.exists(self.spark, p) for p in (dirname(end_flag_path), end_flag_path)
        )
        paths.make_folder(self.spark, sentinel_dir)
        if end_processed:
            message = F.format_string(
                "A row of device %d came after the feed's end", "device_id"
            )
            feed = feed.filter(F.raise_error(message).cast("boolean"))
        elif feed_ended:
            sentinel_df = self.spark.sql(
                "SELECT TIMESTAMP '+10001-01-01T00:00:00Z' AS ts"
            )
            sentinel_df.write.mode("append").parquet(sentinel_dir)
        sentinel_stream = self.spark.readStream.schema("ts TIMESTAMP").parquet(
            sentinel_dir
        )

        def to_ticks(timestamps: DataFrame) -> DataFrame:
            return timestamps.selectExpr(
                "bigint(NULL) AS device_id", "ts", f"{TICK} AS weight"
            )

        events = pre_aggregate(_filter_on_time(feed)).unionByName(
            to_ticks(sentinel_stream), allowMissingColumns=True
        )
        arrival_ticks = to_ticks(
            feed.selectExpr("received_at AS ts").union(sentinel_stream)
        )
        yield events.withWatermark("ts", _WATERMARK).unionByName(
            arrival_ticks.withWatermark("ts", _WATERMARK), allowMissingColumns=True
        )
        if feed_ended and not end_processed:
            paths.create_flag_file(self.spark, end_flag_path)

    def _append(self, stream: DataFrame, name: str) -> StreamingQuery:
        with scoped_settings(self.spark, _STREAM_SETTINGS):
            return append_to_table(stream, self.folder, name, self.interval)

    def _keyed_table(self, name: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, self._path(name), _SCHEMAS[name], keys)

    def _path(self, name: str) -> str:
        return join(self.folder, name)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(self._path(name))


def _filter_on_time(feed: DataFrame) -> DataFrame:
    return (
        filter_pulses_and_ticks(feed)
        .filter(~is_late())
        .select("device_id", "ts", "weight")
    )


def _get_open_window_rows(
    recorded_df: DataFrame, closed_df: DataFrame, window_end: Column
) -> DataFrame:
    """Return the on-time rows at or after the end of their device's last closed window, if any."""
    window_ends = closed_df.groupBy("device_id").agg(
        F.max(window_end).alias("closed_until")
    )
    rows = lookup_join(_filter_on_time(recorded_df), window_ends, ["device_id"])
    return rows.filter("closed_until IS NULL OR ts >= closed_until")


def _aggregate_observed_minutes(rows: DataFrame) -> DataFrame:
    """Sum rotations per device and minute, keeping tick-only minutes to track event-time progress."""
    return (
        rows.groupBy("device_id", F.window("ts", "1 minute"))
        .agg(F.sum("weight").alias("rotations"), F.count("device_id").alias("n_heard"))
        .filter("n_heard > 0")
        .selectExpr("device_id", "window.start AS minute_start", "rotations")
    )


def _spells(stretches: DataFrame, gap_seconds: int) -> DataFrame:
    # Use a decimal so the stretch duration in seconds is exact to the microsecond.
    stretch_seconds = F.expr("(unix_micros(last_ts) - unix_micros(ts)) * 0.000001BD")
    # Spark excludes rows with a zero gap from all sessions, so ticks only advance the watermark.
    gap = F.make_interval(
        secs=F.when(F.col("weight") == TICK, 0).otherwise(stretch_seconds + gap_seconds)
    )
    duration_hours = seconds_between("spell_start", "spell_end") / HOUR
    return (
        stretches.groupBy("device_id", F.session_window("ts", gap))
        .agg(
            F.min("ts").alias("spell_start"),
            F.max("last_ts").alias("spell_end"),
            F.sum("weight").alias("rotations"),
        )
        .withColumn(
            "mph",
            F.try_divide(rotations_to_miles(F.col("rotations") - 1), duration_hours),
        )
        .drop("session_window")
    )


def _is_in_open_hour() -> Column:
    hour = hour_start("minute_start")
    return hour == F.max(hour).over(Window.partitionBy("device_id"))


def _build_dense_hours(minutes: DataFrame) -> DataFrame:
    """Roll up minutes with pulses into hours, each with a dense array of 60 per-minute counts."""
    minute_of_hour = F.pmod(period_number("minute_start", MINUTE), F.lit(60))
    return (
        minutes.filter("rotations > 0")
        .groupBy("device_id", hour_start("minute_start").alias("hour_utc"))
        .agg(
            F.count("*").cast("int").alias("active_minutes"),
            F.sum("rotations").alias("rotations"),
            collect_dense_array(minute_of_hour, F.col("rotations"), 60).alias(
                "minute_rotations"
            ),
        )
    )
