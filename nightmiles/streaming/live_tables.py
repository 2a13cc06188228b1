"""Tables maintained incrementally from streams with arbitrarily late data.

Without a watermark, streaming state could never be evicted. Each micro-batch is instead reduced to
partial aggregates, which are merged into the stored rows.
"""

from __future__ import annotations

from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightmiles.functions.clock import MINUTE, night_date, add_seconds
from nightmiles.functions.distance import rotations_to_miles
from nightmiles.functions.formats import format_hour_label
from nightmiles.operators.joins import lookup_join
from nightmiles.operators.pulses import PULSE, filter_pulses_and_ticks, filter_pulses
from nightmiles.session import materialize
from nightmiles.sources.keyed_table import KeyedTable
from nightmiles.streaming.queries import for_each_batch

RECENT_SECONDS = 10 * MINUTE


def maintain_nightly_totals(
    readings: DataFrame, state_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain nightly totals per device from a stream of typed readings, and return the table."""
    table = KeyedTable(
        readings.sparkSession,
        join(state_dir, "nights"),
        "device_id BIGINT, night DATE, rotations BIGINT, n_readings BIGINT, last_ts TIMESTAMP",
        keys=["device_id", "night"],
        date_column="night",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = batch_df.groupBy(
            "device_id", night_date("ts").alias("night")
        ).agg(
            F.sum("rotations").alias("rotations"),
            F.count("*").alias("n_readings"),
            F.max("ts").alias("last_ts"),
        )
        agg_funcs = {"rotations": F.sum, "n_readings": F.sum, "last_ts": F.max}
        table.accumulate(batch_totals, agg_funcs, batch_id)

    for_each_batch(
        readings.select("device_id", "ts", "rotations"),
        process_batch,
        state_dir,
        interval,
    )
    return table.read()


def maintain_device_status(
    feed: DataFrame, state_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain each device's marker and status (running, idle or silent), and return the table.

    Recency is measured against the latest arrival time across all devices, so events from other
    devices can mark an inactive device as silent.
    """
    table = KeyedTable(
        feed.sparkSession,
        join(state_dir, "devices"),
        "device_id BIGINT, marker STRING, last_seen TIMESTAMP, last_pulse TIMESTAMP, "
        "status STRING, last_arrival TIMESTAMP",
        keys=["device_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(_compute_status_changes(batch_df, table.read()), batch_id)

    for_each_batch(filter_pulses_and_ticks(feed), process_batch, state_dir, interval)
    return table.read().drop("last_arrival")


def _compute_status_changes(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    events = batch_df.selectExpr(
        "device_id",
        "ts AS last_seen",
        f"IF(weight = {PULSE}, ts, NULL) AS last_pulse",
        "received_at AS last_arrival",
    )
    max_ts_exprs = [
        F.max(name).alias(name) for name in ("last_seen", "last_pulse", "last_arrival")
    ]
    devices = materialize(
        events.groupBy("device_id")
        .agg(*max_ts_exprs)
        .unionByName(existing_df, allowMissingColumns=True)
        .groupBy("device_id")
        .agg(
            *max_ts_exprs,
            F.max("status").alias("was"),
            F.expr("bool_or(status IS NULL) AS is_heard"),
        )
    )
    cutoff_ts = devices.agg(
        add_seconds(F.max("last_arrival"), -RECENT_SECONDS)
    ).scalar()
    status = (
        F.when(F.col("last_pulse") >= cutoff_ts, "running")
        .when(F.col("last_seen") >= cutoff_ts, "idle")
        .otherwise("silent")
    )
    return (
        devices.withColumns(
            {"marker": format_hour_label("last_seen"), "status": status}
        )
        .filter("is_heard OR status <> was")
        .drop("was", "is_heard")
    )


def maintain_live_distance(
    feed: DataFrame, readings: DataFrame, state_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain lifetime miles by adding new pulses to baseline totals, and return the table.

    The baseline is computed from ``readings`` on the first run. Pulses up to a device's latest
    reading are already included in it, and are not counted again.
    """
    spark = feed.sparkSession
    keys = ["device_id"]
    base_schema = "device_id BIGINT, stored_rotations BIGINT"
    baseline_table = KeyedTable(
        spark, join(state_dir, "totals"), f"{base_schema}, until TIMESTAMP", keys
    )
    live_table = KeyedTable(
        spark, join(state_dir, "live"), f"{base_schema}, live_rotations BIGINT", keys
    )
    if baseline_table.is_new():
        agg_exprs = F.sum("rotations").alias("stored_rotations"), F.max("ts").alias(
            "until"
        )
        baseline_table.upsert(readings.groupBy("device_id").agg(*agg_exprs))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = (
            lookup_join(batch_df, baseline_table.read(), ["device_id"])
            .groupBy("device_id")
            .agg(
                F.zeroifnull(F.max("stored_rotations")).alias("stored_rotations"),
                F.expr("count_if(until IS NULL OR ts > until) AS live_rotations"),
            )
        )
        live_table.accumulate(
            batch_totals, {"stored_rotations": F.max, "live_rotations": F.sum}, batch_id
        )

    for_each_batch(
        filter_pulses(feed).select("device_id", "ts"),
        process_batch,
        state_dir,
        interval,
    )
    return live_table.read().withColumn(
        "miles", rotations_to_miles(F.expr("stored_rotations + live_rotations"))
    )
