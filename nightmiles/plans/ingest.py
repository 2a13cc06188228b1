"""Jobs that ingest hour files into the fact table and monitor ingestion."""

from __future__ import annotations

from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightmiles.functions.formats import hour_key
from nightmiles.operators import hour_files
from nightmiles.operators.hour_files import DEVICE_HOUR_KEYS
from nightmiles.operators.hubs import find_hot_devices
from nightmiles.operators.lines import validate_lines, render_hour_files
from nightmiles.operators.readings import validate_readings, find_duplicate_timestamps
from nightmiles.operators.reports import last_month_start
from nightmiles.plans import DEFAULT_AS_OF
from nightmiles.plans.inputs import (
    read_closed_files,
    read_readings,
    read_readings_for_sql,
)
from nightmiles.session import new_work_dir
from nightmiles.sources.fact_table import FactTable
from nightmiles.sources.nightly_totals import NightlyTotals
from nightmiles.sources.publishing import Publisher
from nightmiles.sources.tables import read_table
from nightmiles.sources.writers import DATE_COLUMNS, write_tables
from nightmiles.streaming.uploader import Uploader


def ingest_closed_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest pending files for closed hours and return the status of every file."""
    base_dir = output_dir or new_work_dir(spark, "ingest")
    uploader = Uploader(
        FactTable(spark, join(base_dir, "table")), join(base_dir, "uploader")
    )
    files = read_table(spark, data_dir, "hour_files")
    result = uploader.run_pass(files, read_table(spark, data_dir, "markers"))
    return result.receipts.drop("file_name", "released")


def clean_hour_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the pending hour files, with a rejection reason for invalid lines."""
    files = hour_files.with_source_hour(read_table(spark, data_dir, "hour_files"))
    return validate_lines(files.dropna(subset="source_hour")).select(
        "file_id", "line_no", "device_id", "verdict", "ts", "rotations"
    )


def late_hour_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late and resent files into the fact table by device hour, and summarize every hour."""
    table = FactTable(
        spark, join(output_dir or new_work_dir(spark, "backfill"), "table")
    )
    table.seed(read_readings(spark, data_dir))
    table.load(read_closed_files(spark, data_dir))
    origin = (
        F.when(F.col("file_id").isNull(), "kept")
        .when(F.col("replaced_rows"), "replaced")
        .otherwise("added")
    )
    return (
        table.readings()
        .groupBy(*DEVICE_HOUR_KEYS)
        .agg(F.count("*").alias("n_rows"), F.sum("rotations").alias("rotations"))
        .join(table.files().drop("n_rows"), DEVICE_HOUR_KEYS, "left")
        .select(*DEVICE_HOUR_KEYS, origin.alias("origin"), "n_rows", "rotations")
    )


def roll_up_old_readings(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Shrink the fact table by rolling up partitions from before last month to hourly grain."""
    table = FactTable(
        spark, join(output_dir or new_work_dir(spark, "roll_up"), "table")
    )
    table.seed(read_readings(spark, data_dir))
    table.roll_up(before=last_month_start(as_of))
    return table.rows().selectExpr(
        *DEVICE_HOUR_KEYS,
        "ts",
        "IF(n_folded IS NULL, 'reading', 'hour') AS grain",
        "rotations",
        "coalesce(n_folded, 1) AS n_readings",
        *DATE_COLUMNS,
    )


def incremental_nightly_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update stored nightly totals with newly landed hours and return the nights that changed."""
    totals = NightlyTotals(
        spark, join(output_dir or new_work_dir(spark, "nightly"), "nightly")
    )
    totals.seed(read_readings(spark, data_dir))
    return totals.apply(read_closed_files(spark, data_dir))


def load_typed_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw readings into typed and quarantine tables and return daily counts for both."""
    validated = validate_readings(read_table(spark, data_dir, "readings"))
    typed = validated.filter("verdict = 'loaded'").selectExpr(
        "device_id",
        "ts",
        "bigint(rotations) AS rotations",
        "source_hour",
        *DATE_COLUMNS,
    )
    rejected = validated.filter("verdict <> 'loaded'").drop("ts")
    publisher = Publisher.inside(spark, output_dir or new_work_dir(spark, "typed"))
    with publisher.run() as run_dir:
        write_tables(
            {join(run_dir, "readings"): typed, join(run_dir, "quarantine"): rejected}
        )

    loaded = spark.read.schema(typed.schema).parquet(publisher.path("readings"))
    quarantined = spark.read.schema(rejected.schema).parquet(
        publisher.path("quarantine")
    )
    reject_reasons = ("bad_stamp", "bad_count", "wrong_hour")
    return (
        loaded.unionByName(
            quarantined.select(*DATE_COLUMNS, "verdict"), allowMissingColumns=True
        )
        .groupBy(*DATE_COLUMNS)
        .agg(
            F.count("ts").alias("n_loaded"),
            *(
                F.count_if(F.col("verdict") == reason).alias(f"n_{reason}")
                for reason in reject_reasons
            ),
            F.zeroifnull(F.sum("rotations")).alias("rotations"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def export_hour_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render readings as clean hour files with their object keys, for export or restore."""
    hot_devices = find_hot_devices(read_readings_for_sql(spark, data_dir))
    files = render_hour_files(read_readings(spark, data_dir), hot_devices)
    object_key = hour_key("source_hour").alias("object_key")
    return files.select("device_id", object_key, "n_lines", "content")


def repeated_readings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's duplicate timestamps and how much they may inflate its total."""
    return find_duplicate_timestamps(read_readings(spark, data_dir))


def upload_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each device's marker and pending hours (ready or held) to find stalled devices."""
    files = read_table(spark, data_dir, "hour_files")
    return hour_files.summarize_backlog(files, read_table(spark, data_dir, "markers"))


def upload_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival latency for closed hours, with counts of late and resent hours."""
    return hour_files.summarize_arrival_delays(
        read_table(spark, data_dir, "hour_files")
    )
