"""Maintenance jobs for the archive of raw hour files."""

from __future__ import annotations

import hashlib
from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightmiles.functions.clock import date_partition_columns
from nightmiles.functions.content import byte_count
from nightmiles.operators import archive
from nightmiles.operators.lines import (
    is_valid_line,
    validate_lines,
    get_rejected_lines,
    recover_corrupt_lines,
    split_lines,
)
from nightmiles.plans.inputs import read_readings
from nightmiles.session import materialize, new_work_dir
from nightmiles.sources.catalog import (
    ExternalTable,
    write_partitioned_lines,
    get_max_field_count,
)
from nightmiles.sources.keyed_table import KeyedTable
from nightmiles.sources.publishing import Publisher
from nightmiles.sources.tables import SCHEMAS, read_table
from nightmiles.sources.writers import DATE_COLUMNS, write_tables


def _read_archived_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.select_archived_hours(read_table(spark, data_dir, "stored_files"))


def scan_raw_files(
    spark: SparkSession,
    data_dir: str,
    days: tuple[date, date] = (date(2024, 7, 1), date(2024, 10, 31)),
    hours: tuple[int, int] = (0, 11),
) -> DataFrame:
    """Return the hex-encoded raw bytes of archived files in the given date and hour ranges."""
    return archive.select_hours_in_range(
        read_table(spark, data_dir, "stored_files"), days, hours
    ).select(
        "device_id",
        "object_key",
        F.col("source_hour").alias("file_hour"),
        byte_count("content").alias("n_bytes"),
        F.hex("content").alias("content_hex"),
    )


def audit_corrupt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every archived hour file for NUL bytes caused by a power failure."""
    return archive.audit(read_table(spark, data_dir, "stored_files"))


def repair_corrupt_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Strip NUL bytes from hour files in a writable archive copy; list its files with checksums."""
    store = KeyedTable(
        spark,
        join(output_dir or new_work_dir(spark, "repair"), "store"),
        f"{SCHEMAS['stored_files']}, n_removed BIGINT",
        keys=["object_id"],
    )
    if store.is_new():
        store.upsert(read_table(spark, data_dir, "stored_files"))
    store.upsert(archive.compute_repairs(store.read()))
    return store.read().select(
        "device_id",
        "object_key",
        F.col("n_removed").isNotNull().alias("repaired"),
        F.zeroifnull("n_removed").alias("n_removed"),
        byte_count("content").alias("n_bytes"),
        F.sha2("content", 256).alias("content_sha256"),
    )


def salvage_torn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover complete readings appended to partially written lines, which ingestion rejects."""
    return recover_corrupt_lines(_read_archived_hours(spark, data_dir)).select(
        "object_id", "line_no", "device_id", "ts", "rotations", "lost_bytes"
    )


def reconcile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived hours that are missing or different in the fact table, with the deltas."""
    objects = read_table(spark, data_dir, "stored_files")
    return archive.reconcile(objects, read_readings(spark, data_dir))


def reconcile_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report backup hours that are missing or different in the fact table, before a restore."""
    objects = read_table(spark, data_dir, "backup_files")
    return archive.reconcile(objects, read_readings(spark, data_dir))


def register_stored_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register archived lines as a partitioned CSV catalog table and return daily aggregates."""
    publisher = Publisher.inside(spark, output_dir or new_work_dir(spark, "catalog"))
    lines = split_lines(_read_archived_hours(spark, data_dir))
    with publisher.run() as run_dir:
        write_partitioned_lines(lines, join(run_dir, "rotations"))
    location = publisher.path("rotations")
    # Default to one database per location to isolate runs from each other.
    database = (
        database or f"nightmiles_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
    )
    table = ExternalTable(spark, database, "rotations")
    table.declare(location)
    table.allow_fields(get_max_field_count(lines))
    table.recover_partitions()
    return (
        table.readings()
        .groupBy(*DATE_COLUMNS)
        .agg(
            F.count("*").alias("n_readings"),
            F.sum("rotations").alias("rotations"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def compact_stored_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact small archive files into one Parquet table; publish only if row counts reconcile."""
    files = _read_archived_hours(spark, data_dir).select(
        "device_id", "source_hour", "content"
    )
    lines = materialize(validate_lines(files))
    readings = lines.filter(is_valid_line()).select(
        "device_id",
        "ts",
        "rotations",
        "source_hour",
        *date_partition_columns("source_hour"),
    )
    rejected = get_rejected_lines(lines)
    publisher = Publisher.inside(spark, output_dir or new_work_dir(spark, "compact"))
    with publisher.run() as run_dir:
        readings_dir = join(run_dir, "archive")
        rejected_dir = join(run_dir, "archive_quarantine")
        write_tables({readings_dir: readings, rejected_dir: rejected})
        daily_counts = materialize(
            archive.summarize_daily_counts(
                files,
                spark.read.schema(readings.schema).parquet(readings_dir),
                spark.read.schema(rejected.schema).parquet(rejected_dir),
            )
        )
        mismatch = daily_counts.filter("n_lines <> n_readings + n_rejected").first()
        if mismatch is not None:
            raise RuntimeError(
                f"The compact table does not account for every line: {mismatch}"
            )
    return daily_counts.drop("n_lines")
