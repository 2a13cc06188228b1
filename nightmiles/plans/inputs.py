"""Input readers shared across jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightmiles.functions.clock import midnight
from nightmiles.functions.formats import format_report_time
from nightmiles.operators.hour_files import is_closed, classify_files
from nightmiles.operators.readings import sum_by_night, parse_valid_readings
from nightmiles.sources.fact_table import FactTable
from nightmiles.sources.tables import read_table
from nightmiles.sources.writers import DATE_COLUMNS

# Set this to the path of an uploader's fact table to make all jobs load their readings from it.
FACT_TABLE_CONF_KEY = "spark.nightmiles.factTable"


def get_configured_fact_table(spark: SparkSession) -> FactTable | None:
    """Return the fact table configured by `FACT_TABLE_CONF_KEY`, or None if it is unset."""
    root = spark.conf.get(FACT_TABLE_CONF_KEY, "")
    return FactTable(spark, root) if root else None


def read_readings(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Read valid, typed readings, optionally filtered to timestamps on or after ``since``."""
    table = get_configured_fact_table(spark)
    if table is None:
        return parse_valid_readings(read_table(spark, data_dir, "readings"), since)
    readings = table.readings().select(
        "device_id", "ts", "rotations", "source_hour", *DATE_COLUMNS
    )
    return (
        readings if since is None else readings.filter(F.col("ts") >= midnight(since))
    )


def read_readings_for_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw readings, or the configured fact table with an added ``datetime`` string column."""
    table = get_configured_fact_table(spark)
    if table is None:
        return read_table(spark, data_dir, "readings")
    return table.readings().withColumn("datetime", format_report_time("ts"))


def read_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total rotations per device and active night."""
    return sum_by_night(read_readings(spark, data_dir))


def read_closed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending files whose hour is earlier than their device's marker."""
    files = read_table(spark, data_dir, "hour_files")
    return classify_files(files, read_table(spark, data_dir, "markers")).filter(
        is_closed()
    )
