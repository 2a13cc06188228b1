"""Fleet-wide analytics jobs."""

from __future__ import annotations

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from nightmiles.models import routines, species
from nightmiles.operators import fleet
from nightmiles.plans.inputs import read_readings
from nightmiles.session import new_work_dir
from nightmiles.sources.publishing import Publisher
from nightmiles.sources.tables import read_table


def _read_readings_and_devices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_readings(spark, data_dir), read_table(spark, data_dir, "devices")


def fleet_progress_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide miles by hour, with the cumulative device count."""
    return fleet.build_progress_curve(read_readings(spark, data_dir))


def nightly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each night's top ten devices, with their rank on the previous night."""
    return fleet.build_leaderboard(*_read_readings_and_devices(spark, data_dir))


def species_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate devices, nights and rotations per species by month, year and all time."""
    return fleet.compute_species_totals(*_read_readings_and_devices(spark, data_dir))


def device_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices in each monthly cohort that are still active in each later month."""
    return fleet.build_retention_cohorts(read_readings(spark, data_dir))


def approx_pace_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of rotations per reading, by species and month."""
    return fleet.compute_pace_percentiles(*_read_readings_and_devices(spark, data_dir))


def approx_active_devices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active devices per night, week and month from stored nightly sketches."""
    sketches = fleet.build_night_sketches(read_readings(spark, data_dir))
    publisher = Publisher.inside(spark, output_dir or new_work_dir(spark, "sketches"))
    with publisher.run() as run_dir:
        sketches.write.parquet(join(run_dir, "night_sketches"))
    stored_sketches = spark.read.schema(sketches.schema).parquet(
        publisher.path("night_sketches")
    )
    return fleet.estimate_active_devices(stored_sketches)


def cluster_daily_routines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group daily routines into four clusters and return each pet's cluster assignment."""
    return routines.daily_routines(*_read_readings_and_devices(spark, data_dir))


def classify_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pet's species from its activity to fill missing labels and flag suspect ones."""
    return species.classify(*_read_readings_and_devices(spark, data_dir))
