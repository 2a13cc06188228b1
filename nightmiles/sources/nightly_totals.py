"""Nightly totals, updated incrementally when hours are replaced, without rescanning readings."""

from __future__ import annotations

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightmiles.functions.clock import night_date
from nightmiles.operators.hour_files import (
    FILE_VERSION_KEYS,
    DEVICE_HOUR_KEYS,
    get_latest_versions,
)
from nightmiles.operators.lines import is_valid_line, validate_lines
from nightmiles.operators.readings import sum_rotations_by
from nightmiles.session import materialize
from nightmiles.sources.keyed_table import KeyedTable

_NIGHT_KEY = ["device_id", "night"]
_CONTRIBUTION_KEY = [*DEVICE_HOUR_KEYS, "night"]


def _shares(readings: DataFrame) -> DataFrame:
    return sum_rotations_by(
        readings, *DEVICE_HOUR_KEYS, night_date("ts").alias("night")
    )


class NightlyTotals:
    """Totals per device and night, stored with each source hour's contribution to them.

    Nights are derived from reading timestamps, so an hour file with a misfiled reading can
    contribute to any night. The contributions identify the nights affected when an hour is
    replaced. A stored 0 is a tombstone for a deleted row.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = "device_id BIGINT, night DATE, rotations BIGINT"
        self._totals = KeyedTable(
            spark, join(root, "totals"), schema, _NIGHT_KEY, "night"
        )
        self._shares = KeyedTable(
            spark,
            join(root, "shares"),
            f"{schema}, source_hour TIMESTAMP",
            _CONTRIBUTION_KEY,
            "night",
        )

    def read(self) -> DataFrame:
        """Return ``(device_id, night, rotations)`` for every active night."""
        return self._totals.read().filter("rotations > 0")

    def seed(self, readings: DataFrame) -> None:
        """Initialize the tables from typed readings, skipping any already initialized."""
        if self._shares.is_new():
            self._shares.upsert(_shares(readings))
        if self._totals.is_new():
            self._totals.upsert(sum_rotations_by(self._shares.read(), *_NIGHT_KEY))

    def apply(self, files: DataFrame) -> DataFrame:
        """Replace each hour with its latest version in these closed files, and return the changes.

        Totals are overwritten rather than incremented, and are written before the contributions.
        This makes the update idempotent, so it is safe to rerun after success or partial failure.
        """
        latest_versions = materialize(get_latest_versions(files))
        valid_lines = validate_lines(
            files.join(latest_versions, FILE_VERSION_KEYS, "left_semi")
        ).filter(is_valid_line())
        replaced_contributions = self._shares.read().join(
            latest_versions, DEVICE_HOUR_KEYS, "left_semi"
        )
        tombstones = replaced_contributions.withColumn("rotations", F.lit(0))
        new_contributions = materialize(
            sum_rotations_by(
                _shares(valid_lines).unionByName(tombstones), *_CONTRIBUTION_KEY
            )
        )
        unchanged_contributions = (
            self._shares.read_on_dates_of(new_contributions)
            .join(new_contributions, _NIGHT_KEY, "left_semi")
            .join(latest_versions, DEVICE_HOUR_KEYS, "left_anti")
        )
        new_totals = sum_rotations_by(
            unchanged_contributions.unionByName(new_contributions), *_NIGHT_KEY
        )
        changes = materialize(
            _diff_totals(self._totals.read_on_dates_of(new_contributions), new_totals)
        )
        self._totals.upsert(
            changes.select(*_NIGHT_KEY, F.zeroifnull("new_value").alias("rotations"))
        )
        self._shares.upsert(new_contributions)
        return changes


def _diff_totals(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    old_df = old_totals.select(
        *_NIGHT_KEY, F.nullifzero("rotations").alias("old_value")
    )
    new_df = new_totals.select(
        *_NIGHT_KEY, F.nullifzero("rotations").alias("new_value")
    )
    change_type = (
        F.when(F.col("old_value").isNull(), "insert")
        .when(F.col("new_value").isNull(), "delete")
        .otherwise("update")
    )
    return (
        new_df.join(old_df, _NIGHT_KEY, "left")
        .filter("NOT old_value <=> new_value")
        .select(*_NIGHT_KEY, change_type.alias("change"), "old_value", "new_value")
    )
