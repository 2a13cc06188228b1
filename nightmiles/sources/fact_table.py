"""A date-partitioned fact table of typed readings, with upserts by device-hour.

Late files can touch hundreds of date partitions in one pass. Rewriting them would copy most of the
table, so a load only appends new rows and records which hours they replace (merge-on-read). Write
volume scales with the input rather than the table size. `FactTable.compact` merges the loads.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import takewhile
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightmiles.functions.clock import date_partition_columns, hour_start, utc_date
from nightmiles.operators.hour_files import (
    FILE_VERSION_KEYS,
    DEVICE_HOUR_KEYS,
    get_latest_versions,
)
from nightmiles.operators.joins import broadcast_if_small
from nightmiles.operators.lines import is_valid_line, validate_lines, get_rejected_lines
from nightmiles.operators.ranges import build_date_range_filter, collect_epoch_days
from nightmiles.operators.readings import sum_rotations_by
from nightmiles.session import materialize
from nightmiles.sources import paths
from nightmiles.sources.journal import JournalEntry, Journal
from nightmiles.sources.writers import DATE_COLUMNS, SOURCE_DATE_COLUMNS, write_tables

_HOUR_SCHEMA = "device_id BIGINT, source_hour TIMESTAMP"
_DATED_HOUR_SCHEMA = f"{_HOUR_SCHEMA}, source_month DATE, source_date DATE"
_SCHEMAS = {
    "readings": (
        f"{_HOUR_SCHEMA}, line_no INT, file_id BIGINT, ts TIMESTAMP, rotations BIGINT, n_folded BIGINT, "
        "year SMALLINT, month TINYINT, day TINYINT"
    ),
    "sums": f"{_DATED_HOUR_SCHEMA}, year SMALLINT, ts TIMESTAMP, rotations BIGINT",
    "files": (
        f"{_DATED_HOUR_SCHEMA}, file_id BIGINT, received_at TIMESTAMP, n_rows BIGINT, n_rejected BIGINT, "
        "replaced_rows BOOLEAN"
    ),
    "rejected": (
        f"{_HOUR_SCHEMA}, file_id BIGINT, file_name STRING, line_no INT, verdict STRING, line BINARY"
    ),
    "replaced": _HOUR_SCHEMA,
    "rolled_up": "month INT",
}
_LEDGER_KEY = [*SOURCE_DATE_COLUMNS, *DEVICE_HOUR_KEYS]
_PARTITION_MONTH_SQL = "12 * year + month"


class FactTable:
    """Storage for readings, their hourly sums, source file metadata and rejected lines."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._journal = Journal(spark, root, _SCHEMAS)

    def readings(self) -> DataFrame:
        """Return the current readings. Filters on ``year``, ``month`` and ``day`` prune partitions."""
        return self.rows().drop("n_folded")

    def rows(self) -> DataFrame:
        """Return `readings` with ``n_folded``: the source row count for rolled-up rows, otherwise null."""
        return self._current_rows(self._journal.entries())

    def hourly_sums(self, days: Sequence[int] | None = None) -> DataFrame:
        """Return the current readings pre-aggregated by hour, so that reports avoid a full scan.

        If ``days`` (epoch days) is given, the scan is pruned to approximately those source dates.
        """
        return _filter_by_source_days(
            self._without_replaced_hours("sums", self._journal.entries()), days
        )

    def files(self, days: Sequence[int] | None = None) -> DataFrame:
        """Return the source file and its line counts for each device-hour loaded from a file."""
        return _filter_by_source_days(
            self._journal.read_latest("files", _LEDGER_KEY), days
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines from all loads, with their source file and rejection reason."""
        return self._journal.read("rejected").drop("entry")

    def seed(self, readings: DataFrame) -> None:
        """Initialize the table from typed readings. Do nothing if it is already initialized."""
        if not self._journal.entries():
            with self._journal.append() as entry:
                initial_rows = readings.select(
                    *DEVICE_HOUR_KEYS, "ts", "rotations", *DATE_COLUMNS
                )
                self._write(entry, readings=initial_rows)
                self._write(
                    entry,
                    sums=_aggregate_hourly(self._journal.read("readings", [entry])),
                )

    def load(self, files: DataFrame, days: Sequence[int] | None = None) -> int:
        """Upsert closed hour files by device-hour and return the number of files loaded.

        The latest version of each hour, in this load or an earlier one, takes precedence, so loads
        are idempotent and order-independent. Only the files' source ``days`` are looked up in the
        table; callers can pass them if already known.
        """
        new_versions = materialize(
            self._newer_than_stored(get_latest_versions(files), days)
        )
        n_files, n_replacements = new_versions.agg(
            F.count("*"), F.count_if("replaced_rows")
        ).first()
        if n_files == 0:
            return 0
        files_to_load = files.join(
            broadcast_if_small(new_versions), FILE_VERSION_KEYS, "left_semi"
        )
        lines = materialize(
            validate_lines(
                files_to_load.select(*FILE_VERSION_KEYS, "file_name", "content")
            )
        )
        valid_rows = lines.filter(is_valid_line()).select(
            *FILE_VERSION_KEYS,
            "line_no",
            "ts",
            "rotations",
            *date_partition_columns("source_hour"),
        )
        line_counts = lines.groupBy(*DEVICE_HOUR_KEYS).agg(
            F.count_if(is_valid_line()).alias("n_rows"),
            F.count_if(~is_valid_line()).alias("n_rejected"),
        )
        file_metadata = new_versions.join(line_counts, DEVICE_HOUR_KEYS, "left").fillna(
            0, ["n_rows", "n_rejected"]
        )
        extra_datasets = {
            "files": _with_source_date(file_metadata),
            "rejected": get_rejected_lines(lines),
        }
        if n_replacements:
            extra_datasets["replaced"] = new_versions.filter("replaced_rows").select(
                *DEVICE_HOUR_KEYS
            )
        with self._journal.append() as entry:
            self._write(
                entry,
                readings=valid_rows,
                sums=_aggregate_hourly(valid_rows),
                **extra_datasets,
            )
        return n_files

    def roll_up(self, before: date) -> None:
        """Aggregate readings to one row per hour in partitions older than the month of ``before``.

        The aggregated rows are read back and reconciled before they replace the old partitions.
        Later partitions and all hourly sums are unchanged. The operation is idempotent.
        """
        cutoff_month = 12 * before.year + before.month
        old_rows = self.rows().filter(f"{_PARTITION_MONTH_SQL} < {cutoff_month}")
        if old_rows.filter("n_folded IS NULL").isEmpty():
            return
        old_rows = old_rows.fillna(1, "n_folded")
        sum_exprs = [F.sum(name).alias(name) for name in ("rotations", "n_folded")]
        hourly_rows = old_rows.groupBy(
            *DEVICE_HOUR_KEYS, *DATE_COLUMNS, hour_start("ts").alias("ts")
        ).agg(*sum_exprs)
        cutoff_df = self.spark.sql(f"SELECT {cutoff_month} AS month")
        with self._journal.append() as entry:
            self._write(entry, readings=hourly_rows, rolled_up=cutoff_df)
            negated_rows = self._journal.read("readings", [entry]).withColumns(
                {name: -F.col(name) for name in ("rotations", "n_folded")}
            )
            grouped = old_rows.unionByName(negated_rows.drop("entry")).groupBy(
                "device_id", *DATE_COLUMNS
            )
            if (
                mismatch := grouped.agg(*sum_exprs)
                .filter("rotations <> 0 OR n_folded <> 0")
                .first()
            ):
                raise RuntimeError(
                    f"The folded rows do not add up to the old ones: {mismatch}"
                )

    def compact(self, whole: bool = False) -> None:
        """Merge the loads since the last compaction into one entry with few files per date partition.

        With ``whole``, rewrite the entire table, which also drops all replaced rows.
        """
        self._fold(
            self._journal.entries() if whole else self._latest_entries(spanning_under=2)
        )

    def compact_if_due(self, fan_in: int = 8) -> None:
        """Run tiered compaction once ``fan_in`` recent entries of similar size have accumulated.

        When called after every load, this keeps the entry count and write amplification
        roughly logarithmic in the number of loads.
        """
        span_limit = fan_in
        while len(entries := self._latest_entries(spanning_under=span_limit)) >= fan_in:
            self._fold(entries)
            span_limit *= fan_in + 1

    def obsolete_folders(self) -> list[str]:
        """List the folders left by compactions, roll-ups and failed loads that can be deleted."""
        entries = self._journal.entries()
        folders = self._journal.obsolete_folders()
        roll_ups = self._roll_ups(entries)
        for entry in entries:
            cutoff_month = max(
                (month for month, number in roll_ups if number > entry.number),
                default=0,
            )
            folders += [
                path
                for month, path in self._month_folders(entry)
                if month < cutoff_month
            ]
        return folders

    def _month_folders(self, entry: JournalEntry) -> Iterator[tuple[int, str]]:
        def list_partitions(parent_dir: str) -> list[tuple[int, str]]:
            names = (
                name
                for name in paths.list_child_names(self.spark, parent_dir)
                if "=" in name
            )
            return [
                (int(name.partition("=")[2]), join(parent_dir, name)) for name in names
            ]

        for year, year_dir in list_partitions(entry.path("readings")):
            yield from (
                (12 * year + month, path) for month, path in list_partitions(year_dir)
            )

    def _latest_entries(self, spanning_under: int) -> list[JournalEntry]:
        """Return the trailing entries with spans below ``spanning_under``, excluding the journal's first."""
        newest_first = reversed(self._journal.entries()[1:])
        return list(
            takewhile(lambda e: e.number - e.first + 1 < spanning_under, newest_first)
        )[::-1]

    def _fold(self, entries: list[JournalEntry]) -> None:
        if len(entries) < 2:
            return
        first_entry_number = entries[0].first
        datasets = {
            "readings": self._current_rows(entries),
            "sums": self._without_replaced_hours("sums", entries),
            "files": self._journal.read_latest(
                "files", _LEDGER_KEY, first_entry_number
            ),
            "rejected": self._journal.read("rejected", entries).drop("entry"),
        }
        if entries != self._journal.entries():
            for name in ("replaced", "rolled_up"):
                if (tombstones := self._journal.read(name, entries)).inputFiles():
                    datasets[name] = tombstones.drop("entry").distinct()
        with self._journal.append(first_entry_number) as entry:
            self._write(entry, **datasets)

    def _roll_ups(self, entries: list[JournalEntry]) -> list[tuple[int, int]]:
        """Return the exclusive cutoff month and the entry number of each roll-up."""
        roll_ups = self._journal.read("rolled_up", entries)
        return roll_ups.collect() if roll_ups.inputFiles() else []

    def _current_rows(self, entries: list[JournalEntry]) -> DataFrame:
        predicates = [
            f"(entry >= {n} OR {_PARTITION_MONTH_SQL} >= {m})"
            for m, n in self._roll_ups(entries)
        ]
        return self._without_replaced_hours(
            "readings", entries, " AND ".join(predicates) or "true"
        )

    def _without_replaced_hours(
        self, dataset: str, entries: list[JournalEntry], condition: str = "true"
    ) -> DataFrame:
        rows = self._journal.read(dataset, entries).filter(condition).alias("row")
        replaced_hours = self._journal.read("replaced", entries).alias("later")
        is_outdated = F.expr(
            "row.device_id = later.device_id AND row.source_hour = later.source_hour "
            "AND row.entry < later.entry"
        )
        return rows.join(replaced_hours, is_outdated, "left_anti").drop("entry")

    def _newer_than_stored(
        self, candidates: DataFrame, days: Sequence[int] | None
    ) -> DataFrame:
        """Keep file versions newer than any stored for their hour, and flag those that replace rows."""
        if not self._journal.entries():
            return candidates.withColumn("replaced_rows", F.lit(False))
        candidates = materialize(candidates)
        days = collect_source_days(candidates) if days is None else days
        version = F.struct("received_at", "file_id")
        loaded_files = _filter_by_source_days(self._journal.read("files"), days)
        loaded_files = loaded_files.select(*DEVICE_HOUR_KEYS, version.alias("stored"))
        history = loaded_files.unionByName(
            self.hourly_sums(days), allowMissingColumns=True
        )
        existing_hours = (
            history.join(broadcast_if_small(candidates), DEVICE_HOUR_KEYS, "left_semi")
            .groupBy(*DEVICE_HOUR_KEYS)
            .agg(
                F.max("stored").alias("stored"),
                F.expr("count(rotations) > 0 AS replaced_rows"),
            )
        )
        return (
            candidates.join(existing_hours, DEVICE_HOUR_KEYS, "left")
            .filter(F.col("stored").isNull() | (version > F.col("stored")))
            .drop("stored")
            .fillna(False, "replaced_rows")
        )

    def _write(self, entry: JournalEntry, **datasets: DataFrame) -> None:
        write_tables({entry.path(name): df for name, df in datasets.items()})


def collect_source_days(hours: DataFrame) -> list[int]:
    """Collect the UTC dates of ``source_hour`` as days since the Unix epoch."""
    return collect_epoch_days(hours, utc_date("source_hour"))


def _with_source_date(hours: DataFrame) -> DataFrame:
    source_date = utc_date("source_hour")
    return hours.withColumns(
        {"source_date": source_date, "source_month": F.trunc(source_date, "month")}
    )


def _aggregate_hourly(readings: DataFrame) -> DataFrame:
    return _with_source_date(
        sum_rotations_by(
            readings, *DEVICE_HOUR_KEYS, "year", hour_start("ts").alias("ts")
        )
    )


def _filter_by_source_days(hours: DataFrame, days: Sequence[int] | None) -> DataFrame:
    if days is not None:
        hours = hours.filter(
            build_date_range_filter("source_month", days, "month")
            & build_date_range_filter("source_date", days)
        )
    return hours.drop(*SOURCE_DATE_COLUMNS)
