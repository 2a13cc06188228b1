"""Append-only Parquet datasets with a commit log of numbered, atomic entries.

Overwriting a partition rewrites all of its data, and loses it if the job fails midway. Here a
write only adds files and is then committed by creating an empty flag file, which is also safe on
object stores::

    <root>/<dataset>/entry=7/...    rows added by entry 7
    <root>/_log/0/7.begun           entry number 7 is reserved
    <root>/_log/0/7.done.5.12       entry 7 is committed, compacts entries 5 to 7, holds batch 12

A journal supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice
from posixpath import join

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightmiles.session import get_shuffle_partitions
from nightmiles.sources import paths

# Flag files are grouped into pages, so listing recent ones stays cheap after years of batches.
_ENTRIES_PER_PAGE = 500


@dataclass(frozen=True)
class JournalEntry:
    """A single commit. It supersedes all earlier entries numbered ``first`` or higher."""

    root: str
    number: int
    first: int
    batch_id: int | None = None

    def path(self, dataset: str) -> str:
        """Return this entry's partition directory for ``dataset``."""
        return join(self.root, dataset, f"entry={self.number}")


class Journal:
    """Datasets that share a root directory and commit log. ``schemas`` maps each to its DDL."""

    def __init__(
        self, spark: SparkSession, root: str, schemas: Mapping[str, str]
    ) -> None:
        self.spark = spark
        self.root = root
        self._schemas = schemas
        self._log = join(root, "_log")

    def entries(self) -> list[JournalEntry]:
        """Return the active (committed and not superseded) entries, oldest first."""
        return list(self._newest_first())[::-1]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given micro-batch has already been committed."""
        batch_ids = (
            entry.batch_id
            for entry in self._newest_first()
            if entry.batch_id is not None
        )
        return next(batch_ids, -1) >= batch_id

    def next_number(self) -> int:
        """Return the next entry number. Numbers of failed entries are never reused."""
        numbers = (int(flag[0]) for page in self._pages() for flag in self._flags(page))
        return next(numbers, 0) + 1

    @contextmanager
    def append(
        self, first: int | None = None, batch_id: int | None = None
    ) -> Iterator[JournalEntry]:
        """Yield a new entry to write to, and commit it unless the block raises."""
        number = self.next_number()
        entry = JournalEntry(self.root, number, first or number, batch_id)
        flag_prefix = join(self._log, str(number // _ENTRIES_PER_PAGE), str(number))
        paths.create_flag_file(self.spark, f"{flag_prefix}.begun")
        yield entry
        batch_suffix = "" if batch_id is None else f".{batch_id}"
        paths.create_flag_file(
            self.spark, f"{flag_prefix}.done.{entry.first}{batch_suffix}"
        )

    def read(
        self, dataset: str, entries: Sequence[JournalEntry] | None = None
    ) -> DataFrame:
        """Read a dataset and its ``entry`` column from ``entries`` (default: all active ones)."""
        entries = self.entries() if entries is None else entries
        entry_dirs = [
            entry.path(dataset) for entry in entries if self._wrote(entry, dataset)
        ]
        schema = StructType.fromDDL(f"{self._schemas[dataset]}, entry INT")
        if not entry_dirs:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        reader = self.spark.read.schema(schema).option(
            "basePath", join(self.root, dataset)
        )
        return reader.parquet(*entry_dirs).select(*schema.names)

    def read_latest(
        self, dataset: str, keys: Sequence[str], first: int = 1
    ) -> DataFrame:
        """Return the latest row per key from entry ``first`` onward.

        Keys must be unique within an entry. The oldest entry is usually by far the largest, so it
        is filtered with an anti join and kept out of the ranking window.
        """
        recent_entries = (entry for entry in self.entries() if entry.number >= first)
        entries = [entry for entry in recent_entries if self._wrote(entry, dataset)]
        base_df = self.read(dataset, entries[:1]).drop("entry")
        if len(entries) <= 1:
            return base_df
        latest_first = Window.partitionBy(*keys).orderBy(F.desc("entry"))
        updates_df = self.read(dataset, entries[1:])
        latest_df = updates_df.withColumn(
            "age", F.row_number().over(latest_first)
        ).filter("age = 1")
        unchanged_df = base_df.join(updates_df, list(keys), "left_anti")
        # Spark 4.1 assumes a union of co-partitioned inputs keeps their partitioning, then merges
        # each side's small partitions separately and fails in a later join. An explicit coalesce
        # hides the partitioning from the planner.
        latest_df = latest_df.drop("age", "entry").coalesce(
            get_shuffle_partitions(self.spark)
        )
        return latest_df.unionByName(unchanged_df)

    def read_last_entry(self, dataset: str) -> DataFrame:
        """Read the latest snapshot of a dataset that is rewritten in full on every write."""
        entries_with_data = (
            entry for entry in self._newest_first() if self._wrote(entry, dataset)
        )
        return self.read(dataset, list(islice(entries_with_data, 1))).drop("entry")

    def obsolete_folders(self) -> list[str]:
        """Return the directories of superseded and failed entries, excluding any in progress."""
        active_numbers = {entry.number for entry in self.entries()}
        obsolete_names = {
            f"entry={n}"
            for n in range(max(active_numbers, default=0))
            if n not in active_numbers
        }
        return [
            join(self.root, dataset, name)
            for dataset in self._schemas
            for name in paths.list_child_names(self.spark, join(self.root, dataset))
            if name in obsolete_names
        ]

    def _wrote(self, entry: JournalEntry, dataset: str) -> bool:
        return paths.exists(self.spark, entry.path(dataset))

    def _newest_first(self) -> Iterator[JournalEntry]:
        superseded_from = math.inf
        for page in self._pages():
            if page * _ENTRIES_PER_PAGE >= superseded_from:
                continue
            for number, state, *metadata in self._flags(page):
                if state == "done" and int(number) < superseded_from:
                    entry = JournalEntry(self.root, int(number), *map(int, metadata))
                    superseded_from = entry.first
                    yield entry

    def _pages(self) -> list[int]:
        return sorted(
            map(int, paths.list_child_names(self.spark, self._log)), reverse=True
        )

    def _flags(self, page: int) -> list[list[str]]:
        """Return the page's flag file names split on dots, newest first."""
        names = paths.list_child_names(self.spark, join(self._log, str(page)))
        return sorted(
            (name.split(".") for name in names), key=lambda flag: -int(flag[0])
        )
