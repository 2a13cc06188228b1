"""Load pending hour files into the fact table, in a single pass or continuously."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightmiles.operators.hour_files import (
    is_closed,
    is_awaiting_marker,
    receipts,
    classify_files,
)
from nightmiles.session import materialize, short_lived_results, repartition_for_compute
from nightmiles.sources import device_folders
from nightmiles.sources.fact_table import FactTable, collect_source_days
from nightmiles.sources.journal import Journal
from nightmiles.sources.keyed_table import KeyedTable
from nightmiles.sources.tables import SCHEMAS
from nightmiles.sources.writers import write_tables
from nightmiles.streaming.queries import (
    for_each_batch,
    create_heartbeat_stream,
    with_idle_batches,
)

logger = logging.getLogger(__name__)

_RELEASED_SCHEMA = "file_id BIGINT, device_id BIGINT, file_name STRING"


@dataclass(frozen=True)
class UploadPassResult:
    """The number of files loaded by an upload pass, and a receipt for every file it processed."""

    n_moved: int
    receipts: DataFrame


class Uploader:
    """Loads closed hours into ``table`` and persists its own state in ``state_dir``.

    Source files are never deleted. Once a file is durably stored, its receipt marks it as
    released, and the owner may delete any file listed by `released_files`.
    """

    def __init__(self, table: FactTable, state_dir: str) -> None:
        self.table = table
        self.state_dir = state_dir
        passes_dir = join(state_dir, "passes")
        released_dir = join(state_dir, "released")
        self._passes = Journal(table.spark, passes_dir, {"held": SCHEMAS["hour_files"]})
        self._released = KeyedTable(
            table.spark, released_dir, _RELEASED_SCHEMA, ["file_id"]
        )

    def run_pass(
        self, files: DataFrame, markers: DataFrame, hold_open: bool = False
    ) -> UploadPassResult:
        """Load the closed hours in ``files``. This operation is idempotent.

        With ``hold_open``, files that are not yet closed are buffered in `held_files`. Use this
        for sources that deliver each file only once.
        """
        # Materialize so all steps read the same snapshot, even if the source changes mid-pass.
        classified_df = materialize(classify_files(files, markers))
        result = self._store(classified_df)
        if hold_open:
            held_df = classified_df.filter(is_awaiting_marker()).select(files.columns)
            with self._passes.append(first=1) as entry:
                write_tables({entry.path("held"): held_df})
        return result

    def run_folder_pass(self, devices_dir: str) -> UploadPassResult:
        """Load new or modified files for closed hours from the device folders.

        Only those files are read. Files released by an earlier pass do not get another receipt.
        """
        files, markers = device_folders.list_pending_files(
            self.table.spark, devices_dir
        )
        pending_df = classify_files(
            files.join(self.released_files(), "file_id", "left_anti"), markers
        )
        pending_df = pending_df.withColumn(
            "to_open", F.when(is_closed(), F.col("file_name"))
        )
        contents_df = device_folders.with_contents(
            repartition_for_compute(pending_df, "file_id"), devices_dir, "to_open"
        )
        return self._store(materialize(contents_df))

    def held_files(self) -> DataFrame:
        """Return the files buffered until their device's marker advances."""
        return self._passes.read_last_entry("held")

    def released_files(self) -> DataFrame:
        """Return ``(file_id, device_id, file_name)`` for each stored or superseded file."""
        return self._released.read()

    def serve_folder(
        self,
        devices_dir: str,
        refresh: Callable[[], object],
        interval: str | None = None,
    ) -> None:
        """Like `serve`, but poll a collector's device folders. Without ``interval``, poll once."""
        refresh()
        if interval is None:
            self.poll_folder(devices_dir, refresh)
        else:
            for_each_batch(
                create_heartbeat_stream(self.table.spark),
                lambda _batch_df, _batch_id: self.poll_folder(devices_dir, refresh),
                join(self.state_dir, "polls"),
                interval,
            )

    def poll_folder(self, devices_dir: str, refresh: Callable[[], object]) -> None:
        """Run a pass over the device folders and call ``refresh`` if any file was loaded."""
        with short_lived_results():
            if self.run_folder_pass(devices_dir).n_moved:
                refresh()

    def serve(
        self,
        file_stream: DataFrame,
        read_markers: Callable[[], DataFrame],
        refresh: Callable[[], object] = lambda: None,
        interval: str | None = None,
    ) -> None:
        """Run a pass over the new and buffered files on every trigger.

        ``refresh`` is called on startup, in case the previous run crashed between loading files
        and refreshing, and then after every pass that loads a file.
        """

        def upload_batch(batch_df: DataFrame, _batch_id: int) -> None:
            held_df = self.held_files()
            markers = read_markers()
            if (
                batch_df.isEmpty()
                and classify_files(held_df, markers).filter(is_closed()).isEmpty()
            ):
                return
            pending_df = batch_df.unionByName(
                held_df.join(batch_df, "file_id", "left_anti")
            )
            if self.run_pass(pending_df, markers, hold_open=True).n_moved:
                refresh()

        refresh()
        # Process empty batches too: a marker can close a buffered hour without any new files.
        for_each_batch(
            with_idle_batches(file_stream), upload_batch, self.state_dir, interval
        )

    def _store(self, classified_df: DataFrame) -> UploadPassResult:
        closed_df = classified_df.filter(is_closed())
        days = collect_source_days(closed_df)
        n_moved = self.table.load(closed_df, days) if days else 0
        if days:
            self._released.upsert(
                closed_df.select("file_id", "device_id", "file_name").distinct()
            )
        if n_moved:
            self.table.compact_if_due()
        logger.info("Moved %d files into %s", n_moved, self.table.root)
        return UploadPassResult(
            n_moved, receipts(classified_df, self.table.files(days))
        )
