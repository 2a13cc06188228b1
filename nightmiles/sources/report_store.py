"""Reports versioned by run in a private store, with the latest copied to a public store::

    <private>/2024-11-05_<run>/total-rotations.csv/...   retained output of a run
    <public>/total-rotations/2024-11-05_<run>/...        immutable public copy
    <public>/total-rotations.json                        manifest of the current part files

A client fetches the manifest from its stable path, then the listed part files in order. Publishing
replaces the manifest atomically once all parts exist, so a report is never missing or partial.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from nightmiles.session import new_run_name, run_concurrently
from nightmiles.sources import paths
from nightmiles.sources.writers import copy_csv, write_csv

logger = logging.getLogger(__name__)

RETENTION_DAYS = 30

_PUBLISHED_FLAG = "_PUBLISHED"
_RUN_NAME_PATTERN = re.compile(r"\d{4}-\d\d-\d\d_\d{8}T\d{6}-[0-9a-f]+")


@dataclass(frozen=True)
class ReportVersion:
    """One run's output for a report: its as-of date and the location of its CSV part files."""

    as_of: date
    paths: list[str]


@dataclass(frozen=True)
class ReportStore:
    """Stores reports in a private and a public location, which may be on different file systems."""

    spark: SparkSession
    private_dir: str
    public_dir: str

    @classmethod
    def inside(cls, spark: SparkSession, base_dir: str) -> ReportStore:
        """Create a store that uses ``base_dir/results`` and ``base_dir/public``."""
        return cls(spark, join(base_dir, "results"), join(base_dir, "public"))

    def publish(self, reports: Mapping[str, DataFrame], as_of: date) -> None:
        """Write and copy all reports, then swap their manifests, restoring old ones on failure."""
        run = f"{as_of}_{new_run_name()}"

        def write_and_copy(name: str) -> None:
            result_path = join(self.private_dir, run, f"{name}.csv")
            write_csv(reports[name], result_path)
            copy_csv(
                self.spark,
                result_path,
                join(self.public_dir, name, run),
                reports[name].columns,
            )

        run_concurrently(
            self.spark, *(partial(write_and_copy, name) for name in reports)
        )
        manifests = {name: self._manifest_for(name, run) for name in reports}
        previous_manifests = {}
        try:
            for name, manifest in manifests.items():
                previous_manifest = self._manifest(name)
                self._switch(name, manifest)
                previous_manifests[name] = previous_manifest
        except BaseException:
            for name, previous_manifest in previous_manifests.items():
                if previous_manifest is not None:
                    self._switch(name, previous_manifest)
            raise
        paths.create_flag_file(self.spark, join(self.private_dir, run, _PUBLISHED_FLAG))
        logger.info("Published %s in %s", ", ".join(reports), self.public_dir)

    def current(self, name: str) -> ReportVersion:
        """Resolve the public report as a client would: by manifest, with no directory listing."""
        manifest = json.loads(paths.read_text(self.spark, self._fixed_name(name)))
        part_paths = [join(self.public_dir, part) for part in manifest["parts"]]
        return ReportVersion(_parse_run_date(manifest["run"]), part_paths)

    def kept(self, name: str) -> list[ReportVersion]:
        """Return a report's private versions from published runs within the retention period."""
        runs = sorted(set(self._runs_in(self.private_dir)) - set(self._expired_runs()))
        result_paths = {run: join(self.private_dir, run, f"{name}.csv") for run in runs}
        return [
            ReportVersion(_parse_run_date(run), [result_path])
            for run, result_path in result_paths.items()
            if self._was_published(run) and paths.exists(self.spark, result_path)
        ]

    def obsolete_folders(self) -> list[str]:
        """Return the deletable directories of expired runs, excluding current public copies."""
        expired_runs = self._expired_runs()
        obsolete_dirs = [join(self.private_dir, run) for run in expired_runs]
        for name in paths.list_child_names(self.spark, self.public_dir):
            if (manifest := self._manifest(name)) is not None:
                inactive_runs = set(self._runs_in(join(self.public_dir, name))) - {
                    manifest["run"]
                }
                obsolete_dirs += [
                    join(self.public_dir, name, run)
                    for run in expired_runs
                    if run in inactive_runs
                ]
        return obsolete_dirs

    def _expired_runs(self) -> list[str]:
        """Return the runs dated more than `RETENTION_DAYS` before the latest published run."""
        runs = self._runs_in(self.private_dir)
        latest_date = next(
            map(_parse_run_date, filter(self._was_published, reversed(runs))), date.min
        )
        return [
            run
            for run in runs
            if latest_date - _parse_run_date(run) > timedelta(days=RETENTION_DAYS)
        ]

    def _runs_in(self, directory: str) -> list[str]:
        return list(
            filter(
                _RUN_NAME_PATTERN.fullmatch,
                paths.list_child_names(self.spark, directory),
            )
        )

    def _was_published(self, run: str) -> bool:
        return paths.exists(self.spark, join(self.private_dir, run, _PUBLISHED_FLAG))

    def _fixed_name(self, name: str) -> str:
        return join(self.public_dir, f"{name}.json")

    def _manifest(self, name: str) -> dict | None:
        path = self._fixed_name(name)
        if not paths.exists(self.spark, path):
            return None
        return json.loads(paths.read_text(self.spark, path))

    def _manifest_for(self, name: str, run: str) -> dict:
        files = paths.list_files_recursive(self.spark, join(self.public_dir, name, run))
        return {
            "run": run,
            "parts": [join(name, run, f) for f in files if f.endswith(".csv")],
        }

    def _switch(self, name: str, manifest: dict) -> None:
        paths.replace_text(
            self.spark, self._fixed_name(name), json.dumps(manifest, indent=1)
        )


def _parse_run_date(run: str) -> date:
    return date.fromisoformat(run.partition("_")[0])
