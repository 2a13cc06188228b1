"""Publish a set of outputs to stable paths, only after all of them have been written."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import join

from pyspark.sql import SparkSession

from nightmiles.session import new_run_name
from nightmiles.sources import paths

logger = logging.getLogger(__name__)


class Publisher:
    """Stages a job's outputs in ``results_dir/<run>/``, then moves them to ``public_dir``.

    Replaced outputs are kept in ``results_dir/<run>/_previous/``, so a bad run can be rolled back.
    """

    def __init__(self, spark: SparkSession, results_dir: str, public_dir: str) -> None:
        if not paths.on_same_file_system(spark, results_dir, public_dir):
            raise ValueError(
                f"{results_dir} and {public_dir} must be on one file system"
            )
        self.spark = spark
        self.results_dir = results_dir
        self.public_dir = public_dir

    @classmethod
    def inside(cls, spark: SparkSession, base_dir: str) -> Publisher:
        """Create a publisher that uses ``base_dir/results`` and ``base_dir/public``."""
        return cls(spark, join(base_dir, "results"), join(base_dir, "public"))

    def path(self, name: str) -> str:
        """Return the public path of the output ``name``."""
        return join(self.public_dir, name)

    @contextmanager
    def run(self) -> Iterator[str]:
        """Yield a new staging directory, and publish its contents unless the block raises."""
        run_dir = join(self.results_dir, new_run_name())
        yield run_dir
        names = paths.list_child_names(self.spark, run_dir)
        moves = []
        for name in names:
            if paths.exists(self.spark, self.path(name)):
                moves.append((self.path(name), join(run_dir, "_previous", name)))
            moves.append((join(run_dir, name), self.path(name)))
        self._move_all_or_none(moves)
        logger.info("Published %s in %s", ", ".join(names), self.public_dir)

    def _move_all_or_none(self, moves: list[tuple[str, str]]) -> None:
        completed_moves = []
        try:
            for source, target in moves:
                paths.move(self.spark, source, target)
                completed_moves.append((source, target))
        except BaseException:
            for source, target in reversed(completed_moves):
                paths.move(self.spark, target, source)
            raise
