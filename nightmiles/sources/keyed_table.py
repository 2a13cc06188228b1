"""A persistent table with one current row per key, for incrementally maintained aggregates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from nightmiles.operators.ranges import build_date_range_filter, collect_epoch_days
from nightmiles.session import materialize
from nightmiles.sources.journal import Journal


class KeyedTable:
    """A merge-on-read table with tiered compaction. Upserts write only the changed rows.

    With a ``fan_in`` of 16, every 16th upsert compacts the last 16, every 256th the last 256, and
    so on. Reads therefore scan few entries, and each row is rewritten only a few times.

    ``date_column`` names a date column in the key. Files are sorted by it, so a lookup of a few
    recent dates can skip older data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        date_column: str | None = None,
        fan_in: int = 16,
    ) -> None:
        self._journal = Journal(spark, root, {"rows": schema})
        self._keys = list(keys)
        self._date_column = date_column
        self._fan_in = fan_in

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._journal.entries()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._journal.read_latest("rows", self._keys)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert ``df``, replacing existing rows with the same keys. Keys must be unique in ``df``.

        A micro-batch that has already been committed is skipped.
        """
        if batch_id is not None and self._journal.has_batch(batch_id):
            return
        entry_number = self._journal.next_number()
        n_compacted = 1
        while entry_number % (n_compacted * self._fan_in) == 0:
            n_compacted *= self._fan_in
        first = entry_number - n_compacted + 1
        if n_compacted > 1:
            df = materialize(df)
            existing_df = self._journal.read_latest("rows", self._keys, first)
            df = df.unionByName(existing_df.join(df, self._keys, "left_anti"))
        if self._date_column is not None:
            df = df.sortWithinPartitions(self._date_column)
        with self._journal.append(first, batch_id) as entry:
            df.write.parquet(entry.path("rows"))

    def accumulate(
        self,
        df: DataFrame,
        agg_funcs: Mapping[str, Callable[[str], Column]],
        batch_id: int,
    ) -> None:
        """Merge a micro-batch's partial aggregates into the table, exactly once.

        ``agg_funcs`` maps each value column to the aggregate that combines old and new values.
        """
        if not self.is_new():
            df = materialize(df)
            existing_df = self.read_on_dates_of(df).join(df, self._keys, "left_semi")
            agg_exprs = [
                agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
            ]
            df = existing_df.unionByName(df).groupBy(*self._keys).agg(*agg_exprs)
        self.upsert(df, batch_id)

    def read_on_dates_of(self, df: DataFrame) -> DataFrame:
        """Read the table pruned to the dates in ``df``. The result may include other dates."""
        if self._date_column is None:
            return self.read()
        return self.read().filter(
            build_date_range_filter(
                self._date_column, collect_epoch_days(df, self._date_column)
            )
        )
