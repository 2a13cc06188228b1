"""Merge consecutive time intervals into runs without sorting an entire series in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightmiles.functions.clock import period_number

LagAccessor = Callable[[str], Column]


def merge_runs(
    intervals: DataFrame,
    starts_run: Callable[[LagAccessor], Column],
    merges: Mapping[str, Callable[[str], Column]],
    block_seconds: int,
) -> DataFrame:
    """Merge each device's non-overlapping ``(start, end)`` intervals into runs.

    ``starts_run`` receives an accessor for the previous interval's columns and returns whether the
    current interval starts a new run. ``merges`` maps each additional column to its aggregate
    function. The result has ``device_id, start, end, previous_end`` and those columns.

    The first pass finds runs within each time block. Only a block's first and last runs can cross
    its boundaries, so only those are merged with the device's other blocks in the second pass.
    """
    block_window = Window.partitionBy("device_id", "block").orderBy("start")

    def lag(name: str) -> Column:
        return F.lag(name).over(block_window)

    boundary_cols = {
        "is_start": F.col("previous_end").isNotNull() | starts_run(lag),
        "is_edge": lag("start").isNull() | F.lead("start").over(block_window).isNull(),
        "previous_end": F.coalesce("previous_end", lag("end")),
    }
    run_aggs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min_by("previous_end", "start").alias("previous_end"),
        F.max("is_edge").alias("is_edge"),
        *(agg_func(name).alias(name) for name, agg_func in merges.items()),
    ]

    def merge_within_blocks(df: DataFrame) -> DataFrame:
        run_id = F.count_if("is_start").over(block_window)
        with_run_id = df.withColumns(boundary_cols).withColumn("run", run_id)
        return with_run_id.groupBy("device_id", "block", "run").agg(*run_aggs)

    block_runs = merge_within_blocks(
        intervals.withColumn("block", period_number("start", block_seconds)).withColumn(
            "previous_end", F.lit(None).cast("timestamp")
        )
    )
    merged_runs = merge_within_blocks(
        block_runs.withColumn("block", F.when(~F.col("is_edge"), F.col("block")))
    )
    return merged_runs.drop("block", "run", "is_edge")
