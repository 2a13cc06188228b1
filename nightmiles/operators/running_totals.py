"""Running totals over time series that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nightmiles.functions.clock import period_number


def so_far(keys: Sequence[str], order_by: Column | str | list[str]) -> WindowSpec:
    """Return a cumulative window from the start of the partition through the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    totals: Mapping[str, str],
    block_seconds: int,
) -> DataFrame:
    """Add a running total of ``column`` as ``name`` for each ``name: column`` in ``totals``.

    ``df`` must have one row per key and ``time_col``. Time blocks are summed in parallel, then
    each is offset by the total of the preceding blocks. Totals include the current row.
    """
    block_keys = [*keys, "block"]
    with_block = df.withColumn("block", period_number(time_col, block_seconds))
    block_totals = with_block.groupBy(*block_keys).agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    offsets = block_totals.withColumns(
        {name: F.sum(name).over(so_far(keys, "block")) - F.col(name) for name in totals}
    )
    total_exprs = {
        name: F.col(name) + F.sum(column).over(so_far(block_keys, time_col))
        for name, column in totals.items()
    }
    # An inner join would add a null filter to one side only, and ``df`` would be computed twice.
    return (
        with_block.join(offsets, block_keys, "left")
        .withColumns(total_exprs)
        .drop("block")
    )
