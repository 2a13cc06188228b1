"""Exact percentiles of integers, computed from a histogram instead of the raw values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightmiles.operators.running_totals import so_far


def compute_histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Return, per group, the smallest value whose cumulative frequency reaches each percentile.

    ``histogram`` has one row per group and distinct ``value_col`` value, with its count in ``n``.
    ``extra_aggs`` are additional aggregates over each group's histogram rows.
    """
    cumulative_counts = histogram.withColumns(
        {
            "n_so_far": F.sum("n").over(so_far(keys, value_col)),
            "n_in_all": F.sum("n").over(Window.partitionBy(*keys)),
        }
    )
    percentile_aggs = [
        F.expr(
            f"min({value_col}) FILTER (WHERE 100 * n_so_far >= {percent} * n_in_all) AS {name}"
        )
        for name, percent in percentiles.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(*extra_aggs, *percentile_aggs)
