"""Detect hot devices: hubs that cause data skew by reporting many wheels under one ID.

A hub's readings must be pre-aggregated across tasks before a single task processes an hour or
night of them. A single wheel records one reading per minute, so the same step would add a shuffle
without reducing its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightmiles.session import materialize, get_shuffle_partitions

# A device is hot if it has more rows than an average shuffle partition divided by this factor.
_SKEW_SPLITS_PER_PARTITION = 4
# Up to this many rows cost a task only a few megabytes, regardless of their share of the table.
_MIN_SKEW_ROWS = 10_000


def find_hot_devices(df: DataFrame) -> list[int]:
    """Return the IDs of devices with too many rows for one task. Reads only ``device_id``.

    The result size is bounded by the number of splits, so it is always safe to collect.
    """
    n_splits = _SKEW_SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    counts = materialize(df.groupBy("device_id").agg(F.count("device_id").alias("n")))
    threshold = F.greatest(
        counts.agg(F.sum("n")).scalar() / n_splits, F.lit(_MIN_SKEW_ROWS)
    )
    return [row.device_id for row in counts.filter(F.col("n") > threshold).collect()]


def split_hot_devices(
    df: DataFrame, hot_devices: Sequence[int] | None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows of ``hot_devices`` and the rest. ``None`` treats all devices as hot."""
    is_hot = (
        F.lit(True) if hot_devices is None else F.col("device_id").isin(*hot_devices)
    )
    return df.filter(is_hot), df.filter(~is_hot.eqNullSafe(True))
