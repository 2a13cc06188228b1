"""Detect level shifts in a pet's nightly activity using binary segmentation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_PHASE_NIGHTS = 7
MIN_GAIN = 4.0

_TIE_TOLERANCE = 1e-9


def detect_phases(
    nights: DataFrame, min_nights: int = MIN_PHASE_NIGHTS, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Split each device's ``(night, rotations)`` series into phases of steady activity.

    The series is log-transformed, so a relative change counts the same at any activity level.
    """

    @F.pandas_udf("array<int>")
    def assign_phases(series: pd.Series) -> pd.Series:
        return series.map(
            lambda sums: _segment_series(np.log(sums), min_nights, min_gain)
        )

    return (
        nights.groupBy("device_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("night", "rotations"))).alias("point")
        )
        .withColumn("phase", assign_phases("point.rotations"))
        .select("device_id", F.inline(F.arrays_zip("point", "phase")))
        .groupBy("device_id", "phase")
        .agg(
            F.min("point.night").alias("first_night"),
            F.max("point.night").alias("last_night"),
            F.count("*").alias("n_nights"),
            F.avg("point.rotations").alias("mean_rotations"),
        )
        .drop("phase")
    )


def _segment_series(levels: np.ndarray, min_nights: int, min_gain: float) -> np.ndarray:
    """Return each point's phase, splitting while the squared error drops by more than ``min_gain``."""
    is_change_point = np.zeros(len(levels), dtype=np.int32)
    pending = [(0, len(levels))]
    while pending:
        start, stop = pending.pop()
        size = stop - start
        if size < 2 * min_nights:
            continue
        left_sizes = np.arange(min_nights, size - min_nights + 1)
        left_residual_sums = np.cumsum(levels[start:stop] - levels[start:stop].mean())[
            left_sizes - 1
        ]
        gains = left_residual_sums**2 * size / (left_sizes * (size - left_sizes))
        if gains.max() > min_gain:
            split_index = (
                start + left_sizes[np.argmax(gains >= gains.max() - _TIE_TOLERANCE)]
            )
            is_change_point[split_index] = 1
            pending += [(start, split_index), (split_index, stop)]
    return is_change_point.cumsum(dtype=np.int32)
