"""Helpers for integer and date ranges that may be too large to enumerate in one row or filter."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightmiles.session import repartition_for_compute

_NUMBERS_PER_CHUNK = 1000
_MAX_DATE_RANGES = 32


def explode_range(
    df: DataFrame, output_col: str, start: Column, end: Column
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, in ``output_col``.

    Long ranges are split into chunks and repartitioned across all tasks before being exploded.
    """
    chunks = df.withColumn(
        output_col, F.explode(F.sequence(start, end, F.lit(_NUMBERS_PER_CHUNK)))
    )
    chunk_values = F.sequence(
        output_col, F.least(end, F.col(output_col) + _NUMBERS_PER_CHUNK - 1)
    )
    return repartition_for_compute(chunks, *chunks.columns).withColumn(
        output_col, F.explode(chunk_values)
    )


def collect_epoch_days(df: DataFrame, date_col: Column | str) -> list[int]:
    """Collect distinct dates as epoch days. The result size is bounded by the date range."""
    days = df.select(F.unix_date(date_col)).dropna().distinct()
    return [day for (day,) in days.collect()]


def build_date_range_filter(
    date_col: str, epoch_days: Iterable[int], unit: str | None = None
) -> Column:
    """Build a pushdown predicate covering ``epoch_days``, truncated to ``unit`` if given.

    It spans the first to the last day and excludes only the widest gaps, so other days may match.
    """
    epoch_days = sorted(set(epoch_days))
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(epoch_days)
        if next_day - prev_day > 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DATE_RANGES - 1]
    )
    bounds = [
        *epoch_days[:1],
        *(bound for gap in widest_gaps for bound in gap),
        *epoch_days[-1:],
    ]
    bounds = [f"date_from_unix_date({day})" for day in bounds]
    if unit is not None:
        bounds = [f"trunc({bound}, '{unit}')" for bound in bounds]
    predicates = [
        f"{date_col} >= {start} AND {date_col} <= {end}"
        for start, end in zip(bounds[::2], bounds[1::2])
    ]
    return F.expr(" OR ".join(predicates) or "false")
