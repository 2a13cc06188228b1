"""Small helpers built on array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Prevent the optimizer from inlining ``value`` into downstream filters and projections.

    Predicate pushdown duplicates the filtered expression, which doubles the cost of parsing.
    Spark cannot push the predicate through a generator.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def first_match(items: Column | str, condition: Callable[[Column], Column]) -> Column:
    """Return the first array element that satisfies ``condition``, or null."""
    return F.get(F.filter(items, condition), 0)


def median_of_sorted(numbers: Column) -> Column:
    """Return the median of a sorted, non-empty array, averaging the middle two for even sizes."""
    size = F.size(numbers)
    return (numbers[F.shiftright(size - 1, 1)] + numbers[F.shiftright(size, 1)]) / 2


def collect_dense_array(index: Column, value: Column, size: int) -> Column:
    """Aggregate a group into a zero-filled array of length ``size``, with each value at its index.

    Indices must be unique within a group. Those outside ``0 .. size - 1`` are skipped, so the
    aggregation buffer never exceeds ``size`` entries.
    """
    entry = F.when(index.between(0, size - 1), F.struct(index.cast("int"), value))
    values_by_index = F.map_from_entries(F.collect_list(entry))
    indices = F.sequence(F.lit(0), F.lit(size - 1))

    def to_dense(values: Column) -> Column:
        return F.transform(
            indices, lambda i: F.coalesce(F.try_element_at(values, i), F.lit(0))
        )

    return let(values_by_index, to_dense)
