"""A small decision tree classifier, trained on bounded data and applied as a Spark expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """Internal node: rows with ``feature <= threshold`` go to ``low``, and the rest to ``high``."""

    feature: str
    threshold: float
    low: Split | bool
    high: Split | bool


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Tree:
    """Fit a tree by greedily minimizing Gini impurity.

    Tied splits use the earlier feature, and tied leaves predict false.
    """
    majority = bool(2 * labels.sum() > len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority
    splits = {
        name: _find_best_split(values, labels, min_leaf)
        for name, values in features.items()
    }
    feature = min(splits, key=lambda name: splits[name][0])
    impurity, threshold = splits[feature]
    if np.isinf(impurity):
        return majority
    low, high = (
        fit_tree(
            {n: v[mask] for n, v in features.items()},
            labels[mask],
            max_depth - 1,
            min_leaf,
        )
        for mask in (features[feature] <= threshold, features[feature] > threshold)
    )
    return low if low == high else Split(feature, threshold, low, high)


def predict(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction for the given feature columns."""
    if isinstance(tree, bool):
        return F.lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return F.when(is_low, predict(tree.low, features)).otherwise(
        predict(tree.high, features)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the best split's impurity (infinite if no split is valid) and threshold."""
    order = np.argsort(values)
    values, n_low, true_low = (
        values[order],
        np.arange(1, len(values)),
        labels[order].cumsum()[:-1],
    )
    n_high = len(values) - n_low
    true_high = labels.sum() - true_low
    impurity = true_low * (1 - true_low / n_low) + true_high * (1 - true_high / n_high)
    impurity[(values[1:] == values[:-1]) | (np.minimum(n_low, n_high) < min_leaf)] = (
        np.inf
    )
    best_index = impurity.argmin()
    return float(impurity[best_index]), float(
        values[best_index : best_index + 2].mean()
    )
