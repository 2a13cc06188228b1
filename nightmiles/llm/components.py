"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightmiles.session import materialize


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for every endpoint of the ``(node, other)`` edges.

    The label is an arbitrary representative node of the component.

    In each iteration, every edge assigns both endpoints to a group keyed by the lower-ranked one.
    Each node takes its lowest-ranked group as its label and links its other groups to that label,
    producing the contracted graph for the next iteration. Nodes are ranked by id at first, then by
    a hash reseeded every two iterations, so stars collapse immediately and chains shrink by a
    constant factor.

    No task collects all neighbours of a high-degree node. Its label is pre-aggregated and joined
    back using two materialized tables, which lets Spark split the skewed partition.
    """
    label_mappings = []
    while True:
        seed = len(label_mappings) // 2
        members = materialize(_assign_groups(edges, seed))
        min_group = F.min_by("group", _rank("group", seed)).alias("label")
        labels = materialize(
            members.groupBy("node").agg(min_group, F.count("*").alias("n"))
        )
        label_mappings.append(labels.drop("n"))
        multi_group_nodes = labels.filter("n > 1")
        if multi_group_nodes.isEmpty():
            return reduce(_compose_labels, reversed(label_mappings))
        edges = (
            members.join(multi_group_nodes, "node")
            .select("group", "label")
            .toDF("node", "other")
        )
        edges = edges.filter("node != other")


def _rank(column_name: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), column_name) if seed else F.col(column_name)


def _assign_groups(edges: DataFrame, seed: int) -> DataFrame:
    node_ranks_lower = _rank("node", seed) < _rank("other", seed)
    group_id = F.when(node_ranks_lower, F.col("node")).otherwise(F.col("other"))
    groups = edges.select(
        group_id.alias("group"), F.array("node", "other").alias("ends")
    )
    return groups.select(F.explode("ends").alias("node"), "group").distinct()


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("label", "final"), "label", "left")
    return joined.select("node", F.coalesce("final", "label").alias("label"))
