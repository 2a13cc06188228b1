"""Multiplication of two incidence matrix tiles within a single task of the Jaccard join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightmiles.llm import ragged

LINKS_SCHEMA = "node BIGINT, other BIGINT, n_links BIGINT"
SETTLED_SCHEMA = (
    "node BIGINT, other BIGINT, anchor BIGINT, is_settled BOOLEAN, shingles BINARY"
)

_STRIP_COLUMNS = 4096


def multiply_tiles(rows: pa.Table, min_percent: int) -> pa.Table:
    """Map each row linked across two tiles to the smallest node in its local connected component.

    ``n_links`` sums the weights of the row's neighbors, except those sharing an earlier block
    with it.
    """
    tiles, nodes, weights = (
        rows[name].to_numpy() for name in ("tile", "node", "weight")
    )
    left, right = (
        np.flatnonzero(tiles == rows[name][0].as_py())
        for name in ("left_tile", "right_tile")
    )
    linked, component_ids = _links(rows, left, right, min_percent)
    earlier_blocks = pc.list_flatten(rows["earlier"]).to_numpy()
    earlier_bounds = ragged.bounds_from_lengths(
        pc.list_value_length(rows["earlier"]).to_numpy()
    )
    new_links = linked & (
        count_overlaps(earlier_blocks, earlier_bounds, left, right) == 0
    )
    n_links = np.zeros(len(nodes), np.int64)
    n_links[left], n_links[right] = (
        new_links @ weights[right],
        weights[left] @ new_links,
    )
    linked_idx = np.union1d(left[linked.any(axis=1)], right[linked.any(axis=0)])
    return pa.table({"node": nodes, "other": component_ids, "n_links": n_links}).take(
        linked_idx
    )


def settle_tile(rows: pa.Table, min_percent: int) -> pa.Table:
    """Multiply a tile by itself and flag the rows connected to their block's leader.

    A block's pivots are replicated to all its tiles, so every tile picks the same highest-degree
    pivot as the leader. If there are other tiles, rows keep their shingles in case cross-tile
    comparisons are needed later.
    """
    all_idx = np.arange(len(rows))
    nodes = rows["node"].to_numpy()
    linked, component_ids = _links(rows, all_idx, all_idx, min_percent)
    pivots = np.flatnonzero(rows["is_pivot"].to_numpy())
    leader = pivots[
        np.lexsort((nodes[pivots], -linked[np.ix_(pivots, pivots)].sum(axis=1)))[0]
    ]
    return pa.table(
        {
            "node": nodes,
            "other": component_ids,
            "anchor": rows["anchor"],
            "is_settled": component_ids == component_ids[leader],
            "shingles": pc.if_else(rows["may_meet_others"], rows["shingles"], None),
        }
    )


def _links(
    rows: pa.Table, left: np.ndarray, right: np.ndarray, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left-by-right adjacency matrix and the smallest node in each row's component."""
    shingles, bounds = ragged.from_binary(rows["shingles"], "u8")
    sizes = np.diff(bounds)
    # Solve the Jaccard threshold, overlap / (|A| + |B| - overlap) >= p / 100, for the overlap.
    min_overlap = -(
        -min_percent * np.add.outer(sizes[left], sizes[right]) // (100 + min_percent)
    )
    linked = count_overlaps(shingles, bounds, left, right) >= min_overlap
    linked &= np.not_equal.outer(left, right)
    left_idx, right_idx = np.nonzero(linked)
    return linked, _min_connected_nodes(
        rows["node"].to_numpy(), left[left_idx], right[right_idx]
    )


def count_overlaps(
    values: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes between the sets indexed by ``left`` and ``right``.

    Single-entry columns are skipped because they add nothing between different sets, so a set's
    overlap with itself may be undercounted. The rest are multiplied one dense strip at a time.
    """
    overlaps = np.zeros((len(left), len(right)), np.int64)
    order = np.argsort(values)
    counts = np.diff(ragged.run_bounds(values[order]))
    rows = ragged.row_numbers(bounds)[order][np.repeat(counts > 1, counts)]
    column_bounds = ragged.bounds_from_lengths(counts[counts > 1])
    for start in range(0, len(column_bounds) - 1, _STRIP_COLUMNS):
        strip_bounds = column_bounds[start : start + _STRIP_COLUMNS + 1]
        strip = np.zeros((len(bounds) - 1, len(strip_bounds) - 1), np.float32)
        strip[
            rows[strip_bounds[0] : strip_bounds[-1]], ragged.row_numbers(strip_bounds)
        ] = 1
        overlaps += (strip[left] @ strip[right].T).astype(np.int64)
    return overlaps


def _min_connected_nodes(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component.

    ``src`` and ``dst`` are the edge endpoints, given as indices into ``nodes``.
    """
    sorted_nodes, ranks = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(sorted_nodes))
    src = ranks[src]
    dst = ranks[dst]
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return sorted_nodes[roots[ranks]]
