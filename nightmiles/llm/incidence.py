"""Executor-side row and column operations on the document-shingle incidence matrix."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from nightmiles.llm import ragged
from nightmiles.llm.shingles import mix64, shingle_sets

SUMMARY_SCHEMA = (
    "sets ARRAY<STRUCT<doc_id: BIGINT, size: BIGINT, digest: BINARY>>, "
    "repeats ARRAY<STRUCT<shingle: BIGINT, n: BIGINT, anchor: BIGINT>>"
)
ROW_SCHEMA = "doc_id BIGINT, digest BINARY, shingles BINARY"
BLOCK_SCHEMA = "block INT, doc_ids BINARY, counts BINARY, columns BINARY"
SHARED_SCHEMA = "doc_id BIGINT, level INT, anchor BIGINT, n BIGINT"

_CHUNK_BYTES = 4 << 20
# Within a block, a column is keyed by 31 hash bits plus this flag. Common columns use their index.
_UNCOMMON_FLAG = np.uint32(1 << 31)


def summaries(width: int, batches: ragged.Batches) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's set sizes and digests, and the shingles in more than two of its texts."""
    for doc_ids, shingles, bounds in _iter_shingle_sets(width, batches):
        sizes = np.diff(bounds)
        columns, counts, anchors, _ = _transpose(shingles, np.repeat(doc_ids, sizes))
        set_stats = {
            "doc_id": doc_ids,
            "size": sizes,
            "digest": _compute_digests(shingles, bounds),
        }
        shingle_stats = {
            "shingle": columns.view(np.int64),
            "n": counts,
            "anchor": anchors,
        }
        parts = [
            pa.record_batch(set_stats),
            pa.record_batch(shingle_stats).filter(counts > 2),
        ]
        lists = [
            pa.ListArray.from_arrays([0, len(part)], part.to_struct_array())
            for part in parts
        ]
        yield pa.record_batch(lists, ["sets", "repeats"])


def whole_rows(width: int, batches: ragged.Batches) -> Iterator[pa.RecordBatch]:
    """Yield each document's sorted shingle set and its digest."""
    for doc_ids, shingles, bounds in _iter_shingle_sets(width, batches):
        columns = [
            doc_ids,
            _compute_digests(shingles, bounds),
            ragged.to_binary(shingles, bounds),
        ]
        yield pa.record_batch(columns, ["doc_id", "digest", "shingles"])


def column_blocks(
    width: int, common: Broadcast, n_blocks: int, batches: ragged.Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's entries as one compressed sparse matrix per column block.

    ``common`` holds the sorted frequent shingles with their counts and anchor document ids. Their
    entries are partitioned by document instead, to avoid the skew of sending an entire
    high-frequency column to one block.
    """
    for doc_ids, shingles, bounds in _iter_shingle_sets(width, batches):
        entry_doc_ids = np.repeat(doc_ids, np.diff(bounds))
        yield _partition_into_blocks(shingles, entry_doc_ids, common.value[0], n_blocks)


def count_shared_columns(block: pa.Table, common: Broadcast) -> pa.Table:
    """Count each document's shared columns in a block, grouped by log2 frequency and anchor."""
    doc_ids, lengths, columns = (
        ragged.from_binary(block[name], dtype)[0]
        for name, dtype in (("doc_ids", "i8"), ("counts", "i4"), ("columns", "u4"))
    )
    columns, counts, anchors, entry_doc_ids = _transpose(
        columns, np.repeat(doc_ids, lengths)
    )
    is_shared = (counts > 1) | (columns < _UNCOMMON_FLAG)
    entry_doc_ids = entry_doc_ids[np.repeat(is_shared, counts)]
    columns = columns[is_shared]
    counts = counts[is_shared]
    anchors = anchors[is_shared]
    _, common_counts, common_anchors = common.value
    frequencies = counts.copy()
    common_indices = columns[columns < _UNCOMMON_FLAG]
    frequencies[: len(common_indices)] = common_counts[common_indices]
    anchors[: len(common_indices)] = common_anchors[common_indices]
    levels = np.log2(frequencies).astype(np.int32)
    keys = ["doc_id", "level", "anchor"]
    entries = pa.table(
        [entry_doc_ids, np.repeat(levels, counts), np.repeat(anchors, counts)], keys
    )
    shared_counts = entries.group_by(keys, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return shared_counts.select([*keys, "count_all"]).rename_columns([*keys, "n"])


def _iter_shingle_sets(
    width: int, batches: ragged.Batches
) -> Iterator[tuple[np.ndarray, ...]]:
    for chunk in ragged.chunk_batches(batches, "text", _CHUNK_BYTES):
        yield chunk["doc_id"].to_numpy(), *shingle_sets(chunk["text"], width)


def _compute_digests(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    rows = (shingles[start:end] for start, end in pairwise(bounds.tolist()))
    return pa.array([hashlib.sha256(row).digest()[:16] for row in rows], pa.binary())


def _transpose(columns: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct columns, their counts and minimum doc ids, and all doc ids by column."""
    order = np.argsort(columns)
    columns, doc_ids = columns[order], doc_ids[order]
    bounds = ragged.run_bounds(columns)
    return (
        columns[bounds[:-1]],
        np.diff(bounds),
        np.minimum.reduceat(doc_ids, bounds[:-1]),
        doc_ids,
    )


def _partition_into_blocks(
    shingles: np.ndarray, doc_ids: np.ndarray, common: np.ndarray, n_blocks: int
) -> pa.RecordBatch:
    columns = shingles.astype(np.uint32) | _UNCOMMON_FLAG
    partition_keys = shingles >> np.uint64(32)
    if len(common):
        indices = np.searchsorted(common[:-1], shingles.view(np.int64))
        hits = np.flatnonzero(common[indices] == shingles.view(np.int64))
        columns[hits], partition_keys[hits] = indices[hits], mix64(
            doc_ids[hits].view(np.uint64)
        )
    blocks = (partition_keys % np.uint64(n_blocks)).astype(np.min_scalar_type(n_blocks))
    order = np.argsort(blocks, kind="stable")
    blocks, doc_ids = blocks[order], doc_ids[order]
    block_bounds = ragged.run_bounds(blocks)
    row_bounds = ragged.run_bounds(blocks, doc_ids)
    block_row_bounds = np.searchsorted(row_bounds, block_bounds)
    return pa.record_batch(
        {
            "block": blocks[block_bounds[:-1]].astype(np.int32),
            "doc_ids": ragged.to_binary(doc_ids[row_bounds[:-1]], block_row_bounds),
            "counts": ragged.to_binary(
                np.diff(row_bounds).astype(np.int32), block_row_bounds
            ),
            "columns": ragged.to_binary(columns[order], block_bounds),
        }
    )
