"""Best-fit packing of tokenized documents into sequences, in bulk-synchronous steps.

Each step range-sorts the pending pieces and the gaps (free space in sequences) by size. Pieces of
similar length would compete for the same gap, so both lists are partitioned round-robin by rank
into lanes. Every lane gets a similar size distribution and its own gaps. Each lane then runs
best-fit decreasing, placing pieces longest first into the smallest gap that fits. The gaps are
updated, and unplaced pieces carry over to the next step, which reassigns the lanes.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightmiles.llm import ragged
from nightmiles.llm.corpus import store, select_texts
from nightmiles.llm.tokenization import DocumentTokenizer
from nightmiles.session import materialize

# Each row in a step is either a gap of ``size`` in sequence ``key``, or piece ``key`` of that size.
# A placed piece also has a ``sequence_id`` and ``room``, the free space there before placement.
_ENTRY_SCHEMA = pa.schema(
    {
        "is_gap": pa.bool_(),
        **dict.fromkeys(["key", "size", "sequence_id", "room"], pa.int64()),
    }
)
_ENTRY_DDL = "is_gap BOOLEAN, key BIGINT, size BIGINT, sequence_id BIGINT, room BIGINT"

# Number of low bits monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id, piece, start, length`` and the token ``ids`` as little-endian uint32 values.
    Every piece of a document except the first has exactly ``capacity`` tokens.

    A null or empty text yields a single one-token piece. Duplicate rows each yield their own
    pieces. Rows without an id are dropped, other columns are ignored, and empty input returns no
    pieces.
    """
    tokenizer = DocumentTokenizer(docs.sparkSession, tokenizer_path, end_id)

    def split_into_pieces(batches: ragged.Batches) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, bounds in tokenizer.encode(batches):
            n_pieces = -(-np.diff(bounds) // capacity)
            doc_idx = ragged.row_numbers(ragged.bounds_from_lengths(n_pieces))
            piece_idx = ragged.concat_ranges(0, n_pieces)
            piece_bounds = np.append(
                0, bounds[doc_idx + 1] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_bounds[:-1] - bounds[doc_idx],
                    "length": np.diff(piece_bounds),
                    "ids": ragged.to_binary(
                        token_ids.astype("<u4", copy=False), piece_bounds
                    ),
                }
            )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return select_texts(docs).mapInArrow(split_into_pieces, schema)


def pack(pieces: DataFrame, capacity: int, lane_size: int = 4096) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    A sequence's pieces are contiguous from offset 0 and total at most ``capacity``. Each step opens
    only a lower bound on the sequences the pending pieces need, and places most of those pieces. A
    task holds about ``lane_size`` entries at a time, regardless of skew in piece lengths.

    Duplicate rows are separate pieces, and ties are broken by input order. A null length counts as
    0; a negative length or one above ``capacity`` raises an error. Existing ``sequence_id`` and
    ``offset`` columns are replaced and all others are preserved. Empty input returns no rows.
    """
    row = F.struct(
        *(pieces[f"`{name}`"] for name in pieces.drop("sequence_id", "offset").columns)
    )
    size = F.coalesce(F.col("length").cast("long"), F.lit(0))
    keyed = pieces.select(F.monotonically_increasing_id(), size, row).toDF(
        "key", "size", "row"
    )
    keyed = store(keyed, "pieces")
    if not keyed.filter(~F.col("size").between(0, capacity)).isEmpty():
        raise ValueError(f"Piece lengths must lie between 0 and {capacity}")

    # Each full piece gets its own sequence. Odd sequence ids are reserved for these.
    full_pieces = keyed.filter(F.col("size") == capacity)
    placed = [
        full_pieces.selectExpr("row.*", "2 * key + 1 AS sequence_id", "0L AS offset")
    ]
    partial_pieces = keyed.filter(F.col("size") < capacity)
    if steps := list(_run_packing_steps(partial_pieces, capacity, lane_size)):
        placements = partial_pieces.join(reduce(DataFrame.union, steps), "key")
        placed.append(
            placements.select("row.*", "sequence_id", capacity - F.col("room"))
        )
    return reduce(DataFrame.union, placed)


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        placed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _run_packing_steps(
    pieces: DataFrame, capacity: int, lane_size: int
) -> Iterator[DataFrame]:
    """Yield each step's placements as ``key, sequence_id, room`` until all pieces are placed."""
    entries = pieces.selectExpr("false AS is_gap", "key", "size")
    n_opened = 0
    while True:
        n_entries, min_piece_size, n_tokens, n_long = entries.selectExpr(
            "count(*)",
            "min(size) FILTER (WHERE NOT is_gap)",
            "sum(size) FILTER (WHERE NOT is_gap)",
            f"count_if(NOT is_gap AND 2 * size > {capacity})",
        ).first()
        if min_piece_size is None:
            return
        # A new sequence is used only if no other gap in its lane fits, and is dropped if unused.
        n_new = max(math.ceil(n_tokens / capacity), n_long, 1)
        new_gaps = pieces.sparkSession.range(n_opened, n_opened + n_new)
        new_gaps = new_gaps.selectExpr("true", "2 * id", f"{capacity}L")
        n_opened += n_new
        usable = entries.filter(F.col("size") >= min_piece_size).union(new_gaps)
        lanes = _assign_lanes_round_robin(
            usable, math.ceil((n_entries + n_new) / lane_size)
        )
        packed = materialize(
            lanes.groupBy("lane").applyInArrow(_pack_best_fit, _ENTRY_DDL)
        )
        yield packed.filter("sequence_id IS NOT NULL").select(
            "key", "sequence_id", "room"
        )
        entries = packed.filter(f"sequence_id IS NULL AND size < {capacity}").select(
            entries.columns
        )


def _assign_lanes_round_robin(entries: DataFrame, n_lanes: int) -> DataFrame:
    """Rank pieces and gaps separately, largest first, and add ``lane`` as ``rank % n_lanes``."""
    sort_keys = ["is_gap", F.desc("size"), "key"]
    ordered = entries.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ordered = materialize(
        ordered.withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    counts = ordered.groupBy(partition_id, "is_gap").count().collect()
    partition_sizes = [0] * (max(partition for partition, _, _ in counts) + 1)
    for partition, _, count in counts:
        partition_sizes[partition] += count
    n_pieces = sum(count for _, is_gap, count in counts if not is_gap)
    partition_offsets = F.from_json(
        F.lit(str([0, *accumulate(partition_sizes)])), "ARRAY<BIGINT>"
    )
    rank = partition_offsets[partition_id] + F.col("position") % (1 << _ROW_BITS)
    rank -= F.when(F.col("is_gap"), n_pieces).otherwise(0)
    return ordered.select(*entries.columns, (rank % n_lanes).alias("lane"))


def _pack_best_fit(lane: pa.Table) -> pa.Table:
    """Pack a lane by best-fit decreasing. Return all pieces, placed or not, and remaining gaps."""
    entries = list(zip(*(lane[name].to_pylist() for name in ("is_gap", "size", "key"))))
    gaps = sorted((size, key) for is_gap, size, key in entries if is_gap)
    pieces = sorted(
        ((size, key) for is_gap, size, key in entries if not is_gap), reverse=True
    )
    rows = []
    for size, key in pieces:
        gap_idx = bisect_left(gaps, (size,))
        free_space, sequence_id = (
            gaps.pop(gap_idx) if gap_idx < len(gaps) else (None, None)
        )
        if free_space is not None:
            insort(gaps, (free_space - size, sequence_id))
        rows.append((False, key, size, sequence_id, free_space))
    rows += [
        (True, sequence_id, free_space, None, None)
        for free_space, sequence_id in gaps
        if free_space
    ]
    return pa.table(
        [list(column) for column in zip(*rows)] or [[]] * len(_ENTRY_SCHEMA),
        _ENTRY_SCHEMA,
    )
