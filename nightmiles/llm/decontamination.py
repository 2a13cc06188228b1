"""Detect benchmark items in training documents with a size-partitioned MinHash containment search.

A short item and a long document have near-zero Jaccard similarity, even if the document contains
the item. Items are therefore partitioned by size, and for each partition documents are split into
windows with no more shingles than its items have. A window and an item that share a MinHash form a
candidate pair, which is then verified against all shingles of the document.

An item's minimum-hash shingle occurs in the document with probability equal to its containment
``c``, and is then the minimum of its window at least half of the time. The false negative rate is
therefore below ``(1 - c / 2) ** n_hashes``, regardless of shingle positions and document length:
with the defaults, under five in a million at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nightmiles.llm import ragged, shingles
from nightmiles.llm.corpus import drop_documents, limit_batch_size, select_texts
from nightmiles.operators.key_bitmap import KeyBloomFilter
from nightmiles.session import materialize

_MATCHES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "item_id": pa.int64(), "containment": pa.float64()}
)
_MAX_WINDOW_SIZE = 256
_PREFILTER_BITS = 23
_CHUNK_BYTES = 1 << 20


class _Index(NamedTuple):
    """Index of the items in one block that share a shingle width, with their shingle ``sets``.

    ``signature`` lists the shingles that produce the items' MinHashes, and ``owners`` holds the
    item index for each of them.
    """

    item_ids: np.ndarray
    sets: np.ndarray
    bounds: np.ndarray
    signature: np.ndarray
    owners: np.ndarray


# A slot packs an item's window size above the low bits of one of its MinHashes.
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(["block", "width"], pa.int64())
    | dict.fromkeys([*_Index._fields, "slots"], pa.list_(pa.int64()))
)


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    n_hashes: int = 24,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Find documents that contain at least ``min_percent`` of a benchmark item's shingles.

    Returns ``doc_id, item_id, containment``. Shingles have ``width`` words, or all words of a
    shorter item. Case and ASCII punctuation are ignored. Executors index the items in blocks of
    about ``block_bytes`` of text, and only bounded-size prefilters are collected to the driver.
    Documents are scanned twice regardless of the number of blocks. A text is shuffled only to the
    blocks in which it has a candidate.

    Null texts and texts with no words never match. Duplicate items and documents each produce their
    own matches. Rows with a null id are dropped, other columns are ignored, and the result is empty
    if either input is empty.
    """
    texts = select_texts(docs)
    items = select_texts(items, "item_id")
    # Each hash function multiplies by an odd factor.
    factors = (
        shingles.mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    (n_bytes,) = items.selectExpr("coalesce(sum(octet_length(text) + 8), 1)").first()
    n_blocks = math.ceil(n_bytes / block_bytes)
    blocks = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    )
    indexes = materialize(
        blocks.groupBy("block").applyInArrow(
            lambda block: pa.Table.from_pylist(
                list(_build_indexes(block, width, factors)), _INDEX_SCHEMA
            ),
            from_arrow_schema(_INDEX_SCHEMA),
        )
    )
    routes = _route_to_blocks(
        texts, indexes, factors, max(n_bytes / n_blocks, _CHUNK_BYTES)
    )
    candidates = (
        KeyBloomFilter(routes.select("doc_id")).matching(texts).join(routes, "doc_id")
    )
    replicas = indexes.drop("slots").join(
        F.broadcast(routes.drop("doc_id").distinct()), "block"
    )
    # Both sides derive from routes, so re-alias their columns to avoid ambiguous references.
    candidates, replicas = (
        df.toDF(*df.columns).groupBy("block", "part") for df in (candidates, replicas)
    )
    return candidates.cogroup(replicas).applyInArrow(
        lambda left, right: pa.Table.from_batches(
            _verify_candidates(left, right, min_percent), _MATCHES_SCHEMA
        ),
        from_arrow_schema(_MATCHES_SCHEMA),
    )


def flag_documents(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, item count and maximum containment."""
    match_stats = matches.groupBy("doc_id").agg(
        F.count_distinct("item_id").alias("n_items"),
        F.max("containment").alias("containment"),
    )
    return (
        select_texts(docs)
        .join(match_stats, "doc_id", "left")
        .selectExpr(
            "doc_id", "n_items IS NOT NULL AS contaminated", "n_items", "containment"
        )
        .fillna(0)
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose id has a benchmark match, preserving all columns."""
    return drop_documents(docs, find_benchmark_matches(docs, items))


def _words(texts: pa.Array) -> ragged.Ragged:
    return shingles.word_hashes(pc.utf8_lower(texts), shingles.SPACE_AND_PUNCTUATION)


def _build_indexes(items: pa.Table, width: int, factors: np.ndarray) -> Iterator[dict]:
    """Yield one index per shingle width required by the items in a block."""
    words, word_bounds = _words(items["text"])
    widths = np.minimum(np.diff(word_bounds), width)
    for shingle_width in np.unique(widths[widths > 0]).tolist():
        item_indices = np.flatnonzero(widths == shingle_width)
        item_words = ragged.take_rows(words, word_bounds, item_indices)
        sets, bounds = shingles.sort_and_deduplicate(
            *shingles.shingle_hashes(*item_words, shingle_width)
        )
        sets = sets.view(np.int64)
        row_indices = ragged.row_numbers(bounds)
        window_sizes = np.minimum(
            1 << np.log2(np.diff(bounds)).astype(int), _MAX_WINDOW_SIZE
        )
        is_min_hash, slots = np.zeros(len(sets), bool), []
        for factor in factors:
            hashes = sets.astype(np.uint32) * factor
            min_hashes = np.minimum.reduceat(hashes, bounds[:-1])
            is_min_hash |= hashes == min_hashes[row_indices]
            slots.append(
                window_sizes << _PREFILTER_BITS | min_hashes % (1 << _PREFILTER_BITS)
            )
        order = np.flatnonzero(is_min_hash)[np.argsort(sets[is_min_hash])]
        yield {
            "block": items["block"][0].as_py(),
            "width": shingle_width,
            "item_ids": items["item_id"].to_numpy()[item_indices],
            "sets": sets,
            "bounds": bounds,
            "signature": sets[order],
            "owners": row_indices[order],
            "slots": np.concatenate(slots),
        }


def _build_prefilters(indexes: DataFrame) -> dict[int, dict[int, np.ndarray]]:
    """Build bitmaps of the items' MinHash low bits, by shingle width and ascending window size.

    A prefilter rejects most windows in one lookup. A saturated one yields more false positives, but
    never false negatives.
    """
    slots = indexes.select("width", F.explode("slots").alias("slot")).selectExpr(
        "width",
        f"shiftright(slot, {_PREFILTER_BITS}) AS span",
        f"shiftright(slot % {1 << _PREFILTER_BITS}, 6) AS word",
        "shiftleft(1L, int(slot % 64)) AS bits",
    )
    table = slots.groupBy("width", "span", "word").agg(F.bit_or("bits")).toArrow()
    widths, window_sizes, word_indices, bits = (
        column.to_numpy() for column in table.columns
    )
    prefilters = {width: {} for width in np.unique(widths).tolist()}
    for width, by_window_size in prefilters.items():
        for window_size in np.unique(window_sizes[widths == width]).tolist():
            mask = (widths == width) & (window_sizes == window_size)
            packed = np.zeros((1 << _PREFILTER_BITS) // 64, "<i8")
            packed[word_indices[mask]] = bits[mask]
            bitmap = np.unpackbits(packed.view(np.uint8), bitorder="little").view(bool)
            size = 1 << min(
                int(256 * np.count_nonzero(bitmap)).bit_length(), _PREFILTER_BITS
            )
            by_window_size[window_size] = bitmap.reshape(-1, size).any(axis=0)
    return prefilters


def _route_to_blocks(
    texts: DataFrame, indexes: DataFrame, factors: np.ndarray, partition_bytes: float
) -> DataFrame:
    """Return ``doc_id, block, part`` for each block in which a document has a candidate.

    Joining to blocks rather than items avoids a row explosion when a phrase occurs in most items.
    Each block's documents are hash-partitioned into parts of about ``partition_bytes`` of text.
    """
    prefilters = texts.sparkSession.sparkContext.broadcast(_build_prefilters(indexes))
    candidate_shingles = texts.mapInArrow(
        partial(_prefilter_shingles, prefilters, factors),
        "doc_id BIGINT, n_bytes INT, shingle BIGINT",
    )
    signatures = indexes.select(
        "block", F.explode(F.array_distinct("signature")).alias("shingle")
    )
    pairs = candidate_shingles.join(signatures.hint("merge"), "shingle").groupBy(
        "doc_id", "block"
    )
    with limit_batch_size(texts):
        pairs = materialize(pairs.agg(F.max("n_bytes").alias("n_bytes")))
    part_counts = pairs.groupBy("block").agg(
        F.ceil(F.sum("n_bytes") / partition_bytes).alias("n_parts")
    )
    part = F.pmod(F.xxhash64("doc_id"), "n_parts").alias("part")
    return pairs.join(F.broadcast(part_counts), "block").select("doc_id", "block", part)


def _prefilter_shingles(
    sieves: Broadcast, factors: np.ndarray, batches: ragged.Batches
) -> ragged.Batches:
    """Yield each document's distinct shingles that pass one of the prefilters in ``sieves``."""
    for chunk in ragged.chunk_batches(batches, "text", _CHUNK_BYTES):
        words = _words(chunk["text"])
        n_bytes = pc.binary_length(chunk["text"]).cast(pa.int32())
        keys = pa.record_batch({"doc_id": chunk["doc_id"], "n_bytes": n_bytes})
        for width, by_window_size in sieves.value.items():
            hashes, bounds = shingles.shingle_hashes(*words, width)
            positions = _prefilter_positions(by_window_size, factors, hashes)
            candidates, bounds = shingles.sort_and_deduplicate(
                hashes[positions], np.searchsorted(positions, bounds)
            )
            candidate_keys = keys.take(ragged.row_numbers(bounds))
            yield candidate_keys.append_column(
                "shingle", pa.array(candidates.view(np.int64))
            )


def _verify_candidates(
    docs: pa.Table, indexes: pa.Table, min_percent: int
) -> ragged.Batches:
    for chunk in ragged.chunk_batches(docs.to_batches(), "text", _CHUNK_BYTES):
        doc_ids = chunk["doc_id"].to_numpy()
        words = _words(chunk["text"])
        for row, width in enumerate(indexes["width"].to_pylist()):
            index = _Index(
                *(indexes[name][row].values.to_numpy() for name in _Index._fields)
            )
            hashes, bounds = shingles.shingle_hashes(*words, width)
            hashes = hashes.view(np.int64)
            for doc, items in _find_candidates(index, hashes, bounds):
                n_shared, sizes = _count_shared_shingles(
                    index, items, hashes[bounds[doc] : bounds[doc + 1]]
                )
                matches = np.flatnonzero(100 * n_shared >= min_percent * sizes)
                if len(matches):
                    yield pa.record_batch(
                        {
                            "doc_id": np.full(len(matches), doc_ids[doc]),
                            "item_id": index.item_ids[items[matches]],
                            "containment": n_shared[matches] / sizes[matches],
                        }
                    )


def _prefilter_positions(
    sieves: dict[int, np.ndarray], factors: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the sorted positions of shingles that produce a window MinHash passing a prefilter.

    Windows span document boundaries. A MinHash is attributed to the document that produced it.
    """
    padded = np.resize(
        hashes.astype(np.uint32), len(hashes) + -len(hashes) % _MAX_WINDOW_SIZE
    )
    is_candidate = np.zeros(len(padded), bool)
    for factor in factors:
        min_hashes = permuted = padded * factor
        for window_size, bitmap in sieves.items():
            while len(min_hashes) * window_size > len(padded):
                min_hashes = np.minimum(min_hashes[0::2], min_hashes[1::2])
            hits = np.flatnonzero(bitmap.take(min_hashes & (len(bitmap) - 1)))
            is_candidate[
                hits * window_size
                + permuted.reshape(-1, window_size)[hits].argmin(axis=1)
            ] = True
    return np.flatnonzero(is_candidate[: len(hashes)])


def _find_candidates(
    index: _Index, hashes: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each document that contains a signature shingle, along with its candidate items.

    A phrase may occur in most items and throughout the documents. Processing one document at a time
    and deduplicating its shingles bounds the candidate list by the size of the index.
    """
    entries = np.searchsorted(index.signature[:-1], hashes)
    positions = np.flatnonzero(index.signature[entries] == hashes)
    docs = np.searchsorted(bounds, positions, "right") - 1
    entries = entries[positions]
    for run_start, run_end in pairwise(ragged.run_bounds(docs)):
        starts = np.unique(entries[run_start:run_end])
        ends = np.searchsorted(index.signature, index.signature[starts], "right")
        yield docs[run_start], np.unique(
            index.owners[ragged.concat_ranges(starts, ends - starts)]
        )


def _count_shared_shingles(
    index: _Index, items: np.ndarray, doc_shingles: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each item's number of shingles found in ``doc_shingles`` and its shingle set size."""
    doc_shingles = np.sort(doc_shingles)
    item_shingles, bounds = ragged.take_rows(index.sets, index.bounds, items)
    is_shared = (
        doc_shingles[np.searchsorted(doc_shingles[:-1], item_shingles)] == item_shingles
    )
    return np.diff(ragged.bounds_from_lengths(is_shared)[bounds]), np.diff(bounds)
