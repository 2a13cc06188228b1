"""Read and write a corpus as Huffman-coded token ids, sorted by document id.

The output directory holds three Parquet tables, so it works on any storage Spark can write to:

``code``
    The code length of each token id in use. These lengths define the canonical Huffman code.
``frames``
    Batches of whole documents: their ids and lengths, the encoded ``bits``, the bit offset of every
    block of 512 tokens, and a checksum. A frame starts at a token ``offset`` within its ``shard``.
``shards``
    The number of tokens before each shard. Written last, so it also acts as a completion marker.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial
from posixpath import join

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightmiles.llm import ragged
from nightmiles.llm.corpus import store, select_texts
from nightmiles.llm.huffman import CanonicalCode, compute_code_lengths
from nightmiles.llm.tokenization import DocumentTokenizer
from nightmiles.operators.joins import lookup_join
from nightmiles.session import get_shuffle_partitions

_SCHEMAS = {
    "code": "id BIGINT, length INT",
    "frames": (
        "shard BIGINT, offset BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, "
        "doc_lengths ARRAY<BIGINT>, checkpoints ARRAY<BIGINT>, crc32 BIGINT, bits BINARY"
    ),
    "shards": "shard BIGINT, tokens_before BIGINT",
}
_SHARD_TOKENS = 1 << 27
# Frames are large rows, so the Parquet writer must check the row group size after every row.
_FRAME_FILE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = 18,
) -> None:
    """Tokenize each full text, append ``end_id`` and write to ``path``, which must be new.

    The Huffman code is optimal for the token frequencies of the whole corpus. Texts are tokenized
    once, and only the counts per token id and per shard are collected to the driver.

    A null or empty text is encoded as just ``end_id``. Duplicate rows are kept, and rows with the
    same ``doc_id`` are ordered by their serialized tokens. Rows with a null ``doc_id`` are dropped,
    other columns are ignored, and an empty input produces a directory that reads back as empty.
    """
    spark = docs.sparkSession
    tokenizer = DocumentTokenizer(spark, tokenizer_path, end_id)
    id_type = "<u2" if tokenizer.n_ids <= 1 << 16 else "<u4"

    def tokenize(batches: ragged.Batches) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, bounds in tokenizer.encode(batches):
            packed = ragged.to_binary(ids.astype(id_type), bounds)
            yield pa.record_batch({"doc_id": doc_ids, "ids": packed})

    tokens = store(
        select_texts(docs).mapInArrow(tokenize, "doc_id BIGINT, ids BINARY"),
        "token_ids",
    )
    counts = _count_ids(tokens, id_type, tokenizer.n_ids)
    lengths = compute_code_lengths(counts, max_code_bits)
    used_ids = np.flatnonzero(lengths)
    _write_small_table(
        spark,
        path,
        "code",
        {"id": used_ids, "length": lengths[used_ids].astype(np.int32)},
    )

    n_shards = max(
        math.ceil(counts.sum() / _SHARD_TOKENS), get_shuffle_partitions(spark)
    )
    sorted_df = tokens.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "ids"
    )
    frames = sorted_df.mapInArrow(
        partial(_encode_shard, lengths, id_type), _SCHEMAS["frames"]
    )
    frames.write.options(**_FRAME_FILE_OPTIONS).parquet(join(path, "frames"))

    sizes = (
        _read(spark, path, "frames").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    )
    sizes = sizes.toArrow().sort_by("shard")
    offsets = ragged.bounds_from_lengths(sizes["n"].to_numpy())[:-1]
    _write_small_table(
        spark, path, "shards", {"shard": sizes["shard"], "tokens_before": offsets}
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. A corrupt frame raises an error.
    """
    code_table = _read(spark, path, "code").toArrow()
    used_ids = code_table["id"].to_numpy()
    lengths = np.zeros(used_ids.max(initial=0) + 1, np.uint8)
    lengths[used_ids] = code_table["length"].to_numpy()
    frames = lookup_join(
        _read(spark, path, "frames"), _read(spark, path, "shards"), ["shard"]
    )
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return frames.mapInArrow(partial(_decode_frames, lengths), schema)


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[table]).parquet(join(path, table))


def _write_small_table(
    spark: SparkSession, path: str, table: str, columns: dict
) -> None:
    df = spark.createDataFrame(pa.table(columns), _SCHEMAS[table])
    df.coalesce(1).write.parquet(join(path, table))


def _count_ids(tokens: DataFrame, id_type: str, vocab_size: int) -> np.ndarray:
    def count_partition(batches: ragged.Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in ragged.chunk_batches(batches, "ids"):
            counts += np.bincount(
                ragged.from_binary(chunk["ids"], id_type)[0], minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id BIGINT, n BIGINT"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_shard(
    lengths: np.ndarray, id_type: str, batches: ragged.Batches
) -> Iterator[pa.RecordBatch]:
    code, offset = CanonicalCode(lengths), 0
    for chunk in ragged.chunk_batches(batches, "ids"):
        ids, bounds = ragged.from_binary(chunk["ids"], id_type)
        bits, checkpoints = code.encode(ids)
        frame = {
            "shard": TaskContext.get().partitionId(),
            "offset": offset,
            "n_tokens": len(ids),
            "doc_ids": chunk["doc_id"].to_numpy(),
            "doc_lengths": np.diff(bounds),
            "checkpoints": checkpoints,
            "crc32": zlib.crc32(bits),
            "bits": bits,
        }
        yield pa.RecordBatch.from_pylist([frame])
        offset += len(ids)


def _decode_frames(
    lengths: np.ndarray, batches: ragged.Batches
) -> Iterator[pa.RecordBatch]:
    code = CanonicalCode(lengths)
    for chunk in ragged.chunk_batches(batches, "bits"):
        for frame in chunk.to_pylist():
            if zlib.crc32(frame["bits"]) != frame["crc32"]:
                raise ValueError(
                    f"Shard {frame['shard']} is damaged at token {frame['offset']}"
                )
            ids = code.decode(
                frame["bits"], np.array(frame["checkpoints"]), frame["n_tokens"]
            )
            bounds = ragged.bounds_from_lengths(np.array(frame["doc_lengths"]))
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"],
                    "start": frame["tokens_before"] + frame["offset"] + bounds[:-1],
                    "n_tokens": frame["doc_lengths"],
                    "ids": ragged.to_binary(ids.astype("<u4", copy=False), bounds),
                }
            )
