"""Exact deduplication: group by a 128-bit content hash, then verify by comparing bytes."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightmiles.llm.corpus import apply_keep_decisions, store, select_texts
from nightmiles.operators.key_bitmap import KeyBloomFilter
from nightmiles.session import materialize, get_shuffle_partitions

KeepStrategy = Literal["smallest", "largest"]
_KEEP_ID_AGGREGATES = {"smallest": F.min, "largest": F.max}


def group_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", hash_bytes: int = 16
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row.

    Rows are duplicates if their texts are byte-identical, and ``keep`` selects which id to retain
    per group. The content hash is the first ``hash_bytes`` of the text's SHA-256. It is only used
    to find candidates, so a shorter hash is slower but gives the same result. A duplicated text is
    shuffled once per input partition, however often it occurs there. A Bloom filter lets unique
    texts skip that shuffle, but degrades beyond roughly ten million duplicate groups.

    Null text is treated as empty. Duplicate rows are each counted and each returned. Rows with a
    null id are dropped, other columns are ignored, and empty input gives an empty result.
    """
    hashed = select_texts(docs).withColumn("text_sha256", F.sha2("text", 256))
    hashed = hashed.withColumn(
        "digest", F.unhex(F.substring("text_sha256", 1, 2 * hash_bytes))
    )
    duplicate_filter = KeyBloomFilter(
        hashed.groupBy("digest").count().filter("count > 1").select("digest")
    )
    rows = duplicate_filter.mark(hashed, "repeated").select(
        "doc_id",
        "text_sha256",
        "digest",
        F.when(F.col("repeated"), F.col("text").cast("binary")).alias("body"),
        (F.spark_partition_id() % get_shuffle_partitions(docs.sparkSession)).alias(
            "salt"
        ),
    )
    rows = store(rows, "content_hashes")
    unique = rows.filter("body IS NULL").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "text_sha256"
    )
    verified = _group_by_bytes(rows.filter("body IS NOT NULL"), keep)
    return unique.unionByName(verified).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def drop_duplicates(docs: DataFrame, keep: KeepStrategy = "smallest") -> DataFrame:
    """Keep one row of ``docs`` per group from ``group_duplicates``, preserving all columns."""
    return apply_keep_decisions(
        docs, group_duplicates(docs, keep).filter("group_size > 1")
    )


def _group_by_bytes(candidates: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Group rows by their text bytes, aggregating first within each salt and then across salts.

    Rows are then joined back to their group on digest and salt. They carry their bytes into the
    join only if the digest has a hash collision.
    """
    agg_func = _KEEP_ID_AGGREGATES[keep]
    digest_window = Window.partitionBy("digest")
    text_window = Window.partitionBy("digest", "body")
    partial_groups = candidates.groupBy("digest", "body", "salt").agg(
        agg_func("doc_id").alias("keep_id"), F.count("*").alias("n")
    )
    has_collision = F.min("body").over(digest_window) != F.max("body").over(
        digest_window
    )
    groups = partial_groups.repartition("digest").select(
        "digest",
        "salt",
        agg_func("keep_id").over(text_window).alias("keep_id"),
        F.sum("n").over(text_window).alias("group_size"),
        F.when(has_collision, F.col("body")).alias("variant"),
    )
    groups = materialize(groups)
    collision_filter = KeyBloomFilter(
        groups.filter("variant IS NOT NULL").select("digest")
    )
    members = collision_filter.mark(candidates, "collides")
    members = members.withColumn("body", F.when(F.col("collides"), F.col("body")))
    matched = members.join(groups, ["digest", "salt"]).filter(
        "variant IS NULL OR variant = body"
    )
    return matched.select("doc_id", "keep_id", "group_size", "text_sha256")
