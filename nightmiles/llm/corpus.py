"""Text table schemas and DataFrame helpers shared by the operators."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightmiles.operators.key_bitmap import KeyBloomFilter
from nightmiles.session import materialize, scoped_settings, new_work_dir
from nightmiles.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def select_texts(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id and text, dropping rows with a null id and treating null text as empty."""
    return df.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias(id_column),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def limit_batch_size(df: DataFrame) -> AbstractContextManager:
    """Cap Arrow batches at 4 MiB within the block to avoid sending whole row groups to Python."""
    conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
    return scoped_settings(df.sparkSession, conf)


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as compressed Parquet in shared storage and read it back.

    Unlike a checkpoint, this supports column pruning, so it suits wide rows.
    """
    spark = df.sparkSession
    output_dir = new_work_dir(spark, name)
    writer = df.write.option("parquet.compression.codec.zstd.level", 1)
    with limit_batch_size(df):
        writer.parquet(output_dir, compression="zstd")
    return spark.read.schema(df.schema).parquet(output_dir)


def drop_documents(docs: DataFrame, ids_to_drop: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or in ``ids_to_drop``, preserving all columns."""
    return apply_keep_decisions(
        docs, ids_to_drop.select("doc_id", F.lit(False).alias("kept"))
    )


def apply_keep_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return all rows of ``docs`` that have no decision, plus one row per id marked ``kept``.

    An id with conflicting decisions is kept. A Bloom filter limits the shuffle to rows that may
    have a decision.
    """
    with limit_batch_size(decisions):
        decisions = materialize(
            decisions.groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
        )
    bloom_filter = KeyBloomFilter(decisions.select("doc_id"))
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    candidates = bloom_filter.matching(rows).join(decisions, "doc_id", "left")
    row_number = F.expr("row_number() OVER (PARTITION BY doc_id ORDER BY row.text)")
    retained = candidates.withColumn("copy", row_number).filter(
        "kept IS NULL OR kept AND copy = 1"
    )
    return bloom_filter.others(rows).select("row.*").union(retained.select("row.*"))
