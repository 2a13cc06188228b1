"""Queries that run each operator on its full table in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightmiles.llm import (
    chat,
    decontamination,
    exact_dedup,
    html_extraction,
    licenses,
    packing,
    pii,
    token_files,
    toxicity,
)
from nightmiles.llm.corpus import read_table
from nightmiles.llm.jaccard_join import JaccardJoin
from nightmiles.llm.sample_pages import generate_sample_pages
from nightmiles.llm.tokenization import resolve_tokenizer_path
from nightmiles.session import new_work_dir

SEQUENCE_TOKENS = 2048


def is_held_out() -> Column:
    """Return a predicate on ``doc_id`` that selects the third of documents held out for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` with the labels in ``data_dir`` that are not held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train(docs, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those that reach the rejection threshold."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scores = train_toxicity_model(docs, data_dir).score(docs)
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, choosing the largest id as the one to keep."""
    return exact_dedup.group_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn, with all earlier turns as context."""
    return chat.build_prefix_examples(read_table(spark, data_dir, "conversations"))


def near_duplicates(
    spark: SparkSession, data_dir: str, count_links: bool = True
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity and, by default, count each document's links."""
    return JaccardJoin().link(read_table(spark, data_dir, "documents"), count_links)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    tree = html_extraction.train(generate_sample_pages(spark))
    extracted = html_extraction.extract(read_table(spark, data_dir, "pages"), tree)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def huffman_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as Huffman-coded token ids and return a manifest with checksums."""
    token_dir = output_dir or new_work_dir(spark, "huffman_token_files")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, token_dir, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return _with_checksum(token_files.read_token_files(spark, token_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document by phrase or template matching."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII spans, such as addresses, card numbers and phone numbers."""
    return pii.summarize_spans(pii.find_spans(read_table(spark, data_dir, "documents")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each chunk of ``docs`` a sequence and offset, replacing its ids with a checksum."""
    chunks = packing.tokenize_and_split(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS
    )
    return packing.pack(_with_checksum(chunks), SEQUENCE_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near match of a benchmark test item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_documents(
        docs, decontamination.find_benchmark_matches(docs, items)
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
