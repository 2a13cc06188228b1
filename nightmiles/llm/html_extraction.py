"""Extract the main text of web pages by classifying text blocks with a decision tree.

Executors parse each page into text blocks. The features are the word count and link density of a
block and its two neighbours, plus three markup flags that are needed to distinguish a one-line
paragraph from a one-line ad. The tree is evaluated as a Spark expression, and no page is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from nightmiles.llm import decision_tree, ragged
from nightmiles.llm.html_blocks import BLOCK_SCHEMA, extract_text_blocks


def train(
    labelled_pages: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 6,
    min_leaf: int = 20,
) -> decision_tree.Tree:
    """Train a decision tree on pages with ``html`` and ``main_text`` (one line per block).

    Collects a hash-based sample of at most ``max_blocks`` blocks. A null ``main_text`` marks a page
    without an article, and empty input gives a tree that rejects every block.
    """

    def build_example(block: Column, index: Column) -> Column:
        return F.struct(
            F.xxhash64(block.text, index, "page").alias("draw"),
            F.array_contains("lines", block.text).alias("label"),
            *(
                value.alias(name)
                for name, value in _block_features(block, index).items()
            ),
        )

    lines = F.split(F.coalesce("main_text", F.lit("")), "\n").alias("lines")
    pages = _with_blocks(
        labelled_pages.select("html", lines, F.xxhash64("html").alias("page"))
    )
    examples = pages.select(F.inline(F.transform("blocks", build_example)))
    sample = examples.orderBy("draw").limit(max_blocks).drop("draw").toArrow()
    features = {name: sample[name].to_numpy() for name in sample.column_names}
    labels = features.pop("label")
    return decision_tree.fit_tree(features, labels, max_depth, min_leaf)


def extract(pages: DataFrame, tree: decision_tree.Tree) -> DataFrame:
    """Replace each row's ``html`` with its main ``text``: content blocks in order, one per line.

    Null or empty pages, and pages with no content blocks, produce an empty string. Malformed HTML
    is parsed on a best-effort basis. Each input row produces one output row, including duplicate
    and all-null rows. Other columns are preserved, except that an existing ``text`` column is
    replaced. Empty input gives an empty result.
    """
    passthrough_columns = (f"`{name}`" for name in pages.drop("html", "text").columns)
    row = F.struct(*passthrough_columns, F.lit("").alias("text")).alias("row")
    content = F.filter(
        "blocks",
        lambda block, i: decision_tree.predict(tree, _block_features(block, i)),
    )
    output_row = (
        F.col("row").withField("text", F.array_join(content.text, "\n")).alias("row")
    )
    return _with_blocks(pages.select(row, "html")).select(output_row).select("row.*")


def _block_features(block: Column, index: Column) -> dict[str, Column]:
    """Build the features for one element of ``blocks``, using zeros for a missing neighbour."""
    features = {name: block[name] for name in ("in_main", "in_furniture", "is_boxed")}
    neighbours = {
        "previous_": F.get("blocks", index - 1),
        "next_": F.get("blocks", index + 1),
    }
    for prefix, source in {"": block, **neighbours}.items():
        features |= {prefix + name: source[name] for name in ("words", "link_density")}
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }


def _with_blocks(pages: DataFrame) -> DataFrame:
    blocks_type = DataType.fromDDL(f"ARRAY<{BLOCK_SCHEMA}>")
    arrow_type = to_arrow_type(blocks_type)

    def parse_batches(batches: ragged.Batches) -> Iterator[pa.RecordBatch]:
        for chunk in ragged.chunk_batches(batches, "html"):
            blocks = [extract_text_blocks(html) for html in chunk["html"].to_pylist()]
            yield chunk.drop_columns("html").append_column(
                "blocks", pa.array(blocks, arrow_type)
            )

    schema = StructType(
        [*pages.drop("html").schema, StructField("blocks", blocks_type)]
    )
    return pages.withColumn("html", F.coalesce("html", F.lit(""))).mapInArrow(
        parse_batches, schema
    )
