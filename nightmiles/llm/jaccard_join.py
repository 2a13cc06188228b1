"""Near-duplicate detection by Jaccard similarity of word shingles, as a blocked sparse product.

Given the document-shingle incidence matrix ``A``, ``A @ A.T`` holds all intersection sizes. It is
computed only for candidate pairs, with no false negatives:

1. Documents with identical shingle sets are deduplicated into one weighted row of ``A``.
2. ``A`` is partitioned into column blocks to compute each column's document frequency and its
   anchor, the first document that contains it.
3. Prefix filtering: two linked rows share most of their columns, so their prefixes of rarest
   columns overlap. A row is assigned to the row block of each anchor in its prefix. Most rows have
   no shared prefix column and are filtered out here.
4. Row blocks are split into tiles of bounded size. Each task multiplies two tiles and discards
   pairs whose overlap is below the minimum required for their sizes.

Pairs exist only inside a tile product, which returns a spanning forest and each row's link count.
Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightmiles.llm import incidence
from nightmiles.llm.components import label_connected_components
from nightmiles.llm.corpus import (
    apply_keep_decisions,
    limit_batch_size,
    store,
    select_texts,
)
from nightmiles.llm.tile_product import (
    LINKS_SCHEMA,
    SETTLED_SCHEMA,
    multiply_tiles,
    settle_tile,
)
from nightmiles.operators.key_bitmap import KeyBloomFilter
from nightmiles.session import materialize, get_shuffle_partitions

_COLUMN_BLOCK_ENTRIES = 1 << 21
_MIN_COLUMN_BLOCKS = 64
_TILE_ENTRIES = 1 << 19
_N_PIVOTS = 16
_MAX_COMMON_COLUMNS = 1 << 21


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets are at least ``min_percent`` similar.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``width``
    words is a single shingle. A null or blank text has an empty set and no links. Rows are compared
    by text only: duplicate rows each get a result and link to each other. Rows without an id are
    dropped, other columns are ignored, and empty input returns an empty result.

    ``tile_rows`` and ``common_count`` affect performance only. A tile has at most about
    ``tile_rows`` rows, and a shingle found in at least ``common_count`` documents is spread across
    all column blocks.
    """

    width: int = 5
    min_percent: int = 80
    tile_rows: int = 512
    common_count: int = 1000

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")

    def link(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, component_size`` for each row.

        A component is identified by its smallest document id. ``count_links`` adds ``n_links``,
        which requires multiplying every pair of tiles in a near-duplicate group. Without it, rows
        already known to be connected are not compared, so the cost is linear in the group size.
        """
        texts = select_texts(docs)
        summarize = partial(incidence.summaries, self.width)
        with limit_batch_size(texts):
            summaries = materialize(
                texts.mapInArrow(summarize, incidence.SUMMARY_SCHEMA)
            )
        sets, repeats = (
            summaries.select(F.inline(name)) for name in ("sets", "repeats")
        )
        rows = sets.filter("size > 0").groupBy("digest", "size")
        rows = rows.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("weight"))
        rows = materialize(rows.withColumn("node", F.monotonically_increasing_id()))
        # Tiles compared only with themselves are not replicated, so smaller tiles are cheaper.
        tile_rows = self.tile_rows if count_links else math.ceil(self.tile_rows / 4)
        with limit_batch_size(texts):
            members = self._row_blocks(
                rows, self._shared_columns(texts, sets, repeats), tile_rows
            )
        members = self._with_shingles(members, texts).withColumn(
            "tile", _tile_index("n_tiles")
        )
        if count_links:
            links = materialize(
                self._multiply(members.withColumn("n_open", F.col("n_tiles")))
            )
            link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
            n_links = F.zeroifnull("n_links") + F.col("weight") - 1
            rows = rows.join(link_counts, "node", "left").withColumn("n_links", n_links)
        else:
            links = self._spanning_links(members)
        return _expand_to_documents(sets, rows, label_connected_components(links))

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the full row with the smallest id in each component."""
        duplicates = self.link(docs, count_links=False).filter("component_size > 1")
        return apply_keep_decisions(
            docs, duplicates.selectExpr("doc_id", "doc_id = component_id AS kept")
        )

    def _shared_columns(
        self, texts: DataFrame, sets: DataFrame, repeats: DataFrame
    ) -> DataFrame:
        """Count each document's shared columns as ``n``, by frequency ``level`` and ``anchor``.

        Columns that collide within a block are counted as one. This can only overestimate their
        frequency, and any column ordering is correct as long as all rows use the same one.
        """
        (n_entries,) = sets.selectExpr("coalesce(sum(size), 0)").first()
        n_blocks = max(math.ceil(n_entries / _COLUMN_BLOCK_ENTRIES), _MIN_COLUMN_BLOCKS)
        common = repeats.groupBy("shingle").agg(F.sum("n").alias("n"), F.min("anchor"))
        # This threshold limits the broadcast to at most _MAX_COMMON_COLUMNS shingles.
        common = common.filter(
            F.col("n") >= max(self.common_count, n_entries / _MAX_COMMON_COLUMNS)
        )
        common = texts.sparkSession.sparkContext.broadcast(
            [
                column.to_numpy()
                for column in common.toArrow().sort_by("shingle").columns
            ]
        )

        build_blocks = partial(incidence.column_blocks, self.width, common, n_blocks)
        # Hash partitioning so few large blocks would cause skew and leave some tasks empty.
        n_partitions = max(
            get_shuffle_partitions(texts.sparkSession), _MIN_COLUMN_BLOCKS
        )
        blocks = texts.mapInArrow(build_blocks, incidence.BLOCK_SCHEMA).repartitionById(
            n_partitions, "block"
        )
        block_counts = blocks.groupBy("block").applyInArrow(
            lambda block: incidence.count_shared_columns(block, common),
            incidence.SHARED_SCHEMA,
        )
        per_document = block_counts.repartition("doc_id").groupBy(
            "doc_id", "level", "anchor"
        )
        return per_document.agg(F.sum("n").alias("n"))

    def _row_blocks(
        self, rows: DataFrame, shared_counts: DataFrame, tile_rows: int
    ) -> DataFrame:
        """Return the members of each block with at least two rows, plus the block's ``n_tiles``.

        With columns in ascending frequency order, the suffix starting at two linked rows' first
        shared column covers at least ``min_percent`` of each row. ``earlier`` lists a row's blocks
        with smaller anchors, so each pair is counted only in the first block it shares.
        """
        doc_window = Window.partitionBy("doc_id")
        suffix_size = F.sum("n").over(
            doc_window.orderBy(F.desc("level"), F.desc("anchor"))
        )
        prefixes = shared_counts.withColumn("from_here_on", suffix_size).join(
            rows, "doc_id"
        )
        prefixes = prefixes.filter(
            100 * F.col("from_here_on") >= self.min_percent * F.col("size")
        )
        anchors = F.sort_array(F.collect_set("anchor")).alias("anchors")
        members = prefixes.groupBy(rows.columns).agg(anchors)
        members = members.select(
            "*", F.posexplode("anchors").alias("n_earlier", "anchor")
        )
        members = members.withColumn(
            "earlier", F.slice("anchors", 1, F.col("n_earlier"))
        )
        members = materialize(members.drop("anchors", "n_earlier"))
        # Use the smallest node in each hash bucket as a pivot.
        node = F.col("node")
        pivot_bucket = F.pmod(F.hash("node"), F.lit(_N_PIVOTS))
        pivots = F.array(
            *(F.min(F.when(pivot_bucket == i, node)) for i in range(_N_PIVOTS))
        )
        blocks = members.groupBy("anchor").agg(
            F.count("*").alias("n_rows"),
            _tile_count(F.col("size"), tile_rows).alias("n_tiles"),
            F.array_compact(pivots).alias("pivots"),
        )
        members = members.join(materialize(blocks.filter("n_rows > 1")), "anchor")
        members = members.withColumn("is_pivot", F.array_contains("pivots", node))
        return materialize(members.drop("n_rows", "pivots"))

    def _with_shingles(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        candidates = KeyBloomFilter(members.select("doc_id")).matching(texts)
        sets = candidates.mapInArrow(
            partial(incidence.whole_rows, self.width), incidence.ROW_SCHEMA
        )
        return members.join(
            sets.dropDuplicates(["doc_id", "digest"]), ["doc_id", "digest"]
        )

    def _spanning_links(self, members: DataFrame) -> DataFrame:
        """Return a subset of links that preserves the connected components.

        Each tile is first compared only with itself and its block's pivots. Rows connected to the
        lead pivot are marked as settled and need no further comparison with each other. The
        remaining rows are assigned to new tiles.
        """
        all_tiles = F.sequence(F.lit(0), F.col("n_tiles") - 1)
        own_tile = F.col("tile")
        target_tile = F.explode(
            F.when(F.col("is_pivot"), all_tiles).otherwise(F.array(own_tile))
        )
        tiles = members.withColumn("visited", target_tile).select(
            *("anchor", "visited", "node", "is_pivot", "shingles"),
            F.expr("n_tiles > 1 AND visited = tile AS may_meet_others"),
        )
        tile_links = tiles.groupBy("anchor", "visited").applyInArrow(
            _bind_threshold(settle_tile, self.min_percent), SETTLED_SCHEMA
        )
        tile_links = store(tile_links, "tile_links")
        candidates = tile_links.filter("shingles IS NOT NULL")
        size = F.length("shingles") / 8
        blocks = candidates.groupBy("anchor").agg(
            _tile_count(F.when(~F.col("is_settled"), size), self.tile_rows).alias(
                "n_open"
            ),
            _tile_count(F.when(F.col("is_settled"), size), self.tile_rows).alias(
                "n_settled"
            ),
        )
        tile = F.when(F.col("is_settled"), F.col("n_open") + _tile_index("n_settled"))
        candidates = candidates.join(
            materialize(blocks.filter("n_open > 0")), "anchor"
        ).withColumns(
            {
                "tile": tile.otherwise(_tile_index("n_open")),
                "n_tiles": F.col("n_open") + F.col("n_settled"),
                "weight": F.lit(1),
                "earlier": F.array().cast("ARRAY<BIGINT>"),
            }
        )
        return tile_links.select("node", "other").union(
            self._multiply(candidates).drop("n_links")
        )

    def _multiply(self, rows: DataFrame) -> DataFrame:
        """Multiply each block's first ``n_open`` tiles by all ``n_tiles`` tiles in the block."""
        partners = F.expr("sequence(0, IF(tile < n_open, n_tiles, n_open) - 1)")
        rows = rows.withColumn("partner", F.explode(partners)).selectExpr(
            "anchor",
            "least(tile, partner) AS left_tile",
            "greatest(tile, partner) AS right_tile",
            *("tile", "node", "weight", "earlier", "shingles"),
        )
        return rows.groupBy("anchor", "left_tile", "right_tile").applyInArrow(
            _bind_threshold(multiply_tiles, self.min_percent), LINKS_SCHEMA
        )


def _bind_threshold(product_fn: Callable, min_percent: int) -> Callable:
    return lambda rows: product_fn(rows, min_percent)


def _tile_count(size: Column, tile_rows: int) -> Column:
    """Return the number of tiles a group needs, ignoring rows with a null ``size``."""
    return F.ceil(F.greatest(F.count(size) / tile_rows, F.sum(size) / _TILE_ENTRIES))


def _tile_index(n_tiles_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(n_tiles_col))


def _expand_to_documents(
    sets: DataFrame, rows: DataFrame, labels: DataFrame
) -> DataFrame:
    """Label each component with its smallest id and join the results back to all documents."""
    linked = rows.join(labels, "node", "left").filter("label IS NOT NULL OR weight > 1")
    linked = materialize(linked.withColumn("label", F.coalesce("label", "node")))
    components = linked.groupBy("label").agg(
        F.min("doc_id").alias("component_id"), F.sum("weight").alias("component_size")
    )
    labeled = linked.drop("doc_id", "size").join(materialize(components), "label")
    return sets.join(labeled, "digest", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(component_size, 1) AS component_size",
        *(["zeroifnull(n_links) AS n_links"] if "n_links" in rows.columns else []),
    )
