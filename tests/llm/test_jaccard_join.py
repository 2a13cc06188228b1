import re
from itertools import permutations
from random import Random

import pytest

from nightmiles.llm import cross_checks, queries
from nightmiles.llm.components import label_connected_components
from nightmiles.llm.jaccard_join import JaccardJoin
from tests.llm.support import assert_matches_duckdb, make_documents_df, random_words
from tests.support import data_folder, frame, collect_rows


def brute_force(rows, width, min_percent):
    def build_shingles(text):
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, 1))
        return {tuple(words[i : i + width]) for i in starts} - {()}

    shingles = {doc_id: build_shingles(text) for doc_id, text in rows}
    neighbors = {doc_id: [] for doc_id in shingles}
    for left, right in permutations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= min_percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            neighbors[left].append(right)
    components = {}
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += neighbors[doc_id]
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id], len(neighbors[doc_id]))
        for doc_id in shingles
    )


def generate_near_duplicates(seed):
    """Generate chains and clusters of edited texts near the Jaccard threshold, many sharing a passage."""
    rng, texts = Random(seed), []
    passage = random_words(rng, 40)
    for size in (1, 2, 3, 5, 8, 40, 90):
        cluster = [random_words(rng, rng.randint(3, 90)) + passage * rng.randint(0, 1)]
        while len(cluster) < size:
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 3)):
                index = rng.randrange(len(words))
                words[index : index + rng.randint(0, 1)] = random_words(rng, 1, 5)
            cluster.append(words)
        texts += cluster
    texts += [passage + random_words(rng, rng.randint(1, 12)) for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


def test_query_matches_sql(spark):
    data_dir = data_folder("sf0.01")
    result_df = queries.near_duplicates(spark, data_dir, count_links=False)
    assert_matches_duckdb(result_df, cross_checks.NEAR_DUPLICATES_SQL, data_dir)


def test_query_counts_links_by_default(spark, tmp_path):
    text = " ".join(random_words(Random(1), 50))
    rows = [(1, text), (2, text), (3, f"{text} more"), (4, "alone")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.near_duplicates(spark, str(tmp_path))
    assert collect_rows(result_df, "doc_id", "n_links") == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 0),
    ]


def test_link_counts_match_sql(spark):
    data_dir = data_folder("sf0.01")
    result_df = queries.near_duplicates(spark, data_dir, count_links=True)
    assert_matches_duckdb(result_df, cross_checks.LINK_COUNTS_SQL, data_dir)


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(5, 80, 6, 10), JaccardJoin(2, 55, 20, 30)],
    ids=str,
)
def test_links_and_components_match_brute_force(spark, join):
    rows = generate_near_duplicates(join.tile_rows)
    linked_df = join.link(make_documents_df(spark, rows)).drop("component_size")
    assert collect_rows(linked_df) == brute_force(rows, join.width, join.min_percent)


def test_skipping_connected_rows_preserves_components(spark):
    rows = generate_near_duplicates(3)
    linked_df = JaccardJoin(tile_rows=3).link(
        make_documents_df(spark, rows), count_links=False
    )
    assert collect_rows(linked_df.drop("component_size")) == [
        row[:3] for row in brute_force(rows, 5, 80)
    ]


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = " ".join(random_words(Random(4), 200_000, 10**9))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two Words"),
        (5, "two\x0bwords "),
        (6, "two words x"),
        (7, "a b c d e f g h"),
        (8, "a b c d e f g h i"),
        (9, "a b c d e f g"),
        (10, "É"),
        (11, "é"),
        (12, long_text),
        (13, long_text + " more"),
        (14, "twice"),
        (14, "twice"),
        (None, "twice"),
        (15, "x" * 100_000),
        (16, "x" * 100_001),
        (17, "a\0"),
        (18, "a"),
    ]
    docs_df = make_documents_df(spark, rows)
    assert collect_rows(JaccardJoin().link(docs_df)) == [
        (1, 0, 1, 1, 0),
        (2, 0, 2, 1, 0),
        (3, 0, 3, 1, 0),
        (4, 1, 4, 2, 1),
        (5, 1, 4, 2, 1),
        (6, 1, 6, 1, 0),
        (7, 4, 7, 2, 1),
        (8, 5, 7, 2, 1),
        (9, 3, 9, 1, 0),
        (10, 1, 10, 1, 0),
        (11, 1, 11, 1, 0),
        (12, 199_996, 12, 2, 1),
        (13, 199_997, 12, 2, 1),
        (14, 1, 14, 2, 1),
        (14, 1, 14, 2, 1),
        (15, 1, 15, 1, 0),
        (16, 1, 16, 1, 0),
        (17, 1, 17, 1, 0),
        (18, 1, 18, 1, 0),
    ]
    deduped_df = JaccardJoin().drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_rows(deduped_df, "doc_id")] == sorted(
        set(range(1, 19)) - {5, 8, 13}
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_words(spark, rows):
    assert JaccardJoin().link(make_documents_df(spark, rows)).count() == len(rows)


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(999, n) for n in range(100, 200)]
        + [(70, 70)]
    )
    labels = dict(
        collect_rows(
            label_connected_components(frame(spark, "node BIGINT, other BIGINT", edges))
        )
    )
    chain = dict.fromkeys(range(61), labels[0])
    star = dict.fromkeys(range(100, 200), labels[999])
    assert (
        labels == {**chain, **star, 999: labels[999], 70: 70}
        and labels[0] != labels[999]
    )


def test_last_ranked_hubs_merge_with_leaves_and_connected_hubs(spark):
    star_edges_df = spark.range(60_000).selectExpr(
        "id AS node", "1000000 + id % 3 AS other"
    )
    edges_df = star_edges_df.union(frame(spark, "node BIGINT, other BIGINT", [(0, 1)]))
    sizes_df = label_connected_components(edges_df).groupBy("label").count()
    assert collect_rows(sizes_df, "count") == [(20_001,), (40_002,)]
