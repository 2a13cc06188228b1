from random import Random

import pytest

from nightmiles.llm import cross_checks, queries
from nightmiles.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_documents,
)
from tests.llm.support import (
    assert_matches_duckdb,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import data_folder, frame, collect_rows


def make_items_df(spark, rows):
    return with_conflicting_columns(frame(spark, "item_id BIGINT, text STRING", rows))


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_query_matches_sql(spark):
    data_dir = data_folder("sf0.01")
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert_matches_duckdb(result_df, cross_checks.BENCHMARK_CONTAMINATION_SQL, data_dir)


@pytest.mark.parametrize("block_bytes", [16 << 20, 20_000])
def test_full_truncated_and_split_items_match_brute_force(spark, block_bytes):
    rng = Random(5)
    items = [
        random_words(rng, rng.choice([5, 6, 9, 14, 30, 70, 700])) for _ in range(60)
    ]
    docs = []
    for length in [0, 10, 300, 3000] * 60 + [200_000]:
        words = random_words(rng, length)
        item = rng.choice(items)
        item = item[: round(len(item) * rng.uniform(0.75, 1.1))]
        split_index = rng.choice([0, len(item) // 2])
        docs.append(
            item[: split_index + 4] * bool(split_index)
            + words
            + item[split_index:]
            + words[:5]
        )
    item_shingle_sets = list(map(shingles, items))
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, docs))
        for item_id, item_shingles in enumerate(item_shingle_sets)
        if 100 * len(item_shingles & doc_shingles) >= 80 * len(item_shingles)
    ]
    docs, items = (list(enumerate(map(" ".join, texts))) for texts in (docs, items))
    matches_df = find_benchmark_matches(
        make_documents_df(spark, docs),
        make_items_df(spark, items),
        block_bytes=block_bytes,
    )
    assert 100 < len(expected) < len(docs) and collect_rows(matches_df) == expected


def test_multiple_item_blocks_add_no_document_scans(spark):
    rng = Random(6)
    rows = [(n, " ".join(random_words(rng, 20))) for n in range(40)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = make_documents_df(spark, rows)
    docs_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    matches_df = find_benchmark_matches(
        docs_df, make_items_df(spark, rows), block_bytes=600
    )
    assert collect_rows(matches_df) == [(n, n, 1.0) for n, _ in rows]
    assert rows_read.value <= 2 * len(rows)


def test_edge_case_rows(spark):
    item = "a b c d e f g h i"
    items = [
        (1, item),
        (1, item),
        (2, "Short Élan"),
        (3, None),
        (4, "?!"),
        (None, "clean"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "x A, b; C d-e f g h"),
        (4, "a b c d e f g"),
        (5, "clean"),
    ]
    rows += [(6, "so SHORT élan!"), (6, "so SHORT élan!"), (None, item)]
    docs_df = make_documents_df(spark, rows)
    items = make_items_df(spark, items)
    assert collect_rows(
        flag_documents(docs_df, find_benchmark_matches(docs_df, items))
    ) == [
        (1, False, 0, 0.0),
        (2, False, 0, 0.0),
        (3, True, 1, 0.8),
        (4, False, 0, 0.0),
        (5, False, 0, 0.0),
        (6, True, 1, 1.0),
        (6, True, 1, 1.0),
    ]
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns and collect_rows(clean_df, "doc_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]


def test_hot_shingle_shared_by_all_items_and_repeated_in_document(spark):
    prefix = "which of the following is"
    items_df = make_items_df(spark, [(n, f"{prefix} w{n}") for n in range(20_000)])
    docs_df = make_documents_df(
        spark, [(1, f"{prefix} " * 100_000 + "w7"), (2, f"{prefix} clean")]
    )
    assert collect_rows(find_benchmark_matches(docs_df, items_df)) == [(1, 7, 1.0)]


def test_empty_tables(spark):
    assert (
        find_benchmark_matches(
            make_documents_df(spark, []), make_items_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a")]), make_items_df(spark, [])
        ).count()
        == 1
    )
