import hashlib

import pytest

from nightmiles.llm import cross_checks, queries
from nightmiles.llm.exact_dedup import drop_duplicates, group_duplicates
from tests.llm.support import assert_matches_duckdb, make_documents_df
from tests.support import data_folder, collect_rows

LONG_TEXT = "long " * 400_000
EDGE_CASE_ROWS = [
    (1, "same"),
    (9, "same"),
    (5, "same"),
    (2, "Same"),
    (3, "same "),
    (4, None),
    (6, ""),
    (7, LONG_TEXT),
    (8, LONG_TEXT),
    (10, LONG_TEXT + "!"),
    (11, "twice"),
    (11, "twice"),
    (None, "same"),
]


def test_query_matches_sql(spark):
    data_dir = data_folder("sf0.01")
    result_df = queries.exact_duplicates(spark, data_dir)
    assert_matches_duckdb(result_df, cross_checks.EXACT_DUPLICATES_SQL, data_dir)


def test_edge_case_rows(spark):
    grouped_df = group_duplicates(make_documents_df(spark, EDGE_CASE_ROWS))
    assert collect_rows(grouped_df, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 1, 3, True),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 4, 2, True),
        (5, 1, 3, False),
        (6, 4, 2, False),
        (7, 7, 2, True),
        (8, 7, 2, False),
        (9, 1, 3, False),
        (10, 10, 1, True),
        (11, 11, 2, True),
        (11, 11, 2, True),
    ]
    assert (
        grouped_df.filter("doc_id = 4").first().text_sha256
        == hashlib.sha256().hexdigest()
    )


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_hash_collisions_are_resolved_by_byte_comparison(spark, keep, pick):
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 700}") for n in range(1500)]
    ids_by_text = {
        text: [doc_id for doc_id, other_text in rows if other_text == text]
        for _, text in rows
    }
    grouped_df = group_duplicates(make_documents_df(spark, rows), keep, hash_bytes=1)
    expected = [
        (doc_id, pick(ids_by_text[text]), len(ids_by_text[text]))
        for doc_id, text in rows
    ]
    assert collect_rows(grouped_df, "doc_id", "keep_id", "group_size") == expected


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_rows(deduped_df, "doc_id")] == [
        1,
        2,
        3,
        4,
        7,
        10,
        11,
    ]
    assert set(collect_rows(deduped_df, "kept", "row")) == {("extra", "extra")}


def test_empty_table(spark):
    assert group_duplicates(make_documents_df(spark, [])).count() == 0
    assert drop_duplicates(make_documents_df(spark, [])).count() == 0
