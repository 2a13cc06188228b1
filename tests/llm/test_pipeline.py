import corpus_pipeline
from nightmiles.llm import queries
from nightmiles.llm.corpus import read_table, store
from tests.llm.support import with_conflicting_columns
from tests.support import data_folder, frame, collect_rows


def collect_doc_ids(df):
    return {doc_id for (doc_id,) in collect_rows(df, "doc_id")}


def test_pipeline_drops_documents_flagged_by_each_stage(spark, tmp_path):
    data_dir = data_folder("sf0.001")
    docs_df = read_table(spark, data_dir, "documents")
    text_by_id = dict(collect_rows(docs_df, "doc_id", "text"))
    expected_ids = collect_doc_ids(
        queries.toxicity_scores(spark, data_dir).filter("predicted = 0")
    )
    expected_ids = {
        min(n for n in expected_ids if text_by_id[n] == text_by_id[doc_id])
        for doc_id in expected_ids
    }
    docs_df.filter(docs_df.doc_id.isin(expected_ids)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_ids = collect_doc_ids(
        queries.near_duplicates(spark, str(tmp_path)).filter("doc_id = component_id")
    )
    expected_ids -= collect_doc_ids(
        queries.benchmark_contamination(spark, data_dir).filter("contaminated")
    )
    assert 0.6 * len(text_by_id) < len(expected_ids) < 0.9 * len(text_by_id)
    assert collect_doc_ids(corpus_pipeline.run(spark, data_dir)) == expected_ids


def run_stages(spark, rows):
    df = with_conflicting_columns(
        frame(spark, "doc_id BIGINT, text STRING, lang STRING", rows)
    )
    input_columns = df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == input_columns
        df = store(stage(spark, df, data_folder("sf0.001")), name)
    return df


def test_edge_case_rows_pass_through_all_stages(spark):
    long_text = " ".join(f"w{n}" for n in range(60_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "w1"),
        (3, "w1"),
        (4, long_text),
        (5, long_text + " w0"),
        (None, "w2"),
    ]
    packed_df = run_stages(spark, [(doc_id, text, None) for doc_id, text in rows])
    assert collect_rows(packed_df.filter("piece = 0"), "doc_id") == [(1,), (3,), (4,)]


def test_empty_table_passes_through_all_stages(spark):
    assert run_stages(spark, []).count() == 0
