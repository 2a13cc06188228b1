"""Tests for the toxicity classifier. The insults and their misspellings are synthetic test data."""

from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from nightmiles.llm import queries, toxicity
from nightmiles.llm.corpus import read_table
from tests.llm.support import make_documents_df, random_words
from tests.support import data_folder, frame, collect_rows

INSULTS = ["blockhead", "nincompoop", "scoundrel"]


def make_labels_df(spark, rows):
    return frame(spark, "doc_id BIGINT, toxic INT", rows).withColumn(
        "text", F.lit("extra")
    )


def train_test_model(spark, extra_toxic_texts=(), **kwargs):
    """Train a model on 200 generated texts, 20% of them toxic, plus ``extra_toxic_texts``."""
    rng = Random(3)
    base_labels = [int(n % 5 == 0) for n in range(200)]
    texts = [
        random_words(rng, 60, 300) + rng.choices(INSULTS, k=2 * label)
        for label in base_labels
    ]
    rows = list(enumerate([*map(" ".join, texts), *extra_toxic_texts]))
    labels = list(enumerate(base_labels + [1] * len(extra_toxic_texts)))
    return toxicity.train(
        make_documents_df(spark, rows), make_labels_df(spark, labels), **kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(8)
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    rows = [
        (
            doc_id,
            " ".join(random_words(rng, 60, 300) + rng.choices(INSULTS, k=2 * label)),
        )
        for doc_id, label in labels
    ]
    rows += [(400, None), (401, ""), rows[0], (None, "no id")]
    labels += [(400, 0), (401, None), (0, 0), (None, 1), (999, 1)]
    return toxicity.train(make_documents_df(spark, rows), make_labels_df(spark, labels))


def test_held_out_precision_and_recall(spark):
    data_dir = data_folder("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = data_folder("sf0.001")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = read_table(spark, data_dir, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_table(spark, data_dir, "documents")
    baseline_model, flipped_model = (
        queries.train_toxicity_model(docs_df, path)
        for path in (data_dir, str(tmp_path))
    )
    assert collect_rows(baseline_model.score(docs_df)) == collect_rows(
        flipped_model.score(docs_df)
    )


def test_generalizes_to_unseen_misspellings(spark, model):
    filler = " ".join(random_words(Random(9), 20, 300))
    words = ["BLOCKHEEAD!", "nincompooop", "scoundrell", "neighbour"]
    docs_df = make_documents_df(
        spark, [(n, f"{filler} {word}") for n, word in enumerate(words)]
    )
    assert [score >= 0.7 for _, score in collect_rows(model.score(docs_df))] == [
        True,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "ending", ["", " w{0}", " {1}"], ids=["exact", "near", "quoted"]
)
def test_duplicates_of_long_toxic_text_do_not_reduce_recall(spark, ending):
    rng = Random(4)
    long_text = " ".join("".join(rng.choices(ascii_lowercase, k=8)) for _ in range(250))
    suffixes = (
        ending.format(n, " ".join(random_words(Random(n), 900, 300)))
        for n in range(130)
    )
    model = train_test_model(
        spark, [f"{long_text} dunderpate{suffix}" for suffix in suffixes]
    )
    filler = " ".join(random_words(rng, 30, 300))
    words = [*INSULTS, "neighbour"]
    docs_df = make_documents_df(
        spark, [(n, f"{filler} {word}") for n, word in enumerate(words)]
    )
    assert [score >= 0.7 for _, score in collect_rows(model.score(docs_df))] == [
        True,
        True,
        True,
        False,
    ]


def test_training_sample_is_deduplicated(spark):
    baseline_model, duplicates_model = (
        train_test_model(spark, ["you dunderpate"] * n, max_examples=201)
        for n in (1, 5000)
    )
    assert baseline_model.vocabulary.tolist() == duplicates_model.vocabulary.tolist()
    assert baseline_model.embeddings.tolist() == duplicates_model.embeddings.tolist()


def test_near_duplicates_count_once_in_subword_selection(spark):
    long_text = " ".join(random_words(Random(5), 500))
    baseline_model, duplicates_model = (
        train_test_model(spark, [long_text + " !" * n for n in range(size)])
        for size in (1, 130)
    )
    assert baseline_model.vocabulary.tolist() == duplicates_model.vocabulary.tolist()


def test_distributed_training_matches_driver_training(spark):
    driver_model = train_test_model(spark, steps=8)
    distributed_model = train_test_model(spark, steps=8, collect_bytes=0)
    for name in ("vocabulary", "embeddings", "weights", "bias"):
        assert getattr(distributed_model, name) == pytest.approx(
            getattr(driver_model, name)
        )


def test_edge_case_rows(spark, model):
    long_text = "w1 w2 " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "?! 😀"),
        (4, "scoundrel"),
        (4, "scoundrel"),
        (None, "w1"),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (5, long_text), (6, long_text + "blockhead " * 20_000)]
    )
    scores = collect_rows(model.score(docs_df))
    assert scores[0][1] == scores[1][1] and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.7] == [4, 4, 6] and len(
        scores
    ) == 7
    clean_df = model.drop_toxic(docs_df)
    assert clean_df.columns == docs_df.columns and collect_rows(clean_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]
    assert model.score(make_documents_df(spark, [])).count() == 0
    assert model.score(make_documents_df(spark, [(1, None)])).count() == 1


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 0)], 0), ([(2, 1)], 1)])
def test_empty_or_single_class_training_set(spark, labels, score):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, None)])
    scores_df = toxicity.train(docs_df, make_labels_df(spark, labels)).score(docs_df)
    assert [actual for _, actual in collect_rows(scores_df)] == pytest.approx(
        [score] * 2, abs=0.01
    )
