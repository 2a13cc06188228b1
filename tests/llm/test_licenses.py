import re
from random import Random

import pytest

from nightmiles.llm import licenses, queries
from nightmiles.llm.corpus import read_table
from tests.llm.support import make_documents_df, random_words
from tests.support import data_folder, collect_rows


def phrase_summary(text):
    words = licenses.extract_words(text or "")
    matches = [
        (start, label)
        for phrase, label in licenses.PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_query_phrases_match_brute_force(spark):
    data_dir = data_folder("sf0.01")
    rows = collect_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    actual = collect_rows(queries.license_scan(spark, data_dir).drop("labels", "score"))
    assert actual == [(doc_id, *phrase_summary(text)) for doc_id, text in rows]


def test_edge_case_rows(spark):
    wrapped_notice = (
        "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this "
        "software and associated\nfiles, to deal in the Software without restriction"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "x CC-BY! All rights.\n\nreserved é_cc by"),
        (4, "ccby écc by"),
        (5, wrapped_notice),
        *[(6, "Released under the MIT License.")] * 2,
        (7, "filler " * 300_000 + "general PUBLIC license"),
        (None, "cc by"),
        (8, "Under the bridge.\nMIT has a license."),
    ]
    assert collect_rows(licenses.scan_licenses(make_documents_df(spark, rows))) == [
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 0, 0, None, None, "", "", 0.0),
        (3, 9, 3, 1, 7, "cc-by,reserved", "cc-by,reserved", 1.0),
        (4, 3, 0, None, None, "", "", 0.0),
        (5, 26, 0, None, None, "", "mit", 23 / 24),
        (6, 5, 0, None, None, "", "mit", 1.0),
        (6, 5, 0, None, None, "", "mit", 1.0),
        (7, 300_003, 1, 300_000, 300_000, "gpl", "gpl", 1.0),
        (8, 7, 0, None, None, "", "", 0.0),
    ]


@pytest.mark.parametrize("min_percent", [50, 80, 100])
def test_candidate_filters_have_no_false_negatives(spark, min_percent):
    rng = Random(min_percent)

    def generate_sentence(max_words):
        return " ".join(random_words(rng, rng.randint(1, max_words), 25))

    templates = [(f"label{n}", generate_sentence(12)) for n in range(25)] + [
        ("wordless", "...")
    ]
    rows = [(n, ".\n".join(generate_sentence(30) for _ in range(3))) for n in range(80)]
    expected = [
        (
            doc_id,
            block_index,
            template_index,
            label,
            len(template_words & block_words) / len(template_words),
        )
        for doc_id, text in rows
        for block_index, block in enumerate(re.split(licenses.BLOCK_END_PATTERN, text))
        for template_index, (label, notice) in enumerate(templates)
        for template_words, block_words in [
            (set(licenses.extract_words(notice)), set(licenses.extract_words(block)))
        ]
        if template_words
        and 100 * len(template_words & block_words) >= min_percent * len(template_words)
    ]
    matches_df = licenses.find_matching_blocks(
        make_documents_df(spark, rows), templates, min_percent
    )
    assert expected and collect_rows(matches_df) == expected


def test_empty_table_and_no_templates(spark):
    assert licenses.scan_licenses(make_documents_df(spark, [])).count() == 0
    result_df = licenses.scan_licenses(
        make_documents_df(spark, [(1, "cc by")]), templates=[]
    )
    assert collect_rows(result_df, "labels") == [("cc-by",)]


def test_phrases_and_templates_without_words_match_nothing(spark):
    docs_df = make_documents_df(spark, [(1, "Free to use!"), (2, "--")])
    result_df = licenses.scan_licenses(
        docs_df, {"--": "dashes", "free to use": "free"}, [("blank", "")]
    )
    assert collect_rows(result_df, "doc_id", "labels") == [(1, "free"), (2, "")]
