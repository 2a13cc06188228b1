"""License detection by phrase matching and an exact containment join of blocks with templates.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A text block
ends at a blank line or at a line that ends a sentence, so hard-wrapped notices are not split.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightmiles.llm.corpus import store, select_texts

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_END_PATTERN = r"[.!?]\r?\n|\n[ \t\r]*\n"

# Maps each phrase to its label. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, text) pairs, where the text is the license name or a sentence from its standard notice.
TEMPLATES = (
    ("agpl-3.0", "GNU Affero General Public License, version 3"),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    ("mpl-2.0", "Mozilla Public License 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

Templates = Sequence[tuple[str, str]]


def find_matching_blocks(
    docs: DataFrame, templates: Templates = TEMPLATES, min_percent: int = 90
) -> DataFrame:
    """Find blocks containing at least ``min_percent`` of a template's distinct words, in any order.

    Returns ``doc_id``, the zero-based ``block`` and ``template`` indexes, the template's ``label``
    and the fraction of its words matched as ``containment``. See ``scan_licenses`` for edge cases.
    """
    scanned = _scan(docs, {}, templates)
    return _containment_join(scanned, templates, min_percent).drop("row_id")


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Templates = TEMPLATES,
    min_percent: int = 90,
) -> DataFrame:
    """Detect the licenses mentioned in each row. The text is read once and never shuffled.

    ``n_base`` counts phrase matches. ``first_word`` and ``last_word`` are the zero-based start
    positions of the first and last match among the ``n_words`` words. ``base_labels`` holds the
    phrase labels, and ``labels`` adds those from ``find_matching_blocks``; both are sorted and
    comma-separated. ``score`` is 1 if a phrase matches, otherwise the highest containment of any
    matching block, or 0 if nothing matches.

    A null or empty text has no words and no labels. Duplicate rows each get their own result. Rows
    without an id are dropped, other columns are ignored, and empty input returns no rows. A phrase
    or template without words matches nothing.
    """
    scanned = _scan(docs, phrases, templates)
    matches = _containment_join(scanned, templates, min_percent)
    matches_by_row = matches.groupBy("row_id").agg(
        F.collect_set("label").alias("matched"), F.max("containment").alias("best")
    )
    all_labels = F.concat("places.label", F.coalesce("matched", F.array()))
    return scanned.join(matches_by_row, "row_id", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        _format_labels(F.col("places.label")).alias("base_labels"),
        _format_labels(all_labels).alias("labels"),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce("best", F.lit(0.0)))
        .alias("score"),
    )


def extract_words(text: str) -> list[str]:
    """Split a phrase or template into words, lowercasing ASCII letters."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(WORD_PATTERN, text.translate(lowercase_table))


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _build_vocabulary(templates: Templates) -> list[str]:
    return sorted({word for _, text in templates for word in extract_words(text)})


def _scan(
    docs: DataFrame, phrases: Mapping[str, str], templates: Templates
) -> DataFrame:
    """Extract each text's phrase matches (``places``) and the template words in each block."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    blocks = F.transform(
        F.split(lowercased, BLOCK_END_PATTERN),
        lambda block: F.regexp_extract_all(block, F.lit(WORD_PATTERN), 0),
    )
    tokenized = select_texts(docs).select("doc_id", blocks.alias("blocks"))
    vocabulary = _build_vocabulary(templates)

    def filter_to_vocabulary(block: Column) -> Column:
        return F.array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

    empty_positions = F.array().cast("ARRAY<STRUCT<start: BIGINT, label: STRING>>")
    positions = [
        F.coalesce(_phrase_positions(words, label), empty_positions)
        for phrase, label in phrases.items()
        if (words := extract_words(phrase))
    ]
    scanned = tokenized.withColumn("words", F.flatten("blocks")).select(
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.concat(empty_positions, *positions).alias("places"),
        F.transform("blocks", filter_to_vocabulary).alias("blocks"),
    )
    return store(scanned, "license_words")


def _phrase_positions(phrase: list[str], label: str) -> Column:
    """Find where ``phrase`` starts in ``words``; null if its first word is absent, as is common."""
    starts = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1),
        lambda start: F.slice("words", start + 1, len(phrase)) == F.lit(phrase),
    )
    positions = F.transform(
        starts,
        lambda start: F.struct(
            start.cast("long").alias("start"), F.lit(label).alias("label")
        ),
    )
    return F.when(F.array_contains("words", phrase[0]), positions)


def _sort_words_by_frequency(blocks: DataFrame, templates: Templates) -> list[str]:
    """Sort template words by the number of corpus blocks containing them, most frequent first."""
    counts_df = blocks.select(F.explode("words").alias("word")).groupBy("word").count()
    counts = dict(counts_df.collect())
    return sorted(_build_vocabulary(templates), key=lambda word: -counts.get(word, 0))


def _containment_join(
    scanned: DataFrame, templates: Templates, min_percent: int
) -> DataFrame:
    """Join each block to the templates with which it shares at least ``needed`` words.

    Uses prefix filtering. Both sides encode their words as ranks, rarest first. If two lists share
    ``needed`` words, the first shared word is followed by at least ``needed - 1`` more in each, so
    only prefixes need to be joined. A template's prefix contains just its rarest words. The
    caller's template list bounds the amount of data collected and broadcast.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    entries = [
        dict(
            template=i,
            label=label,
            words=words,
            needed=math.ceil(min_percent * len(words) / 100),
        )
        for i, (label, text) in enumerate(templates)
        if (words := sorted(set(extract_words(text))))
    ]
    min_overlap = min((entry["needed"] for entry in entries), default=1)
    blocks = scanned.select(
        "row_id", "doc_id", F.posexplode("blocks").alias("block", "words")
    )
    word_order = F.from_json(
        F.lit(json.dumps(_sort_words_by_frequency(blocks, templates))), "ARRAY<STRING>"
    )
    ranks = F.sort_array(
        F.transform("words", lambda word: -F.array_position(word_order, word))
    )

    def get_prefix(column: str, required_overlap: Column | int) -> Column:
        return F.slice(
            column, 1, F.greatest(F.size(column) - required_overlap + 1, F.lit(0))
        )

    schema = (
        "ARRAY<STRUCT<template: INT, label: STRING, words: ARRAY<STRING>, needed: INT>>"
    )
    index = scanned.sparkSession.range(1, numPartitions=1)
    index = index.select(F.inline(F.from_json(F.lit(json.dumps(entries)), schema)))
    index = index.select("template", "label", "needed", ranks.alias("wanted"))
    index = index.withColumn("rank", F.explode(get_prefix("wanted", F.col("needed"))))

    probes = blocks.filter(F.size("words") >= min_overlap).withColumn("held", ranks)
    prefix_ranks = F.posexplode(get_prefix("held", min_overlap))
    probes = probes.select("*", prefix_ranks.alias("position", "rank"))
    length_filter = F.size("held") >= F.col("needed")
    position_filter = F.size("held") - F.col("position") >= F.col("needed")
    pairs = probes.join(F.broadcast(index), "rank").filter(
        length_filter & position_filter
    )
    pairs = pairs.withColumn("shared", F.array_intersect("wanted", "held"))
    # The join emits a pair once per shared prefix word. Deduplicate by keeping the first.
    verified = pairs.filter("size(shared) >= needed AND array_min(shared) = rank")
    containment = (F.size("shared") / F.size("wanted")).alias("containment")
    return verified.select(
        "row_id", "doc_id", "block", "template", "label", containment
    )
