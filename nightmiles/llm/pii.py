"""PII detection that uses validated formats as seeds and bootstraps more identifiers from context.

The words around each seed become context patterns such as ``call me _``. Patterns and the values
they match form a bipartite graph that is scored iteratively: a pattern's confidence is the fraction
of its values that are known identifiers, and the other values of a trusted pattern become known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightmiles.llm.corpus import store, select_texts
from nightmiles.session import materialize

# Seed regexes. The possessive quantifiers and leading assertions do not change the matches; they
# keep matching linear and avoid recursion on very long runs of letters or digits.
SEED_FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Candidate identifiers: alphanumeric runs joined by punctuation or, between digits, by spaces.
DISCOVERED_KIND = "id"
_CANDIDATE_TOKEN_PATTERN = (
    r"(?<![\p{L}0-9_@.%+-])(?=[\w.%+-]*?[0-9@])"
    r"[+@]?\w++(?:(?:[@.%+-]|(?<=[0-9])[ ()]{1,2}(?=[0-9]))\w++)*+"
)
KINDS = [*SEED_FORMATS, DISCOVERED_KIND]

_CONTEXT_WORD_PATTERN = r"\p{L}+|[:=#]"
_CONTEXT_CHARS = 64


def find_spans(
    docs: DataFrame, min_confidence: float = 0.6, iterations: int = 3
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``(kind, start, end, confidence)``.

    Offsets are in code points and end-exclusive. Spans are sorted in ``KINDS`` order, then by
    start. Seeds are the leftmost matches of each ``SEED_FORMATS`` regex that pass validation: IP
    octets up to 255, 16 to 19 card digits with a valid Luhn checksum, and 8 to 15 phone digits.
    They have confidence 1, and seeds of different kinds may overlap.

    Spans of kind ``id`` are tokens with an ``@`` or at least four digits that overlap no seed and
    match a context pattern scoring at least ``min_confidence`` after ``iterations`` rounds over the
    whole corpus. A value counts once per pattern, so duplicate documents add no evidence.

    A null or empty text has no spans. Duplicate rows each get their own result. Rows without an id
    are dropped, other columns are ignored, and empty input returns no rows.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    matches = store(_find_matches(docs), "identifier_matches")
    mentions = materialize(_extract_mentions(matches))
    trusted_patterns = _learn_trusted_patterns(mentions, min_confidence, iterations)
    span_keys = ["row_id", "kind", "start", "end"]
    seeds = mentions.filter("is_seed").select(
        *span_keys, F.lit(1.0).alias("confidence")
    )
    candidates = mentions.filter("NOT is_seed").select(
        *span_keys, F.explode("patterns").alias("pattern")
    )
    discovered = candidates.join(trusted_patterns, "pattern").groupBy(*span_keys)
    spans = seeds.unionByName(discovered.agg(F.max("confidence").alias("confidence")))
    sortable_span = F.struct(
        F.array_position(F.lit(KINDS), F.col("kind")),
        F.struct("kind", "start", "end", "confidence").alias("span"),
    )
    spans_by_row = spans.groupBy("row_id").agg(
        F.sort_array(F.collect_list(sortable_span)).span.alias("spans")
    )
    rows = matches.select("row_id", "doc_id").join(spans_by_row, "row_id", "left")
    return rows.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def summarize_spans(spans_df: DataFrame) -> DataFrame:
    """Flatten the output of ``find_spans`` into summary columns.

    Returns a count per seed kind, all ``spans`` as comma-separated ``kind:start:end`` entries, and
    ``base_sha256``, the digest of just the seed spans in the same format.
    """

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    seeds = F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)
    return spans_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SEED_FORMATS),
        F.sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _find_matches(docs: DataFrame) -> DataFrame:
    """Find each row's matches for every format, along with their context patterns.

    ``step`` is the distance from the end of the previous match of that kind to the end of this one.
    """
    formats = {**SEED_FORMATS, DISCOVERED_KIND: _CANDIDATE_TOKEN_PATTERN}
    searches = F.array(
        *(
            F.struct(
                F.lit(kind).alias("kind"),
                F.regexp_extract_all("text", F.lit(pattern), 0).alias("found"),
                F.split("text", pattern).alias("gaps"),
            )
            for kind, pattern in formats.items()
        )
    )

    def build_matches(search: Column) -> Column:
        return F.transform(
            search.found,
            lambda value, i: F.struct(
                search.kind.alias("kind"),
                i.alias("number"),
                value.alias("value"),
                (F.length(search.gaps[i]) + F.length(value)).alias("step"),
                _context_patterns(search.gaps[i], search.gaps[i + 1]).alias("patterns"),
            ),
        )

    matches = F.when(
        F.col("text").rlike("[0-9@]"), F.flatten(F.transform(searches, build_matches))
    )
    row_id = F.monotonically_increasing_id().alias("row_id")
    return select_texts(docs).select(row_id, "doc_id", matches.alias("matches"))


def _context_patterns(before: Column, after: Column) -> Column:
    """Build one- and two-word context patterns from the text before and after a value."""
    left_words, right_words = (
        F.regexp_extract_all(F.lower(context), F.lit(_CONTEXT_WORD_PATTERN), 0)
        for context in (
            F.right(before, F.lit(_CONTEXT_CHARS)),
            F.left(after, F.lit(_CONTEXT_CHARS)),
        )
    )
    second_last, last = (
        F.concat(F.try_element_at(left_words, F.lit(i)), F.lit(" ")) for i in (-2, -1)
    )
    following = F.concat(F.lit(" "), F.get(right_words, 0))
    slot = F.lit("_")
    pattern_parts = [
        (last, slot),
        (second_last, last, slot),
        (last, slot, following),
        (slot, following),
    ]
    return F.array_compact(F.array(*(F.concat(*parts) for parts in pattern_parts)))


def _passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        weighted = F.substring(digits, -position, 1).cast("int") * (2 - position % 2)
        return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit) % 10
        == 0
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets_in_range = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        F.when(kind == "ip", octets_in_range)
        .when(
            kind == "card",
            F.when(F.length(digits).between(16, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(kind == DISCOVERED_KIND, (F.length(digits) >= 4) | value.contains("@"))
        .otherwise(True)
    )


def _extract_mentions(matches: DataFrame) -> DataFrame:
    """Return valid seeds and the candidate tokens that overlap no seed, with their offsets."""
    rows = matches.select("row_id", F.inline("matches")).repartition("row_id")
    cumulative_window = Window.partitionBy("row_id", "kind").orderBy("number")
    rows = rows.withColumn("end", F.sum("step").over(cumulative_window))
    rows = rows.filter(_is_valid(F.col("kind"), F.col("value"))).withColumns(
        {
            "start": F.col("end") - F.length("value"),
            "is_seed": F.col("kind") != DISCOVERED_KIND,
        }
    )
    doc_window = Window.partitionBy("row_id")
    max_seed_end = F.max(F.when(F.col("is_seed"), F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(F.col("is_seed"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    rows = rows.withColumn(
        "on_seed", (max_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    )
    return rows.filter("is_seed OR on_seed IS NOT TRUE").select(
        "row_id", "kind", "start", "end", "is_seed", "value", "patterns"
    )


def _learn_trusted_patterns(
    mentions: DataFrame, min_confidence: float, iterations: int
) -> DataFrame:
    """Return ``(pattern, confidence)`` for context patterns that reach ``min_confidence``.

    Confidence is ``sum(score) / (count + 1)`` over a pattern's values, so a single observation is
    never enough. A new value takes the confidence of its best pattern as its score, and does not
    contribute to that pattern's support. Both sides of every join are materialized, which lets
    Spark split the skewed partition of a very common pattern or value.
    """
    edges = materialize(
        mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    )
    known_values = (
        mentions.filter("is_seed")
        .selectExpr("value", "1D AS score", "'' AS source")
        .distinct()
    )
    for remaining in reversed(range(iterations)):
        known_values = materialize(known_values)
        support = F.when(F.col("source") != F.col("pattern"), F.col("score"))
        scored = edges.join(known_values, "value", "left").groupBy("pattern")
        scored = scored.agg((F.sum(support) / (F.count("*") + 1)).alias("confidence"))
        scored = scored.withColumn("confidence", F.round("confidence", 9))
        trusted_patterns = materialize(
            scored.filter(F.col("confidence") >= min_confidence)
        )
        if not remaining or trusted_patterns.isEmpty():
            break
        new_scores = edges.join(trusted_patterns, "pattern").select(
            "value", "confidence", "pattern"
        )
        best = F.max(F.struct("score", "source")).alias("best")
        known_values = (
            known_values.union(new_scores)
            .groupBy("value")
            .agg(best)
            .select("value", "best.*")
        )
    return trusted_patterns
