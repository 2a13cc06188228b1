"""Tests for PII detection. All addresses, card numbers, phone numbers and accounts are synthetic."""

import hashlib
import re
from random import Random

from nightmiles.llm import pii, queries
from nightmiles.llm.corpus import read_table
from tests.llm.support import make_documents_df
from tests.support import data_folder, collect_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def seed_summary(text):
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
    ]
    return (
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def discover_ids(spark, texts, **kwargs):
    rows = pii.find_spans(
        make_documents_df(spark, list(enumerate(texts))), **kwargs
    ).collect()
    return sorted(
        texts[doc_id][s.start : s.end]
        for doc_id, spans in rows
        for s in spans
        if s.kind == "id"
    )


def test_query_seeds_match_reference_patterns(spark):
    data_dir = data_folder("sf0.01")
    rows = collect_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    actual = collect_rows(queries.personal_data(spark, data_dir).drop("spans"))
    assert actual == [(doc_id, *seed_summary(text)) for doc_id, text in rows]


def test_seeds_in_fuzzed_texts_match_reference_patterns(spark):
    rng = Random(2)
    fragments = ["a@b.c", "_d@e.f", "@", ".", " ", "-", "+", "😀", "x", "7", "\n"]
    fragments += ["256", "00000000000255"]
    fragments += [
        "1.2.3.4",
        "4111 1111-1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "(",
        "é",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 12)))) for n in range(1500)
    ]
    rows += [(1500, None), (1501, "a@b.c"), (1501, "a@b.c")]
    summary_df = pii.summarize_spans(
        pii.find_spans(make_documents_df(spark, [*rows, (None, "a@b.c")]))
    )
    assert collect_rows(summary_df.drop("spans")) == [
        (doc_id, *seed_summary(text)) for doc_id, text in rows
    ]


def test_long_repetitive_texts_do_not_overflow_or_hang(spark):
    prefixes = [
        "a" * 500_000,
        "1" * 500_000,
        "1 " * 250_000,
        "a." * 250_000,
        "@" * 500_000,
    ]
    rows = [(n, f"{prefix}\na@b.c") for n, prefix in enumerate(prefixes)]
    summary_df = pii.summarize_spans(
        pii.find_spans(make_documents_df(spark, [*rows, (9, "a@b.c " * 20_000)]))
    )
    assert collect_rows(summary_df.filter("doc_id < 9"), "spans") == [
        ("email:500001:500006",)
    ] * len(prefixes)
    assert summary_df.filter("doc_id = 9").first().n_email == 20_000


def test_patterns_bootstrapped_from_seeds_find_unseen_identifiers(spark):
    accounts = [f"AC-{7000 + n}" for n in range(8)]
    texts = [f"Please reach me: user{n}@example.com" for n in range(40)]
    texts += [f"Please reach me: {account}" for account in accounts]
    texts += [f"Signed in as {account}" for account in accounts] + [
        "Signed in as zq88123"
    ]
    texts += [f"It happened in {1900 + n}" for n in range(30)] + [
        "It happened in 10.0.0.1"
    ]
    assert discover_ids(spark, texts, iterations=1) == accounts
    assert discover_ids(spark, texts) == sorted([*accounts, *accounts, "zq88123"])


def test_duplicates_do_not_increase_pattern_support(spark):
    assert (
        discover_ids(spark, ["write to a@example.com"] * 50 + ["write to 20240101"])
        == []
    )


def test_empty_table(spark):
    assert (
        pii.summarize_spans(pii.find_spans(make_documents_df(spark, []))).count() == 0
    )
