"""Tests for building chat training examples. All conversations are synthetic."""

import hashlib
from random import Random

from pyspark.sql import functions as F

from nightmiles.llm import chat
from nightmiles.llm.corpus import SCHEMAS
from tests.llm.support import with_conflicting_columns
from tests.support import frame, collect_rows


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        frame(spark, SCHEMAS["conversations"], rows)
    ).repartition(3)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_one_example_per_reply_with_only_that_reply_trainable(spark):
    messages = [("system", "S"), ("user", "Q😀"), ("assistant", "A1")]
    messages += [("user", "R"), ("assistant", "A2"), ("user", "unanswered")]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    first_text = "<|im_start|>system\nS<|im_end|>\n<|im_start|>user\nQ😀<|im_end|>\n"
    first_text += "<|im_start|>assistant\nA1<|im_end|>\n"
    second_text = (
        first_text
        + "<|im_start|>user\nR<|im_end|>\n<|im_start|>assistant\nA2<|im_end|>\n"
    )
    examples = collect_rows(chat.build_prefix_examples(make_turns_df(spark, rows)))
    assert [
        (n_turns, text, text[start:end]) for _, n_turns, text, start, end, _ in examples
    ] == [
        (3, first_text, "A1"),
        (5, second_text, "A2"),
    ]


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng = Random(1)
    parts = [
        "<",
        "|",
        "\\",
        ">",
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant",
        "\n",
        "😀",
        "$1",
        " ",
    ]
    roles = ["user", "assistant", "assistant", None, "a b\n<|im_end|>%+"]
    turn_counts = {conv_id: rng.randint(1, 9) for conv_id in range(60)} | {
        60: 150,
        61: 33,
    }
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(parts, k=rng.randint(0, 7))),
        )
        for conv_id, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    rows += [(62, 0, "assistant", None), (63, 0, "assistant", "<\\" * 300_000 + "|")]
    rows += [(64, turn, "user", "nobody answers") for turn in range(40)]
    expected = []
    for conv_id in range(65):
        messages = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        trainable_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(trainable_text),
                sha256(trainable_text),
            )
        )
    examples = chat.build_prefix_examples(
        make_turns_df(spark, rows), keep_unanswered=True
    )
    assert (
        collect_rows(chat.summarize_examples(examples).drop("formatted_chars"))
        == expected
    )
    n_markers = F.regexp_count("text", F.lit(r"<\|"))
    assert examples.filter(n_markers != 2 * F.col("n_turns")).count() == 0


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [(1, None, "assistant", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    rows += [(1, 0, "user", "a"), (None, 0, "assistant", "stray")]
    (example,) = (
        chat.build_prefix_examples(make_turns_df(spark, rows))
        .select(chat.parse_turns(F.col("text")).text)
        .collect()
    )
    assert example[0] == ["a", "a", "b", "last"]


def test_long_conversation_is_expanded_across_partitions(spark):
    rows = [(1, turn, ("user", "assistant")[turn % 2], "x") for turn in range(600)]
    examples = chat.build_prefix_examples(make_turns_df(spark, rows))
    partition_counts = examples.groupBy(F.spark_partition_id()).count().collect()
    assert (
        len(partition_counts) > 2
        and sum(row["count"] for row in partition_counts) == 300
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.summarize_examples(
            chat.build_prefix_examples(make_turns_df(spark, []))
        ).count()
        == 0
    )
