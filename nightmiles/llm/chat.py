"""Chat formatting: one training example per assistant turn, with all earlier turns as context.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. To prevent special token injection,
text is escaped by adding a backslash between any ``<`` and ``|`` separated by zero or more
backslashes. Roles are percent-encoded. Parsing reverses both encodings.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightmiles.session import repartition_for_compute

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"

# Chunk size for distributing a long conversation's examples across tasks.
_EXAMPLES_PER_CHUNK = 16


def escape(text: Column) -> Column:
    """Escape anything in ``text`` that could be parsed as a special token."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def build_prefix_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Expand ``conv_id, turn, role, text`` rows into training examples.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text``, and ``is_whole``, which is
    true if it covers the full conversation. Only the last reply is trainable: the code points in
    ``[loss_start, loss_end)``. With ``keep_unanswered``, a conversation that does not end in a
    reply also yields an example with all its turns and an empty loss span.

    Turns are ordered by ``turn``, nulls last, with ties broken by formatted text. Duplicate rows
    count as separate turns. A null role or text is treated as empty. Rows with a null ``conv_id``
    are dropped, extra columns are ignored, and empty input yields no examples.

    Each conversation is aggregated into one row, which is no larger than its last example.
    Expansion is quadratic, so long conversations are distributed across tasks.
    """
    conversations = _collect_formatted_turns(turns)
    turn_numbers = F.sequence(F.lit(1), F.size("turns"))

    def is_example_end(n: Column) -> Column:
        return _is_assistant_turn(F.element_at("turns", n)) | (
            (n == F.size("turns")) & keep_unanswered
        )

    with_ends = conversations.select(
        "conv_id",
        "turns",
        F.size("turns").alias("all_turns"),
        F.filter(turn_numbers, is_example_end).alias("ends"),
    )
    is_long = F.col("all_turns") > 2 * _EXAMPLES_PER_CHUNK
    chunks = with_ends.filter(~is_long).unionByName(
        _split_into_chunks(with_ends.filter(is_long))
    )
    examples = chunks.withColumn("n_turns", F.explode("ends")).select(
        "conv_id",
        "n_turns",
        F.concat_ws("", F.slice("turns", 1, F.col("n_turns"))).alias("text"),
        F.element_at("turns", F.col("n_turns")).alias("last_turn"),
        (F.col("n_turns") == F.col("all_turns")).alias("is_whole"),
    )
    examples = examples.withColumn("loss_end", F.length("text") - len(TURN_END))
    template_len = len(f"{TURN_START}{ASSISTANT}\n{TURN_END}")
    loss_len = F.when(
        _is_assistant_turn(F.col("last_turn")), F.length("last_turn") - template_len
    ).otherwise(0)
    loss_start = (F.col("loss_end") - loss_len).alias("loss_start")
    return examples.select(
        "conv_id", "n_turns", "text", loss_start, "loss_end", "is_whole"
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example back into its original ``(role, text)`` turns."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        return F.struct(
            F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Summarize each conversation's examples for validation against the source data.

    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns`` turns.
    Both columns are null unless an example covers the full conversation. ``loss_chars`` and
    ``loss_sha256`` cover all trainable text, unescaped and in order. ``formatted_chars`` is the
    total length of the examples.
    """
    loss_text = F.substr(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    parsed = examples.select(
        "conv_id",
        F.struct("n_turns", unescape(loss_text).alias("text")).alias("reply"),
        F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns"),
        F.length("text").alias("n_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    digest = F.sha2(F.array_join(lines, ""), 256)
    aggregated = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(digest).alias("turns_sha256"),
        F.concat_ws("", F.sort_array(F.collect_list("reply")).text).alias("trained"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    return aggregated.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _is_assistant_turn(formatted_turn: Column) -> Column:
    return formatted_turn.startswith(f"{TURN_START}{ASSISTANT}\n")


def _collect_formatted_turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    formatted = F.concat(
        F.lit(TURN_START),
        F.url_encode(role),
        F.lit("\n"),
        escape(text),
        F.lit(TURN_END),
    )
    entry = F.struct(F.col("turn").isNull(), "turn", formatted.alias("formatted"))
    grouped = turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id")
    return grouped.agg(F.sort_array(F.collect_list(entry)).formatted.alias("turns"))


def _split_into_chunks(conversations: DataFrame) -> DataFrame:
    """Split each conversation's ``ends`` into chunks, keeping only the turns each chunk needs."""
    chunk_starts = F.sequence(F.lit(1), F.size("ends"), F.lit(_EXAMPLES_PER_CHUNK))
    chunks = conversations.withColumn(
        "first", F.explode(F.when(F.size("ends") > 0, chunk_starts))
    )
    chunks = chunks.withColumn(
        "ends", F.slice("ends", F.col("first"), _EXAMPLES_PER_CHUNK)
    )
    chunks = chunks.withColumn("turns", F.slice("turns", 1, F.array_max("ends")))
    return repartition_for_compute(chunks, "conv_id", "first").drop("first")
