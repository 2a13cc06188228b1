import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from nightmiles.llm import packing, queries
from nightmiles.llm.corpus import read_table
from nightmiles.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import data_folder, frame, collect_rows

TOKENIZER = "byte_bpe_50k.json"


def expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(token_ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return sorted(chunks)


def count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length or 0
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            remaining for remaining in remaining_capacities if remaining >= length
        ]:
            remaining_capacities[remaining_capacities.index(min(candidates))] -= length
        else:
            remaining_capacities.append(capacity - length)
    return len(remaining_capacities)


def make_chunks_df(spark, lengths):
    return with_conflicting_columns(
        frame(spark, "id INT, length BIGINT", list(enumerate(lengths)))
    )


def test_query_packs_every_token_as_tightly_as_best_fit(spark):
    data_dir = data_folder("sf0.001")
    rows = collect_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks(rows, 2048)
    ]
    packed_df = queries.packed_sequences(spark, data_dir)
    assert collect_rows(packed_df.drop("sequence_id", "offset")) == expected
    assert count_sequences(packed_df, 2048) <= best_fit_decreasing(
        [row[3] for row in expected], 2048
    )


@pytest.mark.parametrize(
    "choices",
    [range(1, 101), [1, 1, 1, 7, 60], [34], [26, 27, 51]],
    ids=lambda c: str(c[:3]),
)
def test_partitioned_packing_is_close_to_global_best_fit(spark, choices):
    lengths = Random(7).choices(choices, k=3000)
    packed_df = packing.pack(
        make_chunks_df(spark, lengths).repartition(3), 100, lane_size=400
    )
    assert collect_rows(packed_df, "id", "length") == list(enumerate(lengths))
    assert count_sequences(packed_df, 100) <= 1.01 * best_fit_decreasing(lengths, 100)


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [(1, None), (2, ""), (3, " a" * 15), (4, " a" * 16), (5, " a" * 31)]
    rows += [(6, "é😀"), (6, "é😀"), (7, "very long " * 30_000)]
    docs_df = make_documents_df(spark, [*rows, (None, "no id")])
    packed_df = packing.pack(
        packing.tokenize_and_split(docs_df, resolve_tokenizer_path(TOKENIZER), 0, 16),
        16,
    )
    count_sequences(packed_df, 16)
    sequences = dict(
        collect_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    actual = [
        (
            doc_id,
            chunk_index,
            start,
            length,
            sequences[sequence_id][4 * offset : 4 * (offset + length)],
        )
        for doc_id, chunk_index, start, length, _, sequence_id, offset in collect_rows(
            packed_df
        )
    ]
    assert actual == expected_chunks(rows, 16)


def test_null_lengths_oversized_chunks_and_empty_input(spark):
    assert (
        count_sequences(packing.pack(make_chunks_df(spark, [None, 0, 6, 4]), 10), 10)
        <= 2
    )
    assert (
        packing.pack(make_chunks_df(spark, []), 10)
        .select("sequence_id", "offset")
        .count()
        == 0
    )
    assert queries.build_packing_plan(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        packing.pack(make_chunks_df(spark, [11]), 10)
