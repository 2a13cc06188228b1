import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from nightmiles.llm import queries
from nightmiles.llm.corpus import read_table
from nightmiles.llm.huffman import (
    SYMBOLS_PER_BLOCK,
    CanonicalCode,
    compute_code_lengths,
)
from nightmiles.llm.token_files import read_token_files, write_token_files
from nightmiles.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import make_documents_df
from tests.support import data_folder, collect_rows

TOKENIZER = "word_bpe_49k.json"


def expected_rows(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    tokenized_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    offsets = accumulate(map(len, tokenized_docs), initial=0)
    return [
        (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), offset, token_ids in zip(rows, offsets, tokenized_docs)
    ]


@pytest.mark.parametrize("max_length", [3, 4, 5])
def test_length_limited_code_is_optimal(max_length):
    counts = np.array([1, 1, 2, 5, 13, 90])
    candidates = [
        np.array(lengths) for lengths in product(range(1, max_length + 1), repeat=6)
    ]
    min_bits = min(
        candidate @ counts for candidate in candidates if (0.5**candidate).sum() <= 1
    )
    lengths = compute_code_lengths(counts, max_length)
    assert (
        lengths.max() <= max_length
        and (0.5**lengths).sum() == 1
        and lengths @ counts == min_bits
    )


def test_codes_are_canonical():
    bits, checkpoints = CanonicalCode(np.array([3, 1, 0, 3, 2])).encode(
        np.array([1, 4, 0, 3])
    )
    assert bits == bytes([0b0_10_110_11, 0b1_0000000]) and checkpoints.tolist() == [0]


@pytest.mark.parametrize(
    "n_symbols, length", [(1, 700), (2, 1), (40, 512), (40, 513), (40, 9000)]
)
def test_blocks_decode_independently(n_symbols, length):
    symbols = np.random.default_rng(0).integers(n_symbols, size=length)
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(n_symbols), 24))
    bits, checkpoints = code.encode(symbols)
    assert code.decode(bits, checkpoints, length).tolist() == symbols.tolist()
    last_block = symbols[(len(checkpoints) - 1) * SYMBOLS_PER_BLOCK :]
    assert (
        code.decode(bits, checkpoints[-1:], len(last_block)).tolist()
        == last_block.tolist()
    )


def test_rejects_too_many_symbols_for_max_code_length():
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, int), 3)


def test_query_round_trips_tokenizer_output(spark, tmp_path):
    data_dir = data_folder("sf0.001")
    expected = expected_rows(
        collect_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    result_df = queries.huffman_token_files(spark, data_dir, str(tmp_path))
    assert collect_rows(result_df) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
    frames = [pq.read_table(path) for path in sorted(tmp_path.glob("frames/*.parquet"))]
    frames = pa.concat_tables(frames).to_pydict()
    assert sum(frames["doc_ids"], []) == [row[0] for row in expected]
    assert sum(map(len, frames["bits"])) < 1.3 * sum(row[2] for row in expected)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [
            (-5, "Zoë 😀"),
            (1, None),
            (2, ""),
            (3, "twice"),
            (3, "twice"),
            (2**40, "a b. " * 400_000),
        ],
    ],
    ids=["empty", "one null", "odd"],
)
def test_round_trip(spark, tmp_path, rows):
    docs_df = make_documents_df(spark, [(None, "no id"), *reversed(rows)])
    write_token_files(
        docs_df, str(tmp_path), resolve_tokenizer_path(TOKENIZER), end_id=1
    )
    assert collect_rows(read_token_files(spark, str(tmp_path))) == expected_rows(rows)


def test_detects_corrupted_frame(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, [(1, "a b")]),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER),
        1,
    )
    # Write a copy of the frame with a deliberately corrupted bitstream.
    frames = pq.read_table(tmp_path / "frames").drop_columns("bits")
    pq.write_table(
        frames.append_column("bits", [[b"\xff"]]), tmp_path / "frames" / "bad.parquet"
    )
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()
