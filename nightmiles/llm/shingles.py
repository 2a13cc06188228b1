"""Vectorized 64-bit hashing of words and word n-grams (shingles)."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from nightmiles.llm.ragged import (
    Ragged,
    bounds_from_lengths,
    from_binary,
    concat_ranges,
    to_binary,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. The values must already be hashes."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = values[:n_windows]
    for offset in range(1, width):
        hashes = hashes * _HASH_MULTIPLIER + values[offset : offset + n_windows]
    return mix64(hashes)


def split_words(texts: pa.Array, separators: str) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII ``separators`` and lowercase A-Z. Return the words and per-text bounds."""
    data, segment_bounds, is_word, bounds = _segment_texts(texts, separators)
    return to_binary(data, segment_bounds).filter(is_word), bounds


def word_hashes(texts: pa.Array, separators: str) -> Ragged:
    """Split texts like ``split_words``, but return a hash over all the bytes of each word."""
    data, segment_bounds, is_word, bounds = _segment_texts(texts, separators)
    starts = segment_bounds[:-1][is_word]
    lengths = np.diff(segment_bounds)[is_word]
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(start: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = uint64_windows[start] & _BYTE_PREFIX_MASKS[np.minimum(bytes_left, 8)]
        return mix64(mix64(chunks) + bytes_left.astype(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunk_hashes = hash_chunks(starts[word_idx] + offsets, lengths[word_idx] - offsets)
    hashes[long_words] += np.add.reduceat(
        chunk_hashes, bounds_from_lengths(n_extra_chunks)[:-1]
    )
    return hashes, bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> Ragged:
    """Hash each text's shingles of ``width`` words, in order. Shorter texts have no shingles."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return rolling_hashes(words, width)[
        concat_ranges(bounds[:-1], counts)
    ], bounds_from_lengths(counts)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text.

    A text with at least one but fewer than ``width`` words is padded to a single shingle.
    """
    words, bounds = word_hashes(texts, WHITE_SPACE)
    lengths = np.diff(bounds)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(words, np.repeat(bounds[1:], padding), 0)
    return sort_and_deduplicate(
        *shingle_hashes(padded, bounds_from_lengths(lengths + padding), width)
    )


def sort_and_deduplicate(values: np.ndarray, bounds: np.ndarray) -> Ragged:
    """Sort and deduplicate the values within each row. Sorts ``values`` in place."""
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return values[unique_idx], np.searchsorted(unique_idx, bounds)


def _segment_texts(texts: pa.Array, separators: str) -> tuple[np.ndarray, ...]:
    """Split texts into word and separator segments.

    Return the normalized bytes, segment bounds, a mask of word segments and per-text word bounds.
    """
    data, offsets = from_binary(texts)
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode("ascii"),
        (string.ascii_lowercase + " " * len(separators)).encode("ascii"),
    )
    normalized = np.frombuffer(
        data.tobytes().translate(translation_table) + bytes(8), np.uint8
    )
    in_word = normalized[: len(data)] != _SPACE
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    is_word = in_word[bounds[:-1]]
    return normalized, bounds, is_word, np.searchsorted(bounds[:-1][is_word], offsets)
