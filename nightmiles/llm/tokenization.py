"""Tokenization with the ``tokenizers`` library, cached to avoid re-encoding repeated words.

Byte-pair encoding never merges across pre-tokenization boundaries. Texts are split into pieces at
these boundaries, and each worker stores the token ids of the pieces it has seen in a bounded cache.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from nightmiles.llm import ragged
from nightmiles.llm.shingles import mix64

# Normalizer and pre-tokenizer configs of the two tokenizer families with known split points.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_SUPPORTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SUPPORTED_PRE_TOKENIZERS = [
    [{**_BYTE_LEVEL_CONFIG, "use_regex": True}],
    [
        dict(
            type="Split",
            pattern={"Regex": _WORD_PATTERN},
            behavior="Removed",
            invert=True,
        ),
        {**_BYTE_LEVEL_CONFIG, "use_regex": False},
    ],
]

_KEY_BYTES = 24
_CACHE_SLOTS = 1 << 23
_CACHE_PIECES = 3 << 19
_CACHE_IDS = 8 * _CACHE_PIECES
_PIECES_PER_CALL = 256


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class DocumentTokenizer:
    """Tokenizes texts within Spark tasks and appends ``end_id`` to each.

    The tokenizer file is read on the driver and broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.n_ids = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: ragged.Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Tokenize batches of ``doc_id, text``, yielding ``(doc_ids, ids, bounds)`` per chunk."""
        # Workers reuse broadcast values across tasks, so an encoder stored here keeps its cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        for chunk in ragged.chunk_batches(batches, "text", 1 << 20):
            ids, bounds = worker_state["encoder"].encode(chunk["text"])
            terminated_ids = np.insert(ids, bounds[1:], self.end_id)
            yield chunk["doc_id"], terminated_ids, bounds + np.arange(len(bounds))


class CachingEncoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Unrecognized tokenizer families fall back to encoding whole texts, which is correct but slower.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _supports_splitting(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> ragged.Ragged:
        """Return the token ids of each text."""
        if self._n_pieces > _CACHE_PIECES or self._bounds[self._n_pieces] > _CACHE_IDS:
            self._forget()
        data, offsets = ragged.from_binary(texts)
        is_split = (
            _find_safe_split_points(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        keys = _build_cache_keys(data, splits)
        slots = mix64(keys[:, 0] + mix64(keys[:, 1] + np.uint64(31) * keys[:, 2]))
        slots = (slots & np.uint64(_CACHE_SLOTS - 1)).astype(np.int64)
        entries = self._slots[slots].astype(np.int64)
        key_diff = self._keys.take(entries, axis=0) ^ keys
        is_mismatch = (key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2]) != 0
        cache_misses = np.flatnonzero(is_mismatch | (np.diff(splits) >= _KEY_BYTES))
        if len(cache_misses):
            pieces = (
                ragged.to_binary(data, splits).take(cache_misses).dictionary_encode()
            )
            entries[cache_misses] = self._n_pieces + pieces.indices.to_numpy()
            self._learn(pieces.dictionary.cast(pa.string()).to_pylist())
            self._keys[entries[cache_misses]] = keys[cache_misses]
            self._slots[slots[cache_misses]] = entries[cache_misses]
        ids, bounds = ragged.take_rows(self._ids, self._bounds, entries)
        return ids, bounds[np.searchsorted(splits, offsets)]

    def _forget(self) -> None:
        """Reset the cache. Entry 0 is the empty piece, which all unused slots point to."""
        self._n_pieces = 1
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        self._keys = np.zeros((1, _KEY_BYTES // 8), np.uint64)
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            n_pieces = self._n_pieces
            n_tokens = self._bounds[self._n_pieces]
            self._ids = _ensure_capacity(self._ids, n_tokens + len(encoded))
            self._bounds = _ensure_capacity(self._bounds, n_pieces + len(batch) + 1)
            self._keys = _ensure_capacity(self._keys, n_pieces + len(batch))
            self._ids[n_tokens : n_tokens + len(encoded)] = encoded.ids
            self._bounds[n_pieces + 1 : n_pieces + len(batch) + 1] = (
                n_tokens + np.cumsum(lengths)
            )
            self._n_pieces += len(batch)


def _ensure_capacity(array: np.ndarray, length: int) -> np.ndarray:
    if length <= len(array):
        return array
    resized = np.zeros((2 * length, *array.shape[1:]), array.dtype)
    resized[: len(array)] = array
    return resized


def _supports_splitting(definition: dict) -> bool:
    def get_steps(config: dict | None, name: str) -> list[dict]:
        return config.get(name, [config]) if config else []

    return (
        all(
            step in _SUPPORTED_NORMALIZERS
            for step in get_steps(definition["normalizer"], "normalizers")
        )
        and get_steps(definition["pre_tokenizer"], "pretokenizers")
        in _SUPPORTED_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"[\w<>|]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 offsets where both tokenizer families split, regardless of context.

    Splits fall between a visible character and a space or newline, after a single newline between
    visible characters, and between a letter and a period or comma. Only one- and two-byte
    characters count as visible, since some longer ones are whitespace.
    """
    is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    ends_visible = (data > 0x20) & (data < 0x7F)
    starts_visible = ends_visible | is_two_byte_lead
    ends_visible[1:] |= is_two_byte_lead[:-1]
    is_newline = data == ord("\n")
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ends_visible[:-1] & (is_newline | (data == ord(" ")))[1:]
    is_split[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_split[2:-1] |= ends_visible[:-2] & is_newline[1:-1] & starts_visible[2:]
    return is_split


def _build_cache_keys(data: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Pack each piece's zero-padded byte prefix and length into a key of three uint64 values."""
    lengths = np.minimum(np.diff(splits), _KEY_BYTES)
    masks = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(0xFF)
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    keys = sliding_window_view(padded, _KEY_BYTES)[splits[:-1]] & masks.take(
        lengths, axis=0
    )
    keys[:, -1] = lengths
    return keys.view(np.uint64)
