"""Hashed bag-of-subwords features, made up of whole words and their character n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightmiles.llm import ragged
from nightmiles.llm.shingles import SPACE_AND_PUNCTUATION, mix64, split_words

BUCKET_BITS = 21
NGRAM_LENGTHS = range(3, 8)


class SubwordBags(NamedTuple):
    """Sparse text-to-word and word-to-subword mappings, so each distinct word is split once."""

    # Dictionary indices of the words in each text.
    words: np.ndarray
    word_bounds: np.ndarray
    # Word index and hash bucket for each subword of each distinct word.
    owners: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        """Build subword bags from ``texts``.

        Words are lowercased, split on ASCII whitespace and punctuation, and given boundary markers.
        """
        words, word_bounds = split_words(pc.utf8_lower(texts), SPACE_AND_PUNCTUATION)
        words = words.dictionary_encode()
        marked_words = pc.binary_join_element_wise(b"<", words.dictionary, b">", b"")
        decoded = ragged.from_binary(marked_words)[0].tobytes().decode(errors="replace")
        code_points = np.frombuffer(decoded.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        bounds = np.append(np.flatnonzero(code_points == ord("<")), len(code_points))
        char_to_word = ragged.row_numbers(bounds)
        chars_left = bounds[1:][char_to_word] - np.arange(len(code_points))

        char_hashes = mix64(
            code_points + (chars_left.astype(np.uint64) << np.uint64(32))
        )
        word_idx = [np.arange(len(bounds) - 1)]
        hashes = [np.add.reduceat(char_hashes, bounds[:-1])]
        ngram_hashes = mix64(code_points)
        for length in range(2, NGRAM_LENGTHS.stop):
            ngram_hashes = mix64(ngram_hashes[:-1] + code_points[length - 1 :])
            if length in NGRAM_LENGTHS:
                starts = np.flatnonzero(chars_left >= length)
                word_idx.append(char_to_word[starts])
                hashes.append(ngram_hashes[starts])
        buckets = (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        return cls(
            words.indices.to_numpy(), word_bounds, np.concatenate(word_idx), buckets
        )

    def totals(self, bucket_weights: np.ndarray | None = None) -> np.ndarray:
        """Sum ``bucket_weights`` over each text's subwords, or count the subwords if omitted."""
        weights = None if bucket_weights is None else bucket_weights[self.buckets]
        word_totals = np.bincount(self.owners, weights)
        text_idx = ragged.row_numbers(self.word_bounds)
        return np.bincount(text_idx, word_totals[self.words], len(self.word_bounds) - 1)

    def word_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(text index, word index, count)`` arrays for each text's distinct words."""
        pairs = ragged.row_numbers(self.word_bounds) << 32 | self.words
        pairs, counts = np.unique(pairs, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def shares(
        self, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the relative frequency of each ``vocabulary`` bucket in each text.

        Return sparse ``(text index, vocabulary index, frequency)`` arrays.
        """
        in_vocab = np.flatnonzero(np.isin(self.buckets, vocabulary))
        in_vocab = in_vocab[np.argsort(self.owners[in_vocab], kind="stable")]
        bounds = np.searchsorted(
            self.owners[in_vocab], np.arange(self.owners.max(initial=0) + 2)
        )
        texts, words, counts = self.word_counts()
        vocab_idx = np.searchsorted(vocabulary, self.buckets[in_vocab])
        vocab_idx, bounds = ragged.take_rows(vocab_idx, bounds, words)
        pair_idx = ragged.row_numbers(bounds)
        keys, key_idx = np.unique(
            texts[pair_idx] << 32 | vocab_idx, return_inverse=True
        )
        texts = keys >> 32
        return (
            texts,
            keys & 0xFFFFFFFF,
            np.bincount(key_idx, counts[pair_idx]) / self.totals()[texts],
        )
