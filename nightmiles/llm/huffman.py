"""Length-limited canonical Huffman coding with independently decodable blocks."""

from __future__ import annotations

import numpy as np

from nightmiles.llm.ragged import bounds_from_lengths, run_bounds

SYMBOLS_PER_BLOCK = 512

# A code plus its offset of up to seven bits within the first byte must fit in 32 bits.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return each symbol's optimal code length up to ``max_length``, or 0 if its count is zero.

    Uses package-merge: each level merges the symbols with pairs of items from the level below. A
    symbol gets one bit for each level at which it is among the lowest-weight items that form a
    complete code.
    """
    symbols = np.flatnonzero(counts)
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(symbols) > 1 << max_length:
        raise ValueError(
            f"Cannot give {len(symbols)} symbols codes of up to {max_length} bits"
        )
    levels, packages = [], counts[:0]
    for _ in range(max_length):
        weights = np.concatenate([counts[symbols], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(symbols))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    n_items = max(2 * len(symbols) - 2, 1)
    for is_symbol in reversed(levels):
        n_symbols = int(is_symbol[:n_items].sum())
        lengths[symbols[:n_symbols]] += 1
        n_items = 2 * (n_items - n_symbols)
    return lengths


class CanonicalCode:
    """Canonical Huffman code, with codewords assigned in order of length and then symbol value."""

    def __init__(self, lengths: np.ndarray) -> None:
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        self._lengths = lengths.astype(np.int64)
        self._width = int(lengths.max(initial=1))
        # A symbol fills every lookup table entry whose index has its code as a prefix.
        n_entries = 1 << (self._width - self._lengths[symbols])
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[symbols] = bounds_from_lengths(n_entries)[:-1]
        self._codes <<= np.uint64(64 - self._width)
        self._symbol_at = np.resize(
            np.repeat(symbols, n_entries), 1 << self._width
        ).astype(np.uint32)
        self._length_at = np.resize(
            np.repeat(lengths[symbols], n_entries), 1 << self._width
        )

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode ``symbols`` and return the MSB-first bitstream and the bit offset of each block."""
        symbols = symbols.astype(np.int64)
        lengths = self._lengths[symbols]
        if not lengths.all():
            raise ValueError("A symbol has no code")
        bit_offsets = bounds_from_lengths(lengths)
        starts = bit_offsets[:-1]
        shifted = self._codes[symbols] >> (starts & 31).view(np.uint64)
        # Sum codes by the 32-bit word they start in. The low half overflows into the next word.
        sums = np.add.reduceat(shifted, run_bounds(starts >> 5)[:-1])
        words = np.append(sums >> np.uint64(32), np.uint64(0))
        words[1:] |= sums & np.uint64(0xFFFFFFFF)
        bits = words.astype(">u4").tobytes()[: (bit_offsets[-1] + 7) // 8]
        return bits, starts[::SYMBOLS_PER_BLOCK].copy()

    def decode(
        self, bits: bytes, block_offsets: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        """Decode the first ``n_symbols`` from the blocks starting at ``block_offsets`` (in bits).

        Decoding is vectorized across blocks, with one table lookup per symbol.
        """
        padded = bits + bytes(SYMBOLS_PER_BLOCK * MAX_CODE_LENGTH // 8 + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_offsets = block_offsets.astype(np.int64)
        decoded = np.empty(
            (min(SYMBOLS_PER_BLOCK, n_symbols), len(bit_offsets)), np.uint32
        )
        for row in decoded:
            lookahead = windows[bit_offsets >> 3] >> (
                32 - self._width - (bit_offsets & 7)
            )
            lookahead &= (1 << self._width) - 1
            row[:] = self._symbol_at[lookahead]
            bit_offsets += self._length_at[lookahead]
        return decoded.T.reshape(-1)[:n_symbols]
