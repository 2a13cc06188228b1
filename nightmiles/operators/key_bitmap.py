"""Prefilter join inputs with a Bloom filter before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the bitmap, regardless of the number of keys.
_NUM_WORDS = 1 << 20


class KeyBloomFilter:
    """A broadcast Bloom filter over the rows of ``keys``, which can be probed without a shuffle.

    There are no false negatives. The false positive rate rises from about ten million keys on, so
    an exact join must follow. Probed DataFrames must contain the columns of ``keys``, with the
    same types.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._columns = keys.columns
        word_idx, mask = self._place_of(keys)
        words = keys.groupBy(word_idx.alias("word")).agg(F.bit_or(mask).alias("bits"))
        self._words = F.broadcast(words)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match a key."""
        return df.join(self._words, self._test(df), "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``matching`` excludes, which definitely match no key."""
        return df.join(self._words, self._test(df), "left_anti")

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` that is true for rows that may match a key."""
        joined = df.join(self._words, self._test(df), "left")
        return joined.select(
            df["*"], self._words["word"].isNotNull().alias(flag_column)
        )

    def _place_of(self, df: DataFrame) -> tuple[Column, Column]:
        """Return a key's word index and a mask of its three bits within that word."""
        key_hash = F.xxhash64(*(df[name] for name in self._columns))
        first_bit, second_bit, third_bit = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
            for position in (
                F.shiftright(key_hash, shift).bitwiseAND(63) for shift in (32, 40, 48)
            )
        )
        return key_hash.bitwiseAND(_NUM_WORDS - 1), first_bit.bitwiseOR(
            second_bit
        ).bitwiseOR(third_bit)

    def _test(self, df: DataFrame) -> Column:
        word_idx, mask = self._place_of(df)
        return (self._words["word"] == word_idx) & (
            self._words["bits"].bitwiseAND(mask) == mask
        )
