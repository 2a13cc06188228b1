"""Join a large table to a smaller one when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightmiles.session import broadcast_limit, materialize, get_shuffle_partitions

# A hot key is divided into splits this many times smaller than an average shuffle partition.
_SKEW_SPLITS_PER_PARTITION = 4


class Lookup:
    """A lookup table for skew-resistant joins with larger tables.

    The table is evaluated once to estimate its size, so it should be cheap to recompute. If it fits
    the session's broadcast threshold, it is broadcast to avoid a shuffle. Otherwise hot keys are
    salted. The join keys must have the same types on both sides.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self._table = table
        self._keys = list(keys)
        self._is_small = _fits_broadcast(table)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table. Supports left and inner joins."""
        if self._is_small:
            return df.join(F.broadcast(self._table), self._keys, how)
        return _salted_join(df, self._table, self._keys, how)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a single-use `Lookup`."""
    return Lookup(lookup, keys).join(df, how)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``table`` fits the threshold. Intended for joins without hot keys."""
    return F.broadcast(table) if _fits_broadcast(table) else table


def _fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast threshold.

    Assumes each row needs an 8-byte word per field, plus its variable-length and nested values.
    """
    size_exprs = [str(8 * (len(table.columns) + 1))]
    for name, dtype in table.dtypes:
        if dtype.startswith(("string", "binary", "array", "struct", "map")):
            size_exprs.append(f"coalesce(octet_length(string(`{name}`)), 0)")
    (n_bytes,) = table.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()
    return n_bytes <= broadcast_limit(table.sparkSession)


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``(hot_key, n_salts)`` for keys with more rows than fit in one split.

    The result size is bounded by the number of splits, so it is always safe to broadcast.
    """
    n_splits = _SKEW_SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    counts = df.groupBy(F.xxhash64(*keys).alias("hot_key")).agg(F.count("*").alias("n"))
    counts = materialize(counts)
    n_salts = F.ceil(F.col("n") / counts.agg(F.sum("n")).scalar() * n_splits)
    return counts.select("hot_key", n_salts.alias("n_salts")).filter("n_salts > 1")


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join by salting each hot key's rows and replicating its lookup rows for every salt.

    The salt is a hash of the row's values and input partition ID. This keeps it deterministic
    across task retries and spreads out even exact duplicates.
    """
    hot_keys = F.broadcast(_find_hot_keys(df, keys))

    def with_salt(table: DataFrame, salt: Column) -> DataFrame:
        joined = table.withColumn("hot_key", F.xxhash64(*keys)).join(
            hot_keys, "hot_key", "left"
        )
        return joined.select(*table.columns, salt.alias("salt"))

    n_salts = F.coalesce("n_salts", F.lit(1))
    salted_df = with_salt(
        df, F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), n_salts)
    )
    replicated_lookup = with_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_lookup, [*keys, "salt"], how).drop("salt")
