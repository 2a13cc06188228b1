"""Helpers for small test corpora. All text, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightmiles.llm.corpus import SCHEMAS
from tests.support import assert_same_rows, frame, collect_rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "anchor bits blocks body copy count digest keep_id kept key label n node row row_id salt score "
    "size spans toxic turns word words"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame with extra columns to test name conflicts."""
    return with_conflicting_columns(
        frame(spark, "doc_id BIGINT, text STRING", rows)
    ).repartition(3)


def random_words(rng: Random, count: int, vocab_size: int = 50_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def assert_matches_duckdb(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual_df`` has the columns and rows DuckDB returns for ``sql`` on ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    assert actual_df.columns == expected.column_names
    assert_same_rows(
        collect_rows(actual_df), [tuple(row.values()) for row in expected.to_pylist()]
    )
