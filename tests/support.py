"""Shared test helpers for building small tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightmiles.plans import cross_checks
from nightmiles.sources.tables import SCHEMAS


def data_folder(name: str) -> str:
    """Return the path of a generated dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string and set its time zone to UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def add_rows(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append a Parquet file to an input table, with a later mtime than previously added files."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / f".{part_index}"
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), staging_path)
    os.utime(staging_path, (1_700_000_000 + part_index, 1_700_000_000 + part_index))
    staging_path.rename(table_dir / f"part-{part_index:04d}.parquet")


def fetch_report(public_dir: Path, name: str) -> list[list[str]]:
    """Read the lines of each published report part via the manifest, as a web client would."""
    manifest = json.loads((public_dir / f"{name}.json").read_text())
    return [(public_dir / part).read_text().splitlines() for part in manifest["parts"]]


def _sort_key(row: tuple) -> list[str]:
    return [f"{value:.6g}" if isinstance(value, float) else str(value) for value in row]


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if getattr(column.type, "tz", None)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timezone-aware timestamps in UTC."""
    rows = _to_tuples(df.select(*columns or "*").toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{source}')"
                )
        return pa.table(connection.sql(sql))


def query_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs and return its rows in query order."""
    return _to_tuples(query(data_dir, cross_checks.with_shared_ctes(sql)))


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "wall clock"
    return str(data_type)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, job: str, data_dir: str | Path) -> None:
    """Assert that ``result_df`` has the same schema and rows as the job's reference SQL query."""
    actual = result_df.toArrow()
    expected = query(data_dir, cross_checks.statement(job))
    actual_schema, expected_schema = (
        [(f.name, _type_name(f.type)) for f in t.schema] for t in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def run_checks_concurrently(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    check: Callable[[SparkSession, str], None],
) -> dict[str, Future]:
    """Run ``check`` for the ``job`` of every selected test that uses the calling fixture.

    Planning and scheduling overhead dominates on small datasets, so jobs run concurrently, each in
    its own session. Calling ``result()`` on a job's future returns its result or raises its error.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    jobs = [test.callspec.params["job"] for test in tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {job: pool.submit(check, spark.newSession(), job) for job in jobs}
