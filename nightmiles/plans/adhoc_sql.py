"""Ad hoc SQL queries against the raw readings or the uploader's fact table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightmiles.functions.formats import timestamp_parser_sql
from nightmiles.plans import DEFAULT_AS_OF
from nightmiles.plans.inputs import (
    FACT_TABLE_CONF_KEY,
    read_nights,
    read_readings,
    read_readings_for_sql,
)
from nightmiles.session import new_run_name, scoped_settings, new_work_dir
from nightmiles.sources import paths
from nightmiles.sources.fact_table import FactTable
from nightmiles.sources.result_csv import read_result, write_result
from nightmiles.sources.tables import read_table
from nightmiles.streaming.uploader import Uploader

logger = logging.getLogger(__name__)

PAGE_SIZE = 1000

MONTHLY_OVERVIEW = """
    SELECT year, month,
           sum(n) AS n_readings,
           count(*) AS n_devices,
           sum(total) AS total,
           to_iso8601(min(first_ts)) AS first_activity,
           to_iso8601(max(last_ts)) AS last_activity
    FROM (
      SELECT year, month, count(ts) AS n, sum(rotations) FILTER (WHERE ts IS NOT NULL) AS total,
             min(ts) AS first_ts, max(ts) AS last_ts
      FROM (SELECT *, from_iso8601_timestamp(datetime) AS ts FROM readings WHERE rotations >= 1)
      GROUP BY year, month, device_id
    )
    WHERE n > 0
    GROUP BY year, month
    ORDER BY year, month
"""

_SQL_FUNCTIONS = (
    f"from_iso8601_timestamp(stamp STRING) RETURNS TIMESTAMP RETURN {timestamp_parser_sql('stamp')}",
    """to_iso8601(instant TIMESTAMP) RETURNS STRING
       RETURN date_format(instant, 'yyyy-MM-dd\\'T\\'HH:mm:ss.SSSXXX')""",
)


@dataclass(frozen=True)
class SqlRun:
    """A completed query's run name and CSV result."""

    spark: SparkSession
    name: str
    path: str
    schema: StructType

    def result(self) -> DataFrame:
        """Return the full result set."""
        return read_result(self.spark, self.path, self.schema)

    def first_page(self, size: int = PAGE_SIZE) -> list[Row]:
        """Return the first ``size`` rows in query order, reading only the part files needed."""
        page: list[Row] = []
        for name in paths.list_child_names(self.spark, self.path):
            if name.endswith(".csv") and len(page) < size:
                part = read_result(self.spark, join(self.path, name), self.schema)
                page += part.take(size - len(page))
        return page


def execute(
    table: DataFrame, statement: str, results_dir: str, view: str = "readings"
) -> SqlRun:
    """Run a query with ``table`` registered as the temp view ``view``. Raises if the query fails.

    The query runs in UTC and can use ``from_iso8601_timestamp(text)``, which returns null for an
    invalid timestamp, and ``to_iso8601(instant)``.
    """
    spark = table.sparkSession
    name = new_run_name()
    path = join(results_dir, f"{name}.csv")
    with scoped_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        for function in _SQL_FUNCTIONS:
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}")
        table.createOrReplaceTempView(view)
        result = spark.sql(statement)
        write_result(result, path)
    logger.info("SQL run %s wrote %s", name, path)
    return SqlRun(spark, name, path, result.schema)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = MONTHLY_OVERVIEW,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a SQL query against ``readings``. Defaults to a monthly overview.

    An uploader's fact table has the raw table's columns plus the parsed timestamp ``ts``.
    """
    results_dir = join(output_dir or new_work_dir(spark, "sql"), "results")
    return execute(
        read_readings_for_sql(spark, data_dir), statement, results_dir
    ).result()


def query_uploaded_table(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Query the fact table via SQL and the DataFrame API, before and after an upload pass."""
    base_dir = output_dir or new_work_dir(spark, "uploaded")
    uploader = Uploader(
        FactTable(spark, join(base_dir, "table")), join(base_dir, "uploader")
    )
    statement = f"""
        SELECT device_id, sum(rotations) AS total,
               max(ts) FILTER (WHERE year = {as_of.year} AND month >= {as_of.month - 1})
                 AS most_recent_activity
        FROM readings GROUP BY device_id"""
    best_night = F.min_by("night", F.struct(-F.col("rotations"), "night")).alias(
        "best_night"
    )

    def query_metrics(stage: str) -> DataFrame:
        with scoped_settings(spark, {FACT_TABLE_CONF_KEY: uploader.table.root}):
            totals = run_sql(spark, data_dir, statement, base_dir)
            nights = read_nights(spark, data_dir).groupBy("device_id")
        nights = nights.agg(F.count("*").alias("active_nights"), best_night)
        return totals.join(nights, "device_id").select(F.lit(stage).alias("stage"), "*")

    uploader.table.seed(read_readings(spark, data_dir))
    metrics_before = query_metrics("before")
    uploader.run_pass(
        *(read_table(spark, data_dir, name) for name in ("hour_files", "markers"))
    )
    return metrics_before.union(query_metrics("after"))
