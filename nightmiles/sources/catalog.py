"""An external CSV table that exposes ``year=/month=/day=`` partitions to any SQL client."""

from __future__ import annotations

import re
from dataclasses import dataclass
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightmiles.functions.arrays import evaluate_once
from nightmiles.functions.clock import date_partition_columns
from nightmiles.functions.content import unquote
from nightmiles.functions.formats import parse_count, parse_timestamp
from nightmiles.sources.writers import DATE_COLUMNS, write_by_date

# Spark's CSV reader fails the whole query if a line has more fields than maxColumns.
_DEFAULT_MAX_FIELDS = 20480


def get_max_field_count(lines: DataFrame) -> int:
    """Return the maximum number of comma-separated fields in any ``line``."""
    n_commas = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(",")))
    return lines.agg(F.zeroifnull(F.max(n_commas)) + 1).first()[0]


def write_partitioned_lines(lines: DataFrame, location: str) -> None:
    """Write all ``(source_hour, line)`` rows as headerless text in zero-padded date partitions."""
    output_df = lines.select("line", *date_partition_columns("source_hour")).selectExpr(
        "line",
        "format_string('%04d', year) AS year",
        "format_string('%02d', month) AS month",
        "format_string('%02d', day) AS day",
    )
    write_by_date(output_df, location, file_format="text")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class ExternalTable:
    """An external (unmanaged) catalog table over CSV files."""

    spark: SparkSession
    database: str
    table: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+\.\w+", self.name):
            raise ValueError(f"Not a table name: {self.name!r}")

    @property
    def name(self) -> str:
        """The qualified table name, ``database.table``."""
        return f"{self.database}.{self.table}"

    def declare(self, location: str) -> None:
        """Create the database and the table at ``location`` if they do not exist.

        Both data columns are strings and quoting is disabled, because the CSV reader would accept
        ``+5`` or an unclosed quote. `readings` applies the stricter parsing rules for hour files.
        """
        database_location = _quote_sql_string(dirname(location.rstrip("/")))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {database_location}"
        )
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name}
              (datetime STRING, rotations STRING, year SMALLINT, month TINYINT, day TINYINT)
            USING csv
            OPTIONS (quote '', mode 'DROPMALFORMED')
            PARTITIONED BY (year, month, day)
            LOCATION {_quote_sql_string(location)}
            """)

    def allow_fields(self, n_fields: int) -> None:
        """Set ``maxColumns`` so that lines with up to ``n_fields`` fields do not fail queries."""
        max_columns = max(n_fields, _DEFAULT_MAX_FIELDS)
        self.spark.sql(
            f"ALTER TABLE {self.name} SET SERDEPROPERTIES (maxColumns '{max_columns}')"
        )
        self.spark.catalog.refreshTable(self.name)

    def recover_partitions(self) -> None:
        """Register all date partitions in the catalog, including those added since the last call."""
        self.spark.catalog.recoverPartitions(self.name)

    def readings(self) -> DataFrame:
        """Return the well-formed lines as ``(ts, rotations, year, month, day)``."""
        fields = self.spark.table(self.name).select(
            unquote(F.col("datetime")).alias("stamp"),
            parse_count(unquote(F.col("rotations"))).alias("rotations"),
            *DATE_COLUMNS,
        )
        ts = evaluate_once(parse_timestamp("stamp")).alias("ts")
        return fields.select(ts, "rotations", *DATE_COLUMNS).dropna(
            subset=["ts", "rotations"]
        )
