"""Read one device's CSV archive in place as a raw fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightmiles.functions.content import split_fields
from nightmiles.functions.formats import HOUR_FILE_SUFFIX, parse_count, parse_hour_name
from nightmiles.operators.lines import split_lines


def read_csv_readings(spark: SparkSession, root: str, device_id: int) -> DataFrame:
    """Read ``root/year=YYYY/month=MM/day=DD/<hour>.csv`` files into the ``readings`` table schema.

    NUL bytes are dropped, and unparseable fields become null. Filters on ``year``, ``month``
    and ``day`` prune partitions.
    """
    binary_files = spark.read.load(
        root, format="binaryFile", pathGlobFilter=f"*{HOUR_FILE_SUFFIX}"
    )
    files = binary_files.select(
        "content",
        parse_hour_name(F.col("_metadata.file_name")).alias("source_hour"),
        F.col("year").cast("smallint"),
        F.col("month").cast("tinyint"),
        F.col("day").cast("tinyint"),
    )
    raw_timestamp, raw_count = split_fields(F.col("line"))
    return split_lines(files.dropna(subset="source_hour")).select(
        F.lit(device_id).cast("bigint").alias("device_id"),
        raw_timestamp.alias("datetime"),
        parse_count(raw_count).cast("smallint").alias("rotations"),
        "source_hour",
        "year",
        "month",
        "day",
    )
