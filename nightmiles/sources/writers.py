"""Writers that define the partitioning and file layout of tables and reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from nightmiles.session import SKIP_LOCAL_CHECKSUMS, run_concurrently, scoped_settings
from nightmiles.sources import paths

DATE_COLUMNS = ("year", "month", "day")
SOURCE_DATE_COLUMNS = ("source_month", "source_date")

# By default the CSV writer truncates timestamps to milliseconds and uses the session time zone.
TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Opening a small file costs more than writing it, so spread even small outputs across all cores.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"
}

# Stop Hadoop from adding a checksum file per data file on local disk. Other stores ignore this.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_tables(tables: Mapping[str, DataFrame]) -> None:
    """Write several Parquet tables concurrently, each to a new path.

    A table of readings, which has ``ts`` and the date columns, is partitioned by date. A smaller
    table with the `SOURCE_DATE_COLUMNS` is partitioned by month and sorted by date.
    """

    def write_table(path: str, df: DataFrame) -> None:
        if {"ts", *DATE_COLUMNS} <= set(df.columns):
            write_by_date(df, path, order=("device_id", "ts"))
        elif set(SOURCE_DATE_COLUMNS) <= set(df.columns):
            rebalanced_df = df.hint("rebalance", "source_month")
            sorted_df = rebalanced_df.sortWithinPartitions(*SOURCE_DATE_COLUMNS)
            sorted_df.write.options(**_file_options(spark)).parquet(
                path, partitionBy="source_month"
            )
        else:
            df.hint("rebalance").write.parquet(path)

    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark, *(partial(write_table, path, df) for path, df in tables.items())
    )


def write_by_date(
    df: DataFrame, path: str, order: Sequence[str] = (), file_format: str = "parquet"
) -> None:
    """Write ``df`` to a new path, partitioned as ``year=/month=/day=``.

    Rebalancing writes one file for a low-volume day and splits a skewed day across tasks.
    """
    sorted_df = df.hint("rebalance", *DATE_COLUMNS).sortWithinPartitions(
        *DATE_COLUMNS, *order
    )
    spark = df.sparkSession
    with scoped_settings(spark, _SMALL_PARTITION_SETTINGS):
        sorted_df.write.save(
            path, file_format, partitionBy=DATE_COLUMNS, **_file_options(spark)
        )


def _file_options(spark: SparkSession) -> dict[str, str]:
    return (
        _NO_CHECKSUM_OPTIONS
        if spark.conf.get(SKIP_LOCAL_CHECKSUMS, "false") == "true"
        else {}
    )


def write_csv(df: DataFrame, path: str, **options: object) -> None:
    """Write CSV part files with headers. Reading them in file name order preserves the sort order.

    Every field is quoted, since a row with a single null would otherwise be lost as a blank line.
    """
    df.write.options(**TIMESTAMP_OPTIONS).save(
        path,
        "csv",
        header=True,
        quoteAll=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **options,
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    **options: object,
) -> DataFrame:
    """Read `write_csv` output. Fails on a header or value that does not match ``schema``."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
        **options,
    )


def copy_csv(
    spark: SparkSession, source: str, target: str, columns: Sequence[str]
) -> None:
    """Copy `write_csv` part files to a new path on any file system, using Spark tasks."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    # multiLine makes part files non-splittable, so each file's rows stay together and in order.
    df = read_csv(spark, source, schema, multiLine=True)
    part_number = F.expr("lpad(split_part(_metadata.file_name, '-', 2), 9, '0')")
    df = df.withColumns(
        {"part": part_number, "position": F.monotonically_increasing_id()}
    )
    sorted_df = df.sortWithinPartitions("part", "position").drop("position")
    write_csv(sorted_df, target, partitionBy="part")
    if not any(
        name.startswith("part=") for name in paths.list_child_names(spark, target)
    ):
        write_csv(df.select(*columns).limit(0), target, mode="append")
