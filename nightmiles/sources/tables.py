"""Input table schemas and readers. Each table is a ``NAME.parquet`` file or directory."""

from __future__ import annotations

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

_ARCHIVE_SCHEMA = "object_id BIGINT, device_id BIGINT, object_key STRING, stored_at TIMESTAMP, content BINARY"
SCHEMAS = {
    "readings": (
        "device_id BIGINT, datetime STRING, rotations SMALLINT, source_hour TIMESTAMP, "
        "year SMALLINT, month TINYINT, day TINYINT"
    ),
    "pulses": "device_id BIGINT, ts TIMESTAMP, weight INT, received_at TIMESTAMP",
    "hour_files": (
        "file_id BIGINT, device_id BIGINT, file_name STRING, received_at TIMESTAMP, content BINARY"
    ),
    "markers": "device_id BIGINT, content STRING",
    "feed_sessions": (
        "session_id BIGINT, device_id BIGINT, switched_on TIMESTAMP, switched_off TIMESTAMP"
    ),
    "stored_files": _ARCHIVE_SCHEMA,
    "backup_files": _ARCHIVE_SCHEMA,
    "devices": (
        "device_id BIGINT, name STRING, species STRING, time_zone STRING, lat STRING, lon STRING"
    ),
    "wheel_measurements": (
        "measurement_id BIGINT, device_id BIGINT, measured_at TIMESTAMP, diameter_inches DOUBLE"
    ),
    "range_requests": (
        "request_id BIGINT, device_id BIGINT, start_local TIMESTAMP_NTZ, end_local TIMESTAMP_NTZ"
    ),
    "place_responses": (
        "response_id BIGINT, lookup_id BIGINT, device_id BIGINT, fetched_at TIMESTAMP, "
        "request_path STRING, http_status INT, body STRING"
    ),
    "places": "place_id BIGINT, name STRING, lat DOUBLE, lon DOUBLE, wiki_id STRING",
    "place_articles": (
        "wiki_id STRING, sitelinks ARRAY<STRUCT<site: STRING, title: STRING, url: STRING>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Partition discovery runs on every call."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    # By default Spark skips files a week older than the newest one. Late data must not be dropped.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream needs a directory or a glob. Use a glob so that a single file also matches.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
