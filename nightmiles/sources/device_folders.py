"""Read and write plain files using the devices' naming convention, with one folder per device::

    <root>/7/MARKER                                               the hour still being written
    <root>/7/2024-11-05-03.csv                                    an hour pending ingestion
    <root>/7/rotations/year=2024/month=11/day=04/2024-11-04-23.csv   an archived hour

Spark's file source keeps the full listing on the driver and skips empty files, and its writers
generate their own file names. Tasks therefore list, read and write these files directly with PyArrow.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from posixpath import dirname, join, relpath
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightmiles.functions.formats import MARKER_FILE_NAME
from nightmiles.session import materialize, repartition_for_compute
from nightmiles.sources import paths

Batches = Iterable[pa.RecordBatch]

# Object stores have high latency but scale with concurrency, so each task issues requests in parallel.
_MAX_CONCURRENT_REQUESTS = 8
_FILES_PER_BATCH = 256


def list_pending_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Return the pending files (``hour_files`` schema without ``content``) and the device markers.

    A file gets a new id when it is rewritten. A device's marker is read before its files are
    listed. Otherwise, it could close an hour whose file was still being written when listed.
    """
    listing = materialize(_list_files(spark, root, recursive=False))
    files = listing.filter(F.col("name") != MARKER_FILE_NAME).selectExpr(
        "id AS file_id", "device_id", "name AS file_name", "modified_at AS received_at"
    )
    markers = listing.dropna(subset="marker").selectExpr(
        "device_id", "string(marker) AS content"
    )
    return files, markers


def with_contents(
    files: DataFrame, root: str, name_column: str = "file_name"
) -> DataFrame:
    """Add each file's ``content`` (empty if its name is null), dropping files that no longer exist."""
    read_fn = partial(
        _read_batches, paths.qualify_path(files.sparkSession, root), name_column
    )
    schema = files.withColumn("content", F.lit(None).cast("binary")).schema
    return files.mapInArrow(read_fn, schema).dropna(subset="content")


def read_pending_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Return the result of `list_pending_files` with each file's content added."""
    files, markers = list_pending_files(spark, root)
    return with_contents(files, root), markers


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the files in each device's folder into the ``stored_files`` table schema."""
    objects = _list_files(spark, root, recursive=True).selectExpr(
        "id AS object_id", "device_id", "name AS object_key", "modified_at AS stored_at"
    )
    return with_contents(
        repartition_for_compute(objects, "object_id"), root, "object_key"
    )


def write_files(files: DataFrame, root: str) -> None:
    """Write each ``(device_id, name, content)`` row to ``<root>/<device_id>/<name>``.

    Each file is written atomically, and task retries are idempotent.
    """
    output_df = files.select("device_id", "name", F.col("content").cast("binary"))
    write_fn = partial(_write_batches, paths.qualify_path(files.sparkSession, root))
    result_df = repartition_for_compute(output_df, "device_id", "name").mapInArrow(
        write_fn, "device_id BIGINT"
    )
    result_df.write.save(format="noop", mode="overwrite")


def _open_store(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(root, safe=":/@").replace("s3a://", "s3://", 1))


def _list_files(spark: SparkSession, root: str, recursive: bool) -> DataFrame:
    """Discover the device folders in a single task, then list their files in parallel."""
    root = paths.qualify_path(spark, root)
    folder_names = spark.range(1, numPartitions=1).mapInArrow(
        partial(_list_folder_names, root), "name STRING"
    )
    devices = folder_names.withColumn("device_id", F.col("name").try_cast("bigint"))
    listing = repartition_for_compute(
        devices.filter("string(device_id) = name"), "device_id"
    ).mapInArrow(
        partial(_list_folders, root, recursive),
        "device_id BIGINT, name STRING, modified_nanos BIGINT, size BIGINT, marker BINARY",
    )
    return listing.withColumns(
        {
            "id": F.xxhash64("device_id", "name", "modified_nanos", "size"),
            "modified_at": F.expr("timestamp_micros(modified_nanos DIV 1000)"),
        }
    )


def _list_folder_names(root: str, _batches: Batches) -> Batches:
    filesystem, base_path = _open_store(root)
    entries = filesystem.get_file_info(fs.FileSelector(base_path, allow_not_found=True))
    names = pa.array(
        [info.base_name for info in entries if not info.is_file], pa.string()
    )
    return pa.table({"name": names}).to_batches(100_000)


def _list_folders(
    root: str, recursive: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = _open_store(root)

    def list_device_files(device_id: int) -> pa.RecordBatch:
        device_dir = join(base_path, str(device_id))
        marker = _read(filesystem, join(device_dir, MARKER_FILE_NAME))
        entries = filesystem.get_file_info(fs.FileSelector(device_dir, True, recursive))
        files = [
            info
            for info in entries
            if info.is_file and not info.base_name.startswith(".")
        ]
        names = [relpath(info.path, device_dir) for info in files]
        markers = [marker if name == MARKER_FILE_NAME else None for name in names]
        return pa.record_batch(
            {
                "device_id": [device_id] * len(files),
                "name": names,
                "modified_nanos": [info.mtime_ns for info in files],
                "size": [info.size for info in files],
                "marker": pa.array(markers, pa.binary()),
            }
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        for batch in _split_batches(batches):
            yield from filter(
                len, pool.map(list_device_files, batch["device_id"].to_pylist())
            )


def _split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _FILES_PER_BATCH):
            yield batch.slice(offset, _FILES_PER_BATCH)


def _resolve_paths(
    batch: pa.RecordBatch, base_path: str, name_column: str
) -> Iterator[str | None]:
    for device_id, name in zip(
        batch["device_id"].to_pylist(), batch[name_column].to_pylist()
    ):
        if name and (name.startswith("/") or ".." in name.split("/")):
            raise ValueError(
                f"File name {name!r} leaves the folder of device {device_id}"
            )
        yield name and join(base_path, str(device_id), name)


def _read(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_file(path) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def _read_batches(
    root: str, name_column: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = _open_store(root)
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        for batch in _split_batches(batches):
            source_paths = _resolve_paths(batch, base_path, name_column)
            contents = pool.map(
                lambda path: _read(filesystem, path) if path else b"", source_paths
            )
            yield batch.append_column("content", pa.array(contents, pa.binary()))


def _write_batches(root: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = _open_store(root)

    def write_atomically(path: str, content: bytes) -> None:
        temp_path = join(dirname(path), f".{uuid.uuid4().hex}")
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        filesystem.move(temp_path, path)

    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        for batch in _split_batches(batches):
            target_paths = list(_resolve_paths(batch, base_path, "name"))
            list(pool.map(filesystem.create_dir, set(map(dirname, target_paths))))
            list(pool.map(write_atomically, target_paths, batch["content"].to_pylist()))
            yield batch.select(["device_id"])
