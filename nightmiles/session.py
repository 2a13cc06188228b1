"""Spark session setup and helpers for the shared directory that holds intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# If true, date-partitioned tables on local disk are written without checksum sidecar files.
SKIP_LOCAL_CHECKSUMS = "spark.nightmiles.skipLocalChecksums"

# Performance tuning only. Results do not depend on any session setting.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_scoped_dataframes: ContextVar[list[DataFrame]] = ContextVar("short_lived")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one on the cluster configured by ``spark-submit``.

    A new session uses the recommended settings, overridden by ``settings``.
    """
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("nightmiles").config(map=merged_settings)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session tuned for small files."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "8g",
            # Without its native library, Hadoop spawns a process for every local file it creates.
            "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork",
            SKIP_LOCAL_CHECKSUMS: "true",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
            **(settings or {}),
        }
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    A local session falls back to a temporary directory. On a cluster the setting is required,
    because a temporary directory would be local to each node.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="nightmiles-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_name() -> str:
    """Generate a unique run name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def new_work_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path in the shared directory for one run of ``job_name``."""
    return f"{get_shared_dir(spark).rstrip('/')}/nightmiles/{job_name}/{new_run_name()}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _scoped_dataframes.get([]).append(checkpointed_df)
    return checkpointed_df


@contextmanager
def short_lived_results() -> Iterator[None]:
    """On exit, delete the checkpoints that `materialize` wrote inside the block.

    A long-running service would otherwise leak several checkpoints per batch.
    """
    checkpointed_dfs: list[DataFrame] = []
    token = _scoped_dataframes.set(checkpointed_dfs)
    try:
        yield
    finally:
        _scoped_dataframes.reset(token)
        for df in checkpointed_dfs:
            spark = df.sparkSession
            checkpoint_uri = (
                df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
            )
            hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
                checkpoint_uri
            )
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions before expensive per-row work.

    By default, Spark sizes partitions by bytes, which would give such work too little parallelism.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings to the actions started inside the block, then restore the previous values."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently. Wait for all, then raise the first failure, if any."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
