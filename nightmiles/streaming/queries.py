"""Helpers for starting streaming queries and awaiting their termination.

With a trigger ``interval`` such as ``"10 minutes"``, a query runs until stopped. Otherwise it
processes the available data and terminates.
"""

from __future__ import annotations

from collections.abc import Callable
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nightmiles.session import short_lived_results

BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 1


def _start_query(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits a micro-batch on every trigger."""
    return spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)


def with_idle_batches(stream: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger without adding rows. Spark skips triggers with no data."""
    empty_stream = (
        create_heartbeat_stream(stream.sparkSession).filter("value < 0").select()
    )
    return stream.unionByName(empty_stream, allowMissingColumns=True)


def start_batches(
    stream: DataFrame, handler: BatchHandler, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a foreachBatch query. ``handler`` must be idempotent, as the last batch may be replayed."""
    writer = stream.writeStream.foreachBatch(short_lived_results()(handler))
    return _start_query(writer, join(folder, "checkpoint"), interval)


def for_each_batch(
    stream: DataFrame, handler: BatchHandler, folder: str, interval: str | None
) -> None:
    """Call `start_batches` and block until the query terminates."""
    wait_for(start_batches(stream, handler, folder, interval))


def append_to_table(
    stream: DataFrame, folder: str, table_name: str, interval: str | None
) -> StreamingQuery:
    """Start an exactly-once streaming append to the Parquet table ``folder/table_name``."""
    writer = stream.writeStream.format("parquet").option(
        "path", join(folder, table_name)
    )
    return _start_query(writer, join(folder, "checkpoints", table_name), interval)


def wait_for(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
