"""Map-side pre-aggregation of consecutive pulses into stretches (partial sessions).

Session windows buffer an entry for every row a task reads and sort them all before merging.
Pre-aggregating reduces this to roughly one entry per session per chunk of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nightmiles.functions.clock import MICROS_PER_SECOND
from nightmiles.operators.pulses import PULSE, TICK

# About 6 MB per chunk. The chunk size does not affect the resulting sessions.
_CHUNK_ROWS = 250_000


def pulse_stretches(rows: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate pulses and ticks into ``(device_id, ts, last_ts, weight)``. Supports streaming.

    A stretch represents ``weight`` pulses from ``ts`` to ``last_ts``, at most ``gap_seconds``
    apart, so it belongs to one session. Stretches from different chunks may be adjacent or overlap.
    Each chunk also emits a tick at its maximum timestamp to advance the watermark as its rows would.
    """
    events = rows.selectExpr("bigint(device_id)", "unix_micros(ts) AS time", "weight")
    pre_aggregate = partial(_fold, gap_seconds * MICROS_PER_SECOND)
    stretches = events.mapInArrow(
        pre_aggregate, "device_id BIGINT, start BIGINT, end BIGINT, weight BIGINT"
    )
    return stretches.selectExpr(
        "device_id",
        "timestamp_micros(start) AS ts",
        "timestamp_micros(end) AS last_ts",
        "weight",
    )


def _fold(gap: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        dict.fromkeys(("device_id", "start", "end", "weight"), pa.int64())
    )
    for chunk in _rechunk_batches(batches):
        max_time = pc.max(chunk["time"]).as_py()
        yield pa.record_batch([[None], [max_time], [max_time], [TICK]], schema=schema)
        pulses = chunk.filter(pc.equal(chunk["weight"], PULSE))
        if not pulses.num_rows:
            continue
        pulses = pulses.sort_by([("device_id", "ascending"), ("time", "ascending")])
        device_ids = pulses["device_id"]
        times = pulses["time"].to_numpy()
        is_same_device = np.asarray(
            pc.equal(device_ids[1:], device_ids[:-1]).fill_null(False)
        )
        is_same_stretch = is_same_device & (times[1:] <= times[:-1] + gap)
        start_indices = np.flatnonzero(np.append(True, ~is_same_stretch))
        counts = np.diff(start_indices, append=len(times))
        columns = [
            device_ids.take(start_indices),
            times[start_indices],
            times[start_indices + counts - 1],
            counts,
        ]
        yield pa.record_batch(columns, schema=schema)


def _rechunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= _CHUNK_ROWS:
            yield pa.Table.from_batches(buffer).combine_chunks().to_batches()[0]
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer).combine_chunks().to_batches()[0]
