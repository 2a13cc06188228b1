"""Debounce pulses by dropping those caused by contact bounce.

A pulse is kept if it comes at least one dead time after the last kept pulse. This is sequential,
but the result for a span of pulses depends only on which of its leading pulses (its entry points,
stored in ``openings``) is kept first. Spans are therefore evaluated in parallel for every entry
point, then merged into daily spans of the same form. A scan over a device's days gives each day's
initial state, and a scan within each day gives each span's. A span is bounded by one minute and one
Arrow batch, regardless of the device's pulse rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightmiles.functions.clock import DAY, MINUTE, period_number
from nightmiles.operators.pulses import filter_pulses
from nightmiles.session import materialize

DEAD_TIME_MILLIS = 100

# Times are Unix microseconds. A contact whose ready time (the end of its dead time) is in
# ``(openings[i - 1], openings[i]]`` leaves the span with the ready time ``ready_after[i]``.
_SPAN_OUTCOMES_SCHEMA = (
    "device_id BIGINT, start BIGINT, openings ARRAY<BIGINT>, ready_after ARRAY<BIGINT>"
)


def count_debounced_pulses(
    feed: DataFrame, dead_time_millis: int = DEAD_TIME_MILLIS
) -> DataFrame:
    """Return ``(device_id, minute_start, raw_pulses, kept_pulses)`` per minute with a pulse."""
    dead_time = 1000 * dead_time_millis
    if dead_time <= 0:
        raise ValueError("The dead time must be positive")
    pulse_counts = (
        filter_pulses(feed)
        .groupBy("device_id", period_number("ts", MINUTE), F.unix_micros("ts"))
        .count()
        .toDF("device_id", "minute", "time", "n")
        .repartition("device_id", "minute")
        .sortWithinPartitions("device_id", "time")
    )
    schema = (
        f"{_SPAN_OUTCOMES_SCHEMA}, kept ARRAY<BIGINT>, minute BIGINT, raw_pulses BIGINT"
    )
    spans = pulse_counts.mapInArrow(partial(_build_spans, dead_time), schema)
    spans = materialize(
        spans.withColumn("day", F.floor(F.col("minute") * MINUTE / DAY))
    )
    day_keys = ["device_id", "day"]
    days = spans.groupBy(*day_keys).applyInArrow(
        lambda day_spans: _merge_spans(day_spans, dead_time),
        f"{_SPAN_OUTCOMES_SCHEMA}, day BIGINT",
    )
    day_ready_times = days.groupBy("device_id").applyInArrow(
        _compute_ready_times, "device_id BIGINT, day BIGINT, ready BIGINT"
    )
    span_counts = (
        spans.join(day_ready_times, day_keys)
        .groupBy(*day_keys)
        .applyInArrow(
            _count_kept_pulses,
            "device_id BIGINT, minute BIGINT, raw_pulses BIGINT, kept_pulses BIGINT",
        )
    )
    minute_start = F.timestamp_seconds(F.col("minute") * MINUTE).alias("minute_start")
    sums = (F.sum(name).alias(name) for name in ("raw_pulses", "kept_pulses"))
    return span_counts.groupBy("device_id", minute_start).agg(*sums)


def _build_spans(
    dead_time: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        device_ids, minutes, times, counts = (
            column.to_numpy() for column in batch.columns
        )
        is_span_start = np.append(
            True, (np.diff(device_ids) != 0) | (np.diff(minutes) != 0)
        )
        span_starts = np.flatnonzero(is_span_start)
        span_ids = np.cumsum(is_span_start) - 1
        elapsed = times - times[span_starts][span_ids]
        n_kept, last_kept = _follow_successors(span_ids, elapsed, dead_time)
        entry_idx = np.flatnonzero(is_span_start | (np.roll(elapsed, 1) < dead_time))
        # Deduplicate consecutive entry points with the same outcome, keeping the last.
        outcome_differs = (np.diff(last_kept[entry_idx]) != 0) | (
            np.diff(n_kept[entry_idx]) != 0
        )
        entry_idx = entry_idx[np.append(outcome_differs, True)]
        offsets = np.searchsorted(entry_idx, np.append(span_starts, len(times))).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "device_id": device_ids[span_starts],
                "start": times[span_starts],
                "openings": pa.ListArray.from_arrays(offsets, times[entry_idx]),
                "ready_after": pa.ListArray.from_arrays(
                    offsets, times[last_kept[entry_idx]] + dead_time
                ),
                "kept": pa.ListArray.from_arrays(offsets, n_kept[entry_idx]),
                "minute": minutes[span_starts],
                "raw_pulses": np.add.reduceat(counts, span_starts),
            }
        )


def _follow_successors(
    span_ids: np.ndarray, elapsed: np.ndarray, dead_time: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each pulse, return its span's kept count and last kept index if it is kept first.

    Looks up each pulse's successor once, then uses pointer jumping to reach the end of each chain.
    """
    sort_key = span_ids * (elapsed.max() + dead_time + 1) + elapsed
    idx = np.arange(len(span_ids))
    successor = np.searchsorted(sort_key, sort_key + dead_time)
    next_idx = np.where(np.append(span_ids, -1)[successor] == span_ids, successor, idx)
    hops = (next_idx != idx).astype(np.int64)
    while (next_idx != next_idx[next_idx]).any():
        hops = hops + hops[next_idx]
        next_idx = next_idx[next_idx]
    return hops + 1, next_idx


def _traverse_spans(
    spans: pa.Table, ready_times: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each span's selected entry indices and next ready times, given the initial ones."""
    for entry_times, ready_after in zip(
        spans["openings"].to_numpy(), spans["ready_after"].to_numpy()
    ):
        idx = np.searchsorted(entry_times, ready_times)
        ready_times = np.where(
            idx < len(entry_times), ready_after.take(idx, mode="clip"), ready_times
        )
        yield idx, ready_times


def _merge_spans(spans: pa.Table, dead_time: int) -> pa.Table:
    spans = spans.sort_by("start")
    entry_times = pc.list_flatten(spans["openings"]).to_numpy()
    entry_times = entry_times[
        : np.searchsorted(entry_times, spans["start"][0].as_py() + dead_time) + 1
    ]
    *_, (_, ready_after) = _traverse_spans(spans, entry_times)
    first_span = spans.select(["device_id", "start", "day"]).slice(0, 1).to_pydict()
    return pa.table(
        {**first_span, "openings": [entry_times], "ready_after": [ready_after]}
    )


def _compute_ready_times(days: pa.Table) -> pa.Table:
    days = days.sort_by("start")
    start = days["start"].to_numpy()[:1]
    ready_times = np.concatenate(
        [start, *(ready_time for _, ready_time in _traverse_spans(days, start))]
    )
    return days.select(["device_id", "day"]).append_column("ready", [ready_times[:-1]])


def _count_kept_pulses(spans: pa.Table) -> pa.Table:
    spans = spans.sort_by("start")
    steps = zip(
        _traverse_spans(spans, spans["ready"].to_numpy()[0]), spans["kept"].to_numpy()
    )
    kept_counts = [
        counts[idx] if idx < len(counts) else 0 for (idx, _), counts in steps
    ]
    raw_counts = spans.select(["device_id", "minute", "raw_pulses"])
    return raw_counts.append_column("kept_pulses", pa.array(kept_counts, pa.int64()))
