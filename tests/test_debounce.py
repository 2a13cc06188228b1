"""Tests comparing Spark debouncing with a sequential Python reference implementation."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from nightmiles.operators.debounce import count_debounced_pulses
from nightmiles.session import scoped_settings
from tests import awkward_data
from tests.support import utc_timestamp, frame, collect_rows

START = utc_timestamp("2024-11-04 15:58")


def debounce_in_python(pulses, dead_time_millis):
    raw_counts = Counter()
    debounced_counts = Counter()
    last_accepted_ts = {}
    dead_time = timedelta(milliseconds=dead_time_millis)
    for device_id, ts in sorted(
        row[:2] for row in pulses if row[1] is not None and row[2] == 1
    ):
        device_minute = device_id, ts.replace(second=0, microsecond=0)
        raw_counts[device_minute] += 1
        if (
            device_id not in last_accepted_ts
            or ts - last_accepted_ts[device_id] >= dead_time
        ):
            debounced_counts[device_minute] += 1
            last_accepted_ts[device_id] = ts
    return sorted(
        (*device_minute, raw_counts[device_minute], debounced_counts[device_minute])
        for device_minute in raw_counts
    )


def make_pulses(device_id, offsets_seconds):
    return [
        (device_id, START + timedelta(seconds=offset), 1, START)
        for offset in offsets_seconds
    ]


@pytest.mark.parametrize(
    "dead_time_millis, batch_rows",
    [(100, "2"), (45_000, "2"), (100, "10000"), (90_000, "777")],
)
def test_debounces_across_minute_hour_and_day_boundaries(
    spark, dead_time_millis, batch_rows
):
    rng = random.Random(0)
    pulses = [
        *awkward_data.generate_tables()["pulses"],
        *make_pulses(20, (step * 0.033 for step in range(9000))),
        *make_pulses(21, (rng.uniform(0, 300) for _ in range(20_000))),
        *make_pulses(22, [59.95, 60.01, 119.999999, 120.099998, 120.099999, 240.01]),
        *make_pulses(23, [59.95, 60.01]),
        *make_pulses(24, (8 * 3600 + 100 + step * 0.033 for step in range(3000))),
    ]
    with scoped_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        result = collect_rows(
            count_debounced_pulses(frame(spark, "pulses", pulses), dead_time_millis)
        )
    assert result == debounce_in_python(pulses, dead_time_millis)
    assert (23, utc_timestamp("2024-11-04 15:59"), 1, 0) in result


def test_debounces_hot_device_around_midnight(spark):
    rng = random.Random(1)
    pulses = make_pulses(
        1, (8 * 3600 + 60 + rng.uniform(0, 120) for _ in range(400_000))
    )
    assert collect_rows(
        count_debounced_pulses(frame(spark, "pulses", pulses))
    ) == debounce_in_python(pulses, 100)
