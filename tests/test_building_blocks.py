"""Tests for shared utilities: skew-safe joins, keyed tables and session helpers."""

from datetime import date, datetime, timezone
from pathlib import Path
from urllib.parse import urlparse
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from nightmiles.functions.clock import hour_of_day
from nightmiles.operators.joins import lookup_join
from nightmiles.operators.key_bitmap import KeyBloomFilter
from nightmiles.operators.local_time import aggregate_with_local_time
from nightmiles.operators.ranges import build_date_range_filter
from nightmiles.operators.readings import sum_rotations_by
from nightmiles.session import (
    materialize,
    scoped_settings,
    get_shared_dir,
    short_lived_results,
    new_work_dir,
)
from nightmiles.sources.journal import Journal
from nightmiles.sources.keyed_table import KeyedTable
from tests.support import utc_timestamp, frame, collect_rows

SHUFFLE_ONLY_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_splits_hot_key_when_too_large_to_broadcast(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = spark.range(0, 6000, numPartitions=16).selectExpr(key_expr)
    lookup_df = spark.range(4000).selectExpr("id DIV 2 AS key", "id AS value")
    with scoped_settings(spark, SHUFFLE_ONLY_SETTINGS):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
        assert collect_rows(joined_df) == collect_rows(
            skewed_df.join(lookup_df, "key", how)
        )
        hot_key_df = joined_df.select(
            "key", F.spark_partition_id().alias("task")
        ).filter("key = 1")
        assert max(collect_rows(hot_key_df.groupBy("task").count(), "count")) <= (
            4000 / 4,
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(30_000).selectExpr(
        "nullif(id, 0) AS key", "id AS word", "id AS bits"
    )
    bloom_filter = KeyBloomFilter(df.filter("word % 3 = 0").select("key"))
    matched_rows = collect_rows(bloom_filter.matching(df))
    assert (
        set(collect_rows(df.filter("word % 3 = 0"))) <= set(matched_rows)
        and len(matched_rows) < 10_010
    )
    assert (
        collect_rows(bloom_filter.mark(df, "hit").filter("hit").drop("hit"))
        == matched_rows
    )
    assert bloom_filter.others(df).count() == 30_000 - len(matched_rows)


def test_date_range_filter_covers_many_dates_and_skips_large_gaps(spark):
    requested_days = [*range(0, 6000, 3), 9000]
    days_df = spark.range(10_000).selectExpr(
        "id", "date_from_unix_date(int(id)) AS day"
    )
    matched_days = {
        day
        for (day,) in collect_rows(
            days_df.filter(build_date_range_filter("day", requested_days)), "id"
        )
    }
    assert set(requested_days) <= matched_days <= {*range(6000), 9000}
    assert days_df.filter(build_date_range_filter("day", [])).isEmpty()


def test_short_lived_results_deletes_only_checkpoints_created_in_scope(spark):
    def list_checkpoints():
        return set(
            Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*")
        )

    outer_df = materialize(spark.range(3))
    initial_checkpoints = list_checkpoints()
    with short_lived_results():
        assert (
            materialize(outer_df).count() == 3
            and list_checkpoints() - initial_checkpoints
        )
    assert list_checkpoints() <= initial_checkpoints and outer_df.count() == 3


def test_keyed_table_applies_each_batch_once_and_compacts_entries(
    spark, tmp_path, monkeypatch
):
    def make_batch(batch_id):
        return frame(
            spark, schema, [(date(2024, 1, 1), 1), (date(2024, 2, 1 + batch_id), 10)]
        )

    monkeypatch.setattr("nightmiles.sources.journal._ENTRIES_PER_PAGE", 2)
    schema = "night DATE, n BIGINT"
    table = KeyedTable(spark, str(tmp_path), schema, ["night"], "night", fan_in=2)
    table.accumulate(make_batch(0), {"n": F.sum}, 0)
    with pytest.raises(OSError), Journal(spark, str(tmp_path), {}).append(
        first=1, batch_id=1
    ):
        raise OSError("the second entry dies")
    for batch_id in (1, 1, 2, 2, 3, 4):
        table.accumulate(make_batch(batch_id), {"n": F.sum}, batch_id)
    table.accumulate(frame(spark, schema, []), {"n": F.sum}, 5)

    assert [n for _, n in collect_rows(table.read())] == [5, 10, 10, 10, 10, 10]
    entries = Journal(spark, str(tmp_path), {}).entries()
    assert [(entry.first, entry.number) for entry in entries] == [
        (1, 4),
        (5, 6),
        (7, 7),
    ]


def test_local_hours_are_exact_for_unusual_offsets_and_dst_transitions(spark):
    cases = [
        ("Africa/Monrovia", "1970-06-01 00:00"),
        ("America/St_Johns", "2010-11-07 02:00"),
        ("Australia/Lord_Howe", "2024-10-05 15:00"),
        ("Asia/Kathmandu", "2024-06-01 00:00"),
    ]
    readings, expected = [], {}
    for device_id, (time_zone, start) in enumerate(cases):
        for second in range(0, 7200, 10):
            ts = datetime.fromtimestamp(
                utc_timestamp(start).timestamp() + second, timezone.utc
            )
            device_hour = device_id, ts.astimezone(ZoneInfo(time_zone)).hour
            readings.append((device_id, ts, 1))
            expected[device_hour] = expected.get(device_hour, 0) + 1
    local_time_df = aggregate_with_local_time(
        frame(spark, "device_id BIGINT, ts TIMESTAMP, rotations BIGINT", readings),
        frame(
            spark, "device_id BIGINT, time_zone STRING", list(enumerate(dict(cases)))
        ),
    )
    hourly_df = sum_rotations_by(
        local_time_df, "device_id", hour_of_day("local_ts").alias("hour")
    )
    assert collect_rows(hourly_df) == sorted(
        (*device_hour, count) for device_hour, count in expected.items()
    )


def test_scoped_settings_are_restored_after_failure(spark):
    config_keys = ("spark.sql.session.timeZone", "spark.sql.files.maxRecordsPerFile")
    original_values = [spark.conf.get(key, None) for key in config_keys]
    with pytest.raises(KeyError), scoped_settings(
        spark, dict(zip(config_keys, ("UTC", "5")))
    ):
        raise KeyError
    assert [spark.conf.get(key, None) for key in config_keys] == original_values


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    first, second = (new_work_dir(spark, "job") for _ in range(2))
    assert first != second and first.startswith(get_shared_dir(spark))
