"""Tests that the code paths for hot devices (hubs) and regular devices give the same results.

All readings, including the invalid ones, are synthetic.
"""

from datetime import date

import pytest

from nightmiles.functions.distance import MILES_PER_ROTATION
from nightmiles.operators.exercise import build_night_summaries
from nightmiles.operators.hubs import find_hot_devices
from nightmiles.operators.lines import render_hour_files
from nightmiles.session import scoped_settings
from tests.support import assert_same_rows, utc_timestamp, frame, collect_rows

HUB_CASES = [None, [], [1], [1, 2, 99]]


def march_timestamp(time_str):
    return utc_timestamp(f"2024-03-01 {time_str}")


@pytest.fixture
def odd_readings(spark):
    rows = [
        (None, march_timestamp("10:00:01"), 4),
        (1, march_timestamp("10:00:07.250"), 10),
        (1, march_timestamp("10:00:07.750"), 9),
        (1, march_timestamp("10:00:07.250"), 10),
        (1, march_timestamp("10:01:00"), 11),
        (2, march_timestamp("10:00:07"), None),
        (2, march_timestamp("10:59:59"), 3),
        (2, None, 5),
    ]
    return frame(spark, "device_id BIGINT, ts TIMESTAMP, rotations BIGINT", rows)


def test_hot_device_requires_high_row_count_and_large_partition_share(spark):
    device_id_expr = (
        "CASE WHEN id < 50000 THEN 1 WHEN id < 65000 THEN 2 WHEN id < 70000 THEN 3 END"
    )
    df = spark.range(400_000).selectExpr(f"{device_id_expr} AS device_id")
    for n_partitions, expected_ids in {"1": [1], "40": [1, 2]}.items():
        with scoped_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            assert sorted(find_hot_devices(df)) == expected_ids


@pytest.mark.parametrize("hubs", HUB_CASES)
def test_hour_files_with_nulls_and_duplicates_are_unaffected_by_skew_handling(
    odd_readings, hubs
):
    def make_content(*lines):
        return "".join(f"2024-03-01T10:{line}\n" for line in lines)

    assert collect_rows(render_hour_files(odd_readings, hubs)) == [
        (None, march_timestamp("10:00"), 1, make_content("00:01Z,4")),
        (
            1,
            march_timestamp("10:00"),
            4,
            make_content("00:07Z,9", "00:07Z,10", "00:07Z,10", "01:00Z,11"),
        ),
        (2, None, 1, ""),
        (2, march_timestamp("10:00"), 2, make_content("59:59Z,3")),
    ]


@pytest.mark.parametrize("hubs", HUB_CASES)
def test_night_summaries_with_nulls_and_duplicates_are_unaffected_by_skew_handling(
    odd_readings, hubs
):
    night = date(2024, 3, 1)
    mph_per_rpm = 60 * MILES_PER_ROTATION
    duplicate_ts = march_timestamp("10:00:07.250")
    last_ts = march_timestamp("10:59:59")
    assert_same_rows(
        collect_rows(build_night_summaries(odd_readings, hubs)),
        [
            (
                None,
                night,
                *[march_timestamp("10:00:01")] * 3,
                4,
                1,
                4 * mph_per_rpm,
                4 * mph_per_rpm,
            ),
            (
                1,
                night,
                duplicate_ts,
                march_timestamp("10:01"),
                duplicate_ts,
                40,
                2,
                20 * mph_per_rpm,
                29 * mph_per_rpm,
            ),
            (2, None, None, None, None, 5, 1, 5 * mph_per_rpm, 5 * mph_per_rpm),
            (
                2,
                night,
                march_timestamp("10:00:07"),
                last_ts,
                last_ts,
                3,
                2,
                1.5 * mph_per_rpm,
                3 * mph_per_rpm,
            ),
        ],
    )
