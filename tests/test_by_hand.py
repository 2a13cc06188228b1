"""Boundary tests for each rule, with hand-computed expected results.

The corrupt files and HTTP responses are synthetic.
"""

import math
from datetime import date, timedelta

import pytest

from nightmiles.plans.registry import discover_jobs
from nightmiles.sources.tables import SCHEMAS
from tests.awkward_data import make_raw_reading
from tests.support import add_rows, assert_same_rows, utc_timestamp, collect_rows

MILES_PER_ROTATION = math.pi * 8.5 / 63360
DAY_KEY_PREFIX = "rotations/year=2024/month=03/day=01/2024-03-01"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *columns, **tables):
        for table_name in SCHEMAS:
            add_rows(tmp_path, table_name, tables.get(table_name, []))
        return collect_rows(discover_jobs()[job](spark, str(tmp_path)), *columns)

    return run_job


def march_timestamp(time_str, day=1):
    return utc_timestamp(f"2024-03-{day:02d} {time_str}")


def make_reading(ts, count, device_id=1, filed=None):
    timestamp_str = ts.isoformat(timespec="milliseconds").replace("+00:00", "Z")
    return make_raw_reading(device_id, timestamp_str, count, filed or ts)


def make_nightly_readings(counts, device_id=1):
    return [
        make_reading(march_timestamp("03:00", day), n, device_id)
        for day, n in enumerate(counts, 1)
        if n
    ]


def test_gap_of_exactly_three_minutes_is_not_an_outage(run):
    heartbeats = [
        (1, march_timestamp(t), 0, march_timestamp("12:00"))
        for t in ("10:00", "10:03", "10:06:00.001")
    ]
    pulses = [
        (1, march_timestamp(t), 1, march_timestamp("12:00"))
        for t in ("10:03", "10:04", "10:06:00.001")
    ]
    assert run("device_outages", pulses=heartbeats + pulses) == [
        (1, march_timestamp("10:03"), march_timestamp("10:06:00.001"), 180.001, 1)
    ]


def test_leaderboard_breaks_ties_by_lower_id_and_keeps_previous_rank_outside_top_ten(
    run,
):
    rows = [
        row
        for n in range(1, 12)
        for row in make_nightly_readings([7, 9 * (n == 11)], n)
    ] + make_nightly_readings([0, 1], 12)
    columns = "night", "standing", "device_id", "previous_standing"
    assert run("nightly_leaderboard", *columns, readings=rows) == [
        *((date(2024, 3, 1), n, n, None) for n in range(1, 11)),
        (date(2024, 3, 2), 1, 11, 11),
        (date(2024, 3, 2), 2, 12, None),
    ]


def test_place_is_reached_when_cumulative_rotations_cover_its_distance(run):
    # A hundredth of a degree is 0.690934 miles, or 1639.4 rotations.
    rows = [
        make_reading(march_timestamp(time_str), n)
        for time_str, n in (("10:00", 1639), ("10:01", 1), ("10:02", 1))
    ]
    places = [(n, "town", 0.01 * n, 0.0, None) for n in range(3)]
    device = (1, "pet", None, None, "0", "0")
    assert run("place_arrivals", readings=rows, devices=[device], places=places) == [
        (1, 0, 0, march_timestamp("10:00"), 1639),
        (1, 1, 0.690934, march_timestamp("10:01"), 1640),
    ]


def test_range_includes_both_occurrences_of_repeated_dst_hour(run):
    counts = {"04:59": 1, "05:00": 10, "06:59": 100, "07:00": 1000}
    rows = [
        make_reading(utc_timestamp(f"2024-11-03 {time_str}"), n)
        for time_str, n in counts.items()
    ]
    ambiguous_local_time = utc_timestamp("2024-11-03 01:00").replace(tzinfo=None)
    request = (1, 1, ambiguous_local_time, ambiguous_local_time)
    actual = run("range_distance", "miles", readings=rows, range_requests=[request])
    assert_same_rows(actual, [(110 * MILES_PER_ROTATION,)])


def test_salvages_only_last_reading_of_concatenated_line(run):
    valid_line = b"2024-03-01T10:05:00Z,7"
    other_hour_line = b"2024-03-01T11:00:00Z,7"
    content = b"\n".join(
        [
            valid_line,
            b"2\x00" + valid_line,
            valid_line + valid_line,
            b"2" + other_hour_line,
            valid_line + b"x",
        ]
    )
    stored_files = [
        (9, 1, f"{DAY_KEY_PREFIX}-10.csv", march_timestamp("12:00"), content)
    ]
    assert run("salvage_torn_lines", stored_files=stored_files) == [
        (9, 2, 1, march_timestamp("10:05"), 7, 1),
        (9, 3, 1, march_timestamp("10:05"), 7, 22),
    ]


def test_hourly_upload_is_late_after_eleven_minutes(run):
    arrivals = [
        (1, "11:11:00.999"),
        (2, "11:11:01"),
        (3, "10:59:59.5"),
        (3, "13:00"),
        (4, "11:00"),
    ]
    files = [
        (n, d, "2024-03-01-10.csv", march_timestamp(t), b"")
        for n, (d, t) in enumerate(arrivals)
    ]
    assert run("upload_delays", hour_files=files) == [
        (date(2024, 3, 1), 4, 1, 1, 0, 661, 661)
    ]


@pytest.mark.parametrize(
    "job", ["furthest_place_from_responses", "merge_place_responses"]
)
def test_response_with_duplicate_json_keys_is_accepted(run, job):
    place = '{"id": 4, "name": "Far", "latitude": 1, "longitude": 2, "type": "a", "type": "b"}'
    body = f'{{"n": 1, "n": 2, "links": [{{"rel": "last", "href": "/p"}}], "data": [{place}]}}'
    responses = [(1, 1, 1, march_timestamp("10:00"), "/p", 200, body)]
    responses.append(
        (2, 1, 1, march_timestamp("10:01"), "/p", 200, body.replace("4", "5")[:-1])
    )
    assert run(job, "place_id", place_responses=responses) == [(4,)]


@pytest.mark.parametrize(
    "job, table",
    [("reconcile_archive", "stored_files"), ("reconcile_backup", "backup_files")],
)
def test_reconciliation_matches_archived_lines_and_readings_one_to_one(run, job, table):
    contents = {10: b"2024-03-01T10:05:00Z,7\n" * 2, 11: b"2024-03-01T11:05:00Z,3"}
    contents |= {12: b"", 13: b""}
    files = [
        (hour, 1, f"{DAY_KEY_PREFIX}-{hour}.csv", march_timestamp("20:00"), content)
        for hour, content in contents.items()
    ]
    rows = [
        make_reading(march_timestamp(time_str), 7)
        for time_str in ("10:05", "10:06", "12:00", "14:00")
    ]
    assert run(job, readings=rows, **{table: files}) == [
        (1, march_timestamp("10:00"), 1, 1, 1, 7, "differs"),
        (1, march_timestamp("11:00"), 0, 1, 0, 3, "not_loaded"),
        (1, march_timestamp("12:00"), 0, 0, 1, 0, "archive_empty"),
        (1, march_timestamp("13:00"), 0, 0, 0, 0, "in_step"),
    ]


def test_line_with_excessive_delimiters_is_preserved_without_error(spark, tmp_path):
    content = b"2024-03-01T10:05:00Z,7\n" + b"," * 30_000
    add_rows(
        tmp_path,
        "stored_files",
        [(1, 1, f"{DAY_KEY_PREFIX}-10.csv", march_timestamp("12:00"), content)],
    )
    daily_df = discover_jobs()["register_stored_table"](
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert collect_rows(daily_df, "day", "n_readings", "rotations") == [(1, 1, 7)]
    (part_file,) = tmp_path.glob(
        "out/public/rotations/year=2024/month=03/day=01/part-*"
    )
    assert sorted(part_file.read_bytes().split()) == sorted(content.split())


def test_audit_detects_mispartitioned_readings_across_year_boundary(run):
    new_year = utc_timestamp("2023-01-01 00:00")
    year_end = new_year - timedelta(milliseconds=1)
    rows = [
        make_reading(new_year, 1, filed=year_end),
        make_reading(year_end, 10, filed=new_year),
        make_reading(year_end, 100),
    ]
    assert run("folder_filter_audit", readings=rows) == [
        ("1-year-window", 1, 1, 1, 1, 10)
    ]


def test_cohorts_use_source_hour_and_skip_inactive_months(run):
    epoch_reading = make_reading(
        utc_timestamp("1970-01-01 00:00"), 1, filed=march_timestamp("00:00")
    )
    rows = [
        epoch_reading,
        make_reading(march_timestamp("23:59", 31), 10, 2),
        make_reading(utc_timestamp("2024-05-01 00:00"), 5, 2),
    ]
    assert run("device_retention_cohorts", readings=rows) == [
        ("2024-03", 0, 2, 2, 1.0, 11),
        ("2024-03", 2, 2, 1, 0.5, 5),
    ]
