"""Test that streaming results are consistent across batch splits, restarts and replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from nightmiles.plans.registry import discover_jobs
from nightmiles.plans.services import folder_polling_service, pulses_to_reports
from nightmiles.session import scoped_settings
from nightmiles.sources.fact_table import FactTable
from nightmiles.sources.keyed_table import KeyedTable
from nightmiles.sources.tables import stream_table
from nightmiles.streaming import pulse_windows
from nightmiles.streaming.collector import collect
from nightmiles.streaming.pulse_windows import PulseWindows
from nightmiles.streaming.uploader import Uploader
from tests import awkward_data
from tests.support import (
    add_rows,
    assert_matches_sql,
    utc_timestamp,
    run_checks_concurrently,
    frame,
    collect_rows,
)

SOURCE_TABLE_BY_JOB = {
    "monitor_service": "pulses",
    "pulses_to_reports": "pulses",
    "stream_device_status": "pulses",
    "stream_live_distance": "pulses",
    "stream_nightly_totals": "readings",
    "stream_ingest": "hour_files",
    "upload_service": "hour_files",
}
WINDOW_JOBS = {
    "stream_minute_counts": (PulseWindows.count_minutes, PulseWindows.minutes),
    "stream_closed_hours": (PulseWindows.release_hours, PulseWindows.hours),
    "stream_running_spells": (PulseWindows.detect_spells, PulseWindows.spells),
}


def delete_last_checkpoint_commit(root_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash before the last batch commits."""
    for commits_dir in root_dir.rglob("commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def make_pulse_row(device_id, event_time, weight=1, arrival=None):
    return (
        device_id,
        utc_timestamp(f"2020-09-04 {event_time}"),
        weight,
        utc_timestamp(f"2020-09-04 {arrival or event_time}"),
    )


@pytest.fixture(scope="module")
def in_any_order(request, spark, tmp_path_factory):
    def check_job(session, job):
        data_dir = base_dir / job / "data"
        output_dir = base_dir / job / "out"
        tables = awkward_data.generate_tables()
        source_rows = tables.pop(SOURCE_TABLE_BY_JOB[job])
        random.Random(0).shuffle(source_rows)
        for table_name, rows in tables.items():
            add_rows(data_dir, table_name, rows)
        for rows in (source_rows[::2], source_rows[1::2]):
            delete_last_checkpoint_commit(output_dir)
            add_rows(data_dir, SOURCE_TABLE_BY_JOB[job], rows)
            result_df = discover_jobs()[job](
                session, str(data_dir), output_dir=str(output_dir)
            )
        assert_matches_sql(result_df, job, data_dir)

    base_dir = tmp_path_factory.mktemp("any_order")
    return run_checks_concurrently(request, spark, check_job)


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB)
def test_results_do_not_depend_on_input_order_restarts_or_replays(in_any_order, job):
    in_any_order[job].result()


@pytest.fixture(scope="module")
def in_order_of_arrival(request, spark, tmp_path_factory):
    def check_job(session, job):
        run_query, read_result = WINDOW_JOBS[job]
        data_dir = base_dir / job / "data"
        output_dir = base_dir / job / "out"
        pulses = awkward_data.generate_tables()["pulses"]
        for rows in (pulses[:130], pulses[130:700], pulses[700:900]):
            add_rows(data_dir, "pulses", rows)
        stream_df = stream_table(session, str(data_dir), "pulses", files_per_batch=1)
        windows = PulseWindows(stream_df, str(output_dir))
        run_query(windows)
        assert not read_result(windows).isEmpty()

        delete_last_checkpoint_commit(output_dir)
        add_rows(data_dir, "pulses", pulses[900:])
        windows.end_feed()
        run_query(windows)
        assert_matches_sql(read_result(windows), job, data_dir)

    base_dir = tmp_path_factory.mktemp("in_order")
    return run_checks_concurrently(request, spark, check_job)


@pytest.mark.parametrize("job", WINDOW_JOBS)
def test_windows_do_not_depend_on_batches_restarts_or_replays(in_order_of_arrival, job):
    in_order_of_arrival[job].result()


@pytest.fixture(scope="module")
def resumed(request, spark, tmp_path_factory):
    def check_job(session, job):
        data_dir = base_dir / job / "data"
        pulses = awkward_data.generate_tables()["pulses"]
        run_job = partial(
            discover_jobs()[job], session, str(data_dir), str(base_dir / job / "out")
        )
        for rows, is_last in (
            (pulses[:130], False),
            (pulses[130:700], False),
            (pulses[700:], True),
        ):
            add_rows(data_dir, "pulses", rows)
            assert_matches_sql(run_job(end_feed=is_last), job, data_dir)
        assert_matches_sql(run_job(), job, data_dir)
        add_rows(
            data_dir,
            "pulses",
            [
                (
                    1,
                    utc_timestamp("2030-01-01 00:00"),
                    1,
                    utc_timestamp("2030-01-01 00:00"),
                )
            ],
        )
        with pytest.raises(StreamingQueryException, match="after the feed's end"):
            run_job()

    base_dir = tmp_path_factory.mktemp("resumed")
    return run_checks_concurrently(request, spark, check_job)


@pytest.mark.parametrize("job", WINDOW_JOBS)
def test_windowed_job_resumes_until_end_of_feed(resumed, job):
    resumed[job].result()


def test_late_pulses_reingest_their_hour_and_replay_resumes(spark, tmp_path):
    pulses = [
        make_pulse_row(7, "10:00"),
        make_pulse_row(7, "11:00"),
        make_pulse_row(7, "10:30", 1, "12:10"),
        make_pulse_row(7, "13:10"),
    ]
    add_rows(tmp_path, "pulses", pulses)
    poll_times = [
        utc_timestamp(f"2020-09-04 {hour}:00") for hour in (11, 12, 13, 14, 15)
    ]
    replay = partial(
        folder_polling_service, spark, str(tmp_path), output_dir=str(tmp_path / "out")
    )
    replay(poll_times[:2])
    result_df = replay(poll_times)
    assert [row[2:] for row in collect_rows(result_df)] == [
        ([2, 3], 2, 0),
        ([4], 1, 0),
        ([], 0, 1),
    ]
    assert len(list((tmp_path / "out" / "results").iterdir())) == 2 + 3


def test_polling_collector_processes_new_files_until_stopped(spark, tmp_path):
    def wait_for_marker(expected_hour):
        marker_path = tmp_path / "devices" / "7" / "MARKER"
        deadline = time.monotonic() + 120
        while not (marker_path.exists() and marker_path.read_text() == expected_hour):
            assert time.monotonic() < deadline and not collector_future.done()
            time.sleep(0.1)

    add_rows(tmp_path, "pulses", [make_pulse_row(7, "10:00")])
    stream_df = stream_table(spark, str(tmp_path), "pulses")
    collector_dirs = str(tmp_path / "devices"), str(tmp_path / "state")
    with ThreadPoolExecutor() as pool:
        collector_future = pool.submit(
            collect, stream_df, *collector_dirs, interval="1 second"
        )
        try:
            wait_for_marker("2020-09-04-10")
            add_rows(tmp_path, "pulses", [make_pulse_row(7, "11:00", 0)])
            wait_for_marker("2020-09-04-11")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    collector_future.result()


def test_heartbeat_closes_minute_windows_but_clock_skew_does_not(spark, tmp_path):
    def process_pulses(*rows):
        add_rows(tmp_path, "pulses", list(rows))
        windows = PulseWindows(
            stream_table(spark, str(tmp_path), "pulses"), str(tmp_path / "out")
        )
        windows.count_minutes()
        return windows

    assert (
        process_pulses(
            make_pulse_row(1, "10:00:05"),
            make_pulse_row(2, "15:00", 0, arrival="10:01"),
        )
        .minutes()
        .isEmpty()
    )
    on_time_pulse = make_pulse_row(1, "10:00:59", 1, "10:10:59")
    late_pulse = make_pulse_row(1, "10:00:58", 1, "10:10:59")
    windows = process_pulses(
        on_time_pulse, late_pulse, make_pulse_row(1, "10:11:30", 0)
    )
    assert collect_rows(windows.minutes()) == [
        (1, utc_timestamp("2020-09-04 10:00"), 2)
    ]
    assert collect_rows(windows.late_pulses(), "ts") == [
        (utc_timestamp("2020-09-04 10:00:58"),)
    ]


def test_hour_is_emitted_only_after_later_events_from_same_device(spark, tmp_path):
    def process_pulses(*rows):
        add_rows(tmp_path, "pulses", list(rows))
        windows = PulseWindows(
            stream_table(spark, str(tmp_path), "pulses"), str(tmp_path / "out")
        )
        windows.release_hours()
        return collect_rows(windows.hours(), "device_id", "rotations")

    delayed_pulse = make_pulse_row(2, "10:59:00", arrival="11:08")
    initial_hours = process_pulses(
        make_pulse_row(1, "10:00"),
        make_pulse_row(2, "10:58"),
        make_pulse_row(2, "11:01", 0),
    )
    assert initial_hours == [] and process_pulses(
        delayed_pulse, make_pulse_row(2, "13:00", 0)
    ) == [(2, 2)]
    assert process_pulses(
        make_pulse_row(1, "13:01", 0), make_pulse_row(1, "13:20", 0)
    ) == [(1, 1), (2, 2)]


def test_hours_are_emitted_without_broadcasting_closed_minutes(
    spark, tmp_path, monkeypatch
):
    plans, original_upsert = [], KeyedTable.upsert

    def capture_plan_and_upsert(table, df, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_upsert(table, df, batch_id)

    monkeypatch.setattr(KeyedTable, "upsert", capture_plan_and_upsert)
    for rows in (
        [make_pulse_row(1, "10:00"), make_pulse_row(1, "10:30")],
        [make_pulse_row(1, "11:00"), make_pulse_row(1, "11:30")],
    ):
        add_rows(tmp_path, "pulses", rows)
        windows = PulseWindows(
            stream_table(spark, str(tmp_path), "pulses"), str(tmp_path / "out")
        )
        windows.release_hours()
    assert collect_rows(windows.hours(), "hour_utc", "rotations") == [
        (utc_timestamp("2020-09-04 10:00"), 2)
    ]
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_long_session_is_preaggregated_to_one_row_before_windowing(
    spark, tmp_path, monkeypatch
):
    queries = []
    original_spells = pulse_windows._spells
    original_wait_for = pulse_windows.wait_for

    def observe_input_count(df, gap_seconds):
        return original_spells(
            df.observe("given", F.count_if(F.col("weight") > 0)), gap_seconds
        )

    monkeypatch.setattr(pulse_windows, "_spells", observe_input_count)
    monkeypatch.setattr(
        pulse_windows,
        "wait_for",
        lambda query: queries.append(query) or original_wait_for(query),
    )
    timestamps = [
        utc_timestamp("2020-09-04 10:00") + timedelta(seconds=n) for n in range(25_000)
    ]
    add_rows(tmp_path, "pulses", [(1, ts, 1, ts) for ts in timestamps])
    result_df = discover_jobs()["stream_running_spells"](spark, str(tmp_path))
    assert collect_rows(result_df.drop("mph")) == [
        (1, timestamps[0], timestamps[-1], 25_000)
    ]
    assert queries[0].recentProgress[0].observedMetrics["given"][0] == 1


@pytest.mark.parametrize("chunk_rows", [1, 7, 1000])
def test_sessionization_is_exact_for_any_chunk_size(
    spark, tmp_path, monkeypatch, chunk_rows
):
    rng, pulses = random.Random(0), []
    for device_id in (None, 2**62, 2**62 + 1):
        ts = utc_timestamp("2020-09-04 10:00")
        for _ in range(100):
            ts += timedelta(
                microseconds=rng.choice([0, 1, 4_999_999, 10_000_000, 10_000_001])
            )
            arrival = ts + timedelta(seconds=rng.choice([0, 0, 0, 30, 600, 601]))
            pulses.append((device_id, ts, rng.choice([0, 1, 1, 1, 1]), arrival))
    add_rows(tmp_path, "pulses", sorted(pulses, key=lambda row: row[3]))
    monkeypatch.setattr("nightmiles.streaming.stretches._CHUNK_ROWS", chunk_rows)
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        result_df = discover_jobs()["stream_running_spells"](spark, str(tmp_path))
    assert_matches_sql(result_df, "stream_running_spells", tmp_path)


def test_ongoing_session_closes_sessions_of_other_devices(spark, tmp_path):
    timestamps = [
        utc_timestamp("2020-09-04 10:00") + timedelta(seconds=10 * n) for n in range(70)
    ]
    add_rows(
        tmp_path,
        "pulses",
        [make_pulse_row(1, "10:00"), *((2, ts, 1, ts) for ts in timestamps)],
    )
    windows = PulseWindows(
        stream_table(spark, str(tmp_path), "pulses"), str(tmp_path / "out")
    )
    windows.detect_spells()
    assert collect_rows(windows.spells()) == [
        (1, timestamps[0], timestamps[0], 1, None)
    ]


def test_collector_writes_late_pulses_and_advances_markers_on_heartbeats(
    spark, tmp_path
):
    for rows in (
        [make_pulse_row(7, "10:01:05"), make_pulse_row(7, "12:30", 0)],
        [make_pulse_row(7, "10:00", 1, "23:00")] * 2,
    ):
        add_rows(tmp_path, "pulses", rows)
        stream_df = stream_table(spark, str(tmp_path), "pulses")
        collect(stream_df, str(tmp_path / "devices"), str(tmp_path / "state"))
    assert {
        path.name: path.read_text() for path in (tmp_path / "devices" / "7").iterdir()
    } == {
        "2020-09-04-10.csv": "2020-09-04T10:00:00Z,2\n2020-09-04T10:01:00Z,1\n",
        "MARKER": "2020-09-04-12",
    }


def test_minute_count_overflowing_int16_is_written_but_not_ingested(spark, tmp_path):
    pulses = (
        [make_pulse_row(7, "10:00")] * 32767
        + [make_pulse_row(7, "10:01")] * 32768
        + [make_pulse_row(7, "11:00")]
    )
    add_rows(tmp_path, "pulses", pulses)
    weekly_df = pulses_to_reports(
        spark, str(tmp_path), date(2020, 9, 4), str(tmp_path / "out")
    )
    assert collect_rows(weekly_df) == [
        (7, "2020-09-04T10:00:00.000Z", 32767, 32767, None)
    ]
    rejected_df = FactTable(spark, str(tmp_path / "out" / "table")).rejected()
    assert collect_rows(rejected_df, "line") == [(b"2020-09-04T10:01:00Z,32768",)]
    assert (tmp_path / "out" / "devices" / "7" / "2020-09-04-11.csv").exists()


def test_uploader_defers_open_hours_and_refreshes_on_startup_and_ingest(
    spark, tmp_path
):
    uploader = Uploader(
        FactTable(spark, str(tmp_path / "table")), str(tmp_path / "state")
    )

    def run_uploader(marker, *hours):
        """Add the hour files, run the uploader and return the stored reading count per refresh."""
        for hour in hours:
            content = f"2020-09-04T{hour}:00:07Z,5\n".encode()
            file_row = (
                hour,
                1,
                f"2020-09-04-{hour}.csv",
                utc_timestamp("2020-09-05 00:00"),
                content,
            )
            add_rows(tmp_path, "hour_files", [file_row])
        reading_counts = []
        uploader.serve(
            stream_table(spark, str(tmp_path), "hour_files"),
            partial(frame, spark, "markers", [(1, marker)]),
            refresh=lambda: reading_counts.append(uploader.table.readings().count()),
        )
        return reading_counts

    assert run_uploader("2020-09-04-11", 11) == [0]
    assert run_uploader("2020-09-04-11", 10) == [0, 1]
    assert collect_rows(uploader.held_files(), "file_id") == [(11,)]
    assert run_uploader("2020-09-04-11") == [1]
    assert run_uploader("2020-09-04-12") == [1, 2]
    assert uploader.held_files().isEmpty()


def test_uploader_recovers_from_failures_with_and_without_polling(spark, tmp_path):
    uploader = Uploader(
        FactTable(spark, str(tmp_path / "table")), str(tmp_path / "state")
    )
    file_row = (
        1,
        1,
        "2020-09-04-11.csv",
        utc_timestamp("2020-09-05 00:00"),
        b"2020-09-04T11:00:07Z,5\n",
    )
    add_rows(tmp_path, "hour_files", [file_row])

    def run_uploader(interval, *markers):
        """Run the uploader with one marker per pass, failing once the markers are exhausted."""
        remaining_markers = list(markers)
        stream_df = stream_table(spark, str(tmp_path), "hour_files")
        uploader.serve(
            stream_df,
            lambda: frame(spark, "markers", [(1, remaining_markers.pop(0))]),
            interval=interval,
        )

    for interval in (None, None, "1 second"):
        with pytest.raises(StreamingQueryException, match="pop from empty list"):
            run_uploader(interval)
    with pytest.raises(StreamingQueryException, match="pop from empty list"):
        run_uploader("1 second", "2020-09-04-11", "2020-09-04-11", "2020-09-04-12")
    assert collect_rows(uploader.table.readings(), "rotations") == [(5,)]
    run_uploader(None, *["2020-09-04-12"] * 2)
    assert collect_rows(uploader.table.readings(), "rotations") == [(5,)]
