"""Tests for upload passes and the fact table. The corrupt file contents are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from nightmiles.operators.hour_files import with_source_hour
from nightmiles.operators.lines import is_valid_line, validate_lines, render_hour_files
from nightmiles.operators.readings import hourly_sums, parse_valid_readings
from nightmiles.plans import ingest
from nightmiles.plans.inputs import read_readings
from nightmiles.sources import fact_table
from nightmiles.sources.fact_table import FactTable
from nightmiles.sources.journal import Journal
from nightmiles.sources.nightly_totals import NightlyTotals
from nightmiles.streaming.uploader import Uploader
from tests.awkward_data import make_raw_reading
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    frame,
    query_rows,
    collect_rows,
)


def make_hour_file(
    file_id, hour_label, *counts, device_id=1, received="2020-09-15 00:00"
):
    lines = [
        f"{hour_label[:10]}T{hour_label[11:]}:0{minute}:07Z,{count}\n"
        for minute, count in enumerate(counts)
    ]
    return (
        file_id,
        device_id,
        f"{hour_label}.csv",
        utc_timestamp(received),
        "".join(lines).encode(),
    )


FILES = [
    make_hour_file(1, "2020-09-13-23", 1),
    make_hour_file(2, "2020-09-14-10", 10, 20),
    make_hour_file(3, "2020-09-14-11", 100, "1\x003", "\xff"),
]


@pytest.fixture
def uploader(spark, tmp_path):
    return Uploader(FactTable(spark, str(tmp_path / "table")), str(tmp_path / "state"))


def run_upload_pass(uploader, files, marker="2020-09-14-12"):
    spark = uploader.table.spark
    markers_df = frame(spark, "markers", [(1, marker), (2, marker)])
    return uploader.run_pass(frame(spark, "hour_files", files), markers_df)


def collect_rotation_counts(uploader):
    return [count for (count,) in collect_rows(uploader.table.readings(), "rotations")]


def test_only_hours_before_marker_are_stored_and_released(uploader):
    files = [*FILES, (4, 1, "notes.v2.csv", utc_timestamp("2020-09-15 00:00"), b"")]
    result = run_upload_pass(uploader, files, marker="2020-09-14-11")
    assert result.n_moved == 2 and collect_rotation_counts(uploader) == [1, 10, 20]
    assert collect_rows(result.receipts, "file_id", "status")[2:] == [
        (3, "open"),
        (4, "bad_name"),
    ]
    assert collect_rows(uploader.released_files(), "file_id") == [(1,), (2,)]


def test_upload_pass_is_idempotent(uploader, tmp_path):
    first_receipts = collect_rows(run_upload_pass(uploader, FILES).receipts)
    stored_paths = sorted((tmp_path / "table").rglob("*"))
    rerun_result = run_upload_pass(uploader, FILES)
    assert (
        rerun_result.n_moved == 0
        and collect_rows(rerun_result.receipts) == first_receipts
    )
    assert sorted((tmp_path / "table").rglob("*")) == stored_paths
    assert any("year=2020/month=9/day=13" in str(path) for path in stored_paths)
    assert collect_rows(
        uploader.table.rejected(), "file_name", "line_no", "verdict", "line"
    ) == [("2020-09-14-11.csv", 3, "bad_count", "2020-09-14T11:02:07Z,\xff".encode())]


def test_latest_file_version_replaces_only_its_device_hour(uploader):
    run_upload_pass(
        uploader, [*FILES, make_hour_file(4, "2020-09-14-10", 500, device_id=2)]
    )
    run_upload_pass(
        uploader, [make_hour_file(5, "2020-09-14-10", 7, received="2020-09-16 00:00")]
    )
    assert collect_rotation_counts(uploader) == [1, 7, 13, 100, 500]

    uploader.table.compact(whole=True)
    stale_result = run_upload_pass(uploader, [make_hour_file(6, "2020-09-14-10", 999)])
    assert collect_rows(stale_result.receipts, "status", "released") == [
        ("replaced", True)
    ]
    assert collect_rotation_counts(uploader) == [1, 7, 13, 100, 500]

    run_upload_pass(
        uploader, [make_hour_file(7, "2020-09-14-10", received="2020-09-17 00:00")]
    )
    assert collect_rotation_counts(uploader) == [1, 13, 100, 500]
    table = uploader.table
    assert collect_rows(hourly_sums(table.hourly_sums())) == collect_rows(
        hourly_sums(table.readings())
    )


def test_compacting_recent_loads_does_not_rewrite_base_data(uploader):
    run_upload_pass(uploader, FILES)
    for day in (16, 17):
        run_upload_pass(
            uploader,
            [make_hour_file(day, "2020-09-14-10", day, "x", received=f"2020-09-{day}")],
        )
    table = uploader.table
    views = (table.readings, table.hourly_sums, table.files, table.rejected)
    rows_before = [collect_rows(view()) for view in views]

    table.compact()
    assert {Path(folder).name for folder in table.obsolete_folders()} == {
        "entry=2",
        "entry=3",
    }
    scanned_entries = {
        Path(file).parts[-5] for file in table.readings().inputFiles() if "day=" in file
    }
    assert scanned_entries == {"entry=1", "entry=4"}
    assert [
        collect_rows(view()) for view in views
    ] == rows_before and collect_rotation_counts(uploader) == [1, 13, 17, 100]


def test_compaction_limits_journal_entry_growth(spark, tmp_path):
    table = FactTable(spark, str(tmp_path))
    entry_counts = []
    for load_number in range(1, 10):
        file = make_hour_file(
            load_number, f"2020-09-14-{10 + load_number % 4}", load_number
        )
        table.load(with_source_hour(frame(spark, "hour_files", [file])))
        table.compact_if_due(fan_in=3)
        entry_counts.append(len(Journal(spark, str(tmp_path), {}).entries()))
    assert entry_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5]
    for df in (table.readings(), table.hourly_sums()):
        assert collect_rows(df, "rotations") == [(6,), (7,), (8,), (9,)]


def test_folder_pass_reads_only_new_or_modified_closed_hours(uploader, tmp_path):
    def run_pass():
        result = uploader.run_folder_pass(str(device_dir.parent))
        return result.n_moved, collect_rows(result.receipts, "file_name", "status")

    device_dir = tmp_path / "devices" / "1"
    device_dir.mkdir(parents=True)
    for _, _, name, _, content in FILES:
        (device_dir / name).write_bytes(content)
    (device_dir / "MARKER").write_text("2020-09-14-11")
    open_hour_receipt = ("2020-09-14-11.csv", "open")
    assert run_pass()[0] == 2 and collect_rotation_counts(uploader) == [1, 10, 20]
    assert run_pass() == (0, [open_hour_receipt])
    (device_dir / "2020-09-14-10.csv").write_bytes(b"")
    assert run_pass() == (1, [("2020-09-14-10.csv", "ingested"), open_hour_receipt])
    assert collect_rotation_counts(uploader) == [1]


def test_rollup_skips_recent_partitions_and_persists_across_loads(uploader):
    table = uploader.table
    october_file = make_hour_file(4, "2020-10-01-00", 2, 3)
    run_upload_pass(uploader, [*FILES, october_file], marker="2020-11-01-00")
    sums_before = collect_rows(table.hourly_sums())
    for _ in range(2):
        table.roll_up(before=date(2020, 10, 1))
    assert collect_rows(table.rows(), "rotations", "n_folded") == [
        (1, 1),
        (2, None),
        (3, None),
        (30, 2),
        (113, 2),
    ]
    assert collect_rows(table.hourly_sums()) == sums_before
    assert table.obsolete_folders() == [
        f"{table.root}/readings/entry=1/year=2020/month=9"
    ]

    run_upload_pass(
        uploader,
        [make_hour_file(5, "2020-09-14-10", 7, 8, received="2020-09-16 00:00")],
    )
    for full_compaction in (False, True):
        table.compact(full_compaction)
        assert collect_rotation_counts(uploader) == [1, 2, 3, 7, 8, 113]
        assert collect_rows(hourly_sums(table.hourly_sums())) == collect_rows(
            hourly_sums(table.readings())
        )


def test_rollup_with_missing_rows_is_not_committed(uploader, monkeypatch):
    def write_with_missing_rows(tables):
        original_write_tables({path: df.limit(2) for path, df in tables.items()})

    run_upload_pass(uploader, FILES)
    original_write_tables = fact_table.write_tables
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="add up"):
        patch.setattr(fact_table, "write_tables", write_with_missing_rows)
        uploader.table.roll_up(before=date(2021, 1, 1))
    assert collect_rotation_counts(uploader) == [1, 10, 13, 20, 100]
    uploader.table.roll_up(before=date(2021, 1, 1))
    assert collect_rotation_counts(uploader) == [1, 30, 113]


def test_failed_load_does_not_commit_rows_or_release_files(uploader, monkeypatch):
    def write_then_fail(tables):
        original_write_tables(tables)
        raise OSError("executor lost")

    run_upload_pass(uploader, FILES[:2])
    resent_files = [make_hour_file(5, "2020-09-14-10", 7, received="2020-09-16 00:00")]
    original_write_tables = fact_table.write_tables
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(fact_table, "write_tables", write_then_fail)
        run_upload_pass(uploader, resent_files)
    assert collect_rotation_counts(uploader) == [1, 10, 20]
    assert collect_rows(uploader.released_files(), "file_id") == [(1,), (2,)]
    run_upload_pass(uploader, resent_files)
    assert collect_rotation_counts(uploader) == [1, 7]


def test_replacing_mispartitioned_reading_deletes_its_nightly_total(spark, tmp_path):
    mispartitioned_reading = make_raw_reading(
        1, "1970-01-01T00:00:09Z", 5, utc_timestamp("2020-09-14 10:00")
    )
    totals = NightlyTotals(spark, str(tmp_path))
    totals.seed(
        parse_valid_readings(frame(spark, "readings", [mispartitioned_reading]))
    )
    changes_df = totals.apply(with_source_hour(frame(spark, "hour_files", FILES[1:2])))
    assert collect_rows(changes_df) == [
        (1, date(1970, 1, 1), "delete", 5, None),
        (1, date(2020, 9, 14), "insert", None, 30),
    ]
    assert collect_rows(totals.read()) == [(1, date(2020, 9, 14), 30)]


def test_incremental_nightly_update_is_idempotent_and_matches_full_recompute(
    spark, awkward_dir, tmp_path
):
    ingest.incremental_nightly_update(spark, awkward_dir, str(tmp_path))
    assert ingest.incremental_nightly_update(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()
    recomputed = query_rows(
        awkward_dir,
        """SELECT device_id, (ts + INTERVAL 8 HOUR)::DATE, sum(rotations)::BIGINT
           FROM merged_readings GROUP BY ALL""",
    )
    assert_same_rows(
        collect_rows(NightlyTotals(spark, str(tmp_path / "nightly")).read()), recomputed
    )


def test_typed_load_is_idempotent_and_quarantines_invalid_rows_unchanged(
    spark, awkward_dir, tmp_path
):
    runs = [
        collect_rows(ingest.load_typed_readings(spark, awkward_dir, str(tmp_path)))
        for _ in "12"
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "public" / "quarantine"))
    invalid_rows = query_rows(
        awkward_dir,
        """SELECT * EXCLUDE (ts) FROM parsed_readings
           WHERE (rotations >= 1 AND date_trunc('hour', ts) = source_hour) IS NOT TRUE""",
    )
    assert runs[0] == runs[1]
    assert_same_rows(collect_rows(quarantine_df.drop("verdict")), invalid_rows)


def test_readings_round_trip_through_exported_files(spark, awkward_dir):
    readings_df = read_readings(spark, awkward_dir)
    valid_lines_df = validate_lines(render_hour_files(readings_df)).filter(
        is_valid_line()
    )
    columns = ("device_id", "unix_seconds(ts)", "rotations")
    assert collect_rows(valid_lines_df.selectExpr(*columns)) == collect_rows(
        readings_df.selectExpr(*columns)
    )
