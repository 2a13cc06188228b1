"""Tests for the raw file archive. The corrupt file contents are synthetic."""

import uuid

import pytest

from nightmiles import cli
from nightmiles.operators import archive
from nightmiles.operators.readings import parse_valid_readings
from nightmiles.plans import archive as archive_jobs
from nightmiles.sources import device_folders
from nightmiles.sources.catalog import ExternalTable
from nightmiles.sources.csv_readings import read_csv_readings
from tests.support import frame, collect_rows

DAY_PREFIX = "rotations/year=2020/month=09/day=04"
CONTENTS = {
    f"{DAY_PREFIX}/2020-09-04-01.csv": b"2020-09-04T01:00:07Z,12\n2020-09-04T01:01:07Z,30\n",
    f"{DAY_PREFIX}/2020-09-04-02.csv": b"\x00\x002020-09-04T02:09:41Z,1\x003\r\n\xff\xc3\x00\n2020-09",
    f"{DAY_PREFIX}/2020-09-04-03.csv": b"\x00\x00\x00",
    f"{DAY_PREFIX}/2020-09-04-01.csv.bak": b"2020-09-04T01:00:07Z,\x0012\n",
}


@pytest.fixture
def store(tmp_path):
    """Create an archive on disk under a path that would be mangled if parsed as a URL."""
    root = tmp_path / "my store%20"
    for key, content in CONTENTS.items():
        (root / "7" / key).parent.mkdir(parents=True, exist_ok=True)
        (root / "7" / key).write_bytes(content)
    return root


def test_audit_reports_file_sizes_and_nul_counts(spark, store):
    audit_df = archive.audit(device_folders.read_archive(spark, str(store)))
    assert collect_rows(audit_df, "device_id", "n_bytes", "n_nul") == [
        (7, 3, 3),
        (7, 39, 4),
        (7, 48, 0),
    ]


def test_repair_rewrites_only_corrupt_archive_files_in_place(spark, store):
    clean_file, corrupt_file, all_nul_file, backup_file = (
        store / "7" / key for key in CONTENTS
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in (clean_file, backup_file)
    }
    cli.main(["repair", "--devices", str(store)])
    assert corrupt_file.read_bytes() == b"2020-09-04T02:09:41Z,13\r\n\xff\xc3\n2020-09"
    assert all_nul_file.read_bytes() == b""
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes
    assert len(list(clean_file.parent.iterdir())) == len(CONTENTS)


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = frame(
        spark,
        "device_id BIGINT, name STRING, content BINARY",
        [(7, "../8/MARKER", b"")],
    )
    with pytest.raises(Exception, match="leaves the folder"):
        device_folders.write_files(files_df, str(tmp_path))


def test_csv_archive_is_read_with_fact_table_schema(spark, store):
    raw_df = read_csv_readings(spark, str(store / "7" / "rotations"), device_id=7)
    assert raw_df.dtypes == frame(spark, "readings", []).dtypes
    assert collect_rows(parse_valid_readings(raw_df), "rotations", "month") == [
        (12, 9),
        (13, 9),
        (30, 9),
    ]


def test_repair_is_idempotent(spark, awkward_dir, tmp_path):
    first, second = (
        collect_rows(
            archive_jobs.repair_corrupt_files(spark, awkward_dir, str(tmp_path))
        )
        for _ in "12"
    )
    assert first == second


def test_day_partitions_appear_in_catalog_after_recovery(spark, tmp_path):
    def add_day_partition(day):
        partition_dir = (
            tmp_path / "rotations" / "year=2020" / "month=09" / f"day={day:02d}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "lines.csv").write_text(
            f'"2020-09-04T01:00:07Z","{day}"\ntorn\n'
        )

    table = ExternalTable(spark, f"test_{uuid.uuid4().hex}", "rotations")
    add_day_partition(4)
    table.declare(str(tmp_path / "rotations"))
    table.recover_partitions()
    add_day_partition(5)
    assert collect_rows(table.readings(), "day", "rotations") == [(4, 4)]
    for _ in range(2):
        table.declare(str(tmp_path / "rotations"))
        table.recover_partitions()
        assert collect_rows(table.readings(), "day", "rotations") == [(4, 4), (5, 5)]


def test_compacted_table_with_missing_lines_is_not_published(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def write_with_missing_rows(tables):
        original_write_tables(
            {path: df.filter("device_id <> 2") for path, df in tables.items()}
        )

    original_write_tables = archive_jobs.write_tables
    monkeypatch.setattr(archive_jobs, "write_tables", write_with_missing_rows)
    with pytest.raises(RuntimeError, match="every line"):
        archive_jobs.compact_stored_files(spark, awkward_dir, str(tmp_path))
    assert not (tmp_path / "public").exists()
