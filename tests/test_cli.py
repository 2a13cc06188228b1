"""End-to-end tests for the CLI commands, from raw pulses to published files."""

from nightmiles import cli
from tests.support import (
    add_rows,
    utc_timestamp,
    fetch_report,
    query_rows,
    collect_rows,
)


def run(command: str, **paths) -> None:
    options = [arg for name, path in paths.items() for arg in (f"--{name}", str(path))]
    assert cli.main([*command.split(), *options]) == 0


def read_published_total(public_dir) -> int:
    ((_header, total),) = fetch_report(public_dir, "total-rotations")
    return int(total.strip('"'))


def test_collect_ingest_compact_and_refresh(spark, tmp_path, capsys):
    timestamps = [
        utc_timestamp(f"2024-11-04 {time_str}")
        for time_str in ("10:00", "10:00", "10:30", "11:00")
    ]
    add_rows(tmp_path, "pulses", [(7, ts, 1, ts) for ts in timestamps])
    devices_dir, table_dir, public_dir = (
        tmp_path / name for name in ("devices", "table", "public")
    )
    run(
        "collect --once", source=tmp_path, devices=devices_dir, state=tmp_path / "state"
    )
    run("ingest", devices=devices_dir, table=table_dir)
    run("compact", table=table_dir)
    run(
        "refresh --whole-fleet --lifetime",
        table=table_dir,
        results=tmp_path / "runs",
        public=public_dir,
    )
    assert "1 files moved" in capsys.readouterr().out
    assert (
        read_published_total(public_dir) == 3
        and len(list(public_dir.glob("*.json"))) == 5
    )


def test_upload_once(spark, awkward_dir, tmp_path):
    paths = {name: tmp_path / name for name in ("table", "results", "public")}
    run("upload --once --whole-fleet --as-of 2024-11-05", source=awkward_dir, **paths)
    expected = query_rows(
        awkward_dir, "SELECT sum(rotations)::BIGINT FROM merged_readings"
    )
    assert [(read_published_total(paths["public"]),)] == expected


def test_sql_prints_first_page(spark, awkward_dir, tmp_path, capsys):
    statement = "SELECT max(year) AS newest FROM readings"
    cli.main(["sql", statement, "--source", awkward_dir, "--results", str(tmp_path)])
    assert capsys.readouterr().out.split() == ["newest", "2024"]


def test_watch_appends_closed_minute_windows(spark, tmp_path):
    timestamps = [
        utc_timestamp(f"2024-11-04 {time_str}")
        for time_str in ("10:00:05", "10:00:40", "11:20")
    ]
    add_rows(tmp_path, "pulses", [(7, ts, 1, ts) for ts in timestamps])
    run(
        "watch minutes --once --files-per-batch 1",
        source=tmp_path,
        state=tmp_path / "state",
    )
    minutes_df = spark.read.parquet(str(tmp_path / "state" / "minutes"))
    assert collect_rows(minutes_df) == [(7, utc_timestamp("2024-11-04 10:00"), 2)]
