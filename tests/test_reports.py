"""Test report computation and publishing with twelve readings that cover every time boundary."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from nightmiles.operators import curves, reports
from nightmiles.operators.readings import FLEET_KEYS, parse_valid_readings
from nightmiles.plans import adhoc_sql
from nightmiles.plans.inputs import read_readings
from nightmiles.plans.reports import refresh_reports
from nightmiles.plans.standing_reports import (
    LIFETIME,
    PRIOR,
    STANDING_REPORTS,
    TOTAL,
    Report,
    ReportSet,
)
from nightmiles.session import scoped_settings
from nightmiles.sources import paths
from nightmiles.sources.report_store import ReportStore
from tests.awkward_data import make_raw_reading
from tests.support import utc_timestamp, data_folder, fetch_report, frame, collect_rows

AS_OF_DATE = date(2020, 11, 5)
COUNTS_BY_TIMESTAMP = {
    "2018-12-31T23:30:00": 5,
    "2019-01-01T03:00:00": 7,
    "2020-10-28T23:59:59": 10,
    "2020-10-29T00:00:00": 20,
    "2020-10-29T00:59:59": 30,
    "2020-11-01T05:30:00": 40,
    "2020-11-01T06:30:00": 50,
    "2020-11-04T15:59:59": 60,
    "2020-11-04T16:00:00": 70,
    "2020-11-04T17:00:00": 2,
    "2020-11-05T17:59:59": 3,
    "2020-11-05T18:00:00": 4,
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def raw(spark):
    rows = [
        make_raw_reading(1, f"{ts}Z", count, utc_timestamp(ts))
        for ts, count in COUNTS_BY_TIMESTAMP.items()
    ]
    return frame(spark, "readings", rows)


@pytest.fixture
def readings(raw):
    return parse_valid_readings(raw)


@pytest.fixture
def published(spark, tmp_path):
    return ReportSet(ReportStore.inside(spark, str(tmp_path)), FLEET_KEYS)


def parts(folder: Path) -> list[list[str]]:
    return [part.read_text().splitlines() for part in sorted(folder.glob("*.csv"))]


def test_weekly_window_starts_at_midnight_with_no_upper_bound(readings):
    weekly = reports.weekly_report(readings, AS_OF_DATE, FLEET_KEYS)
    running_totals = [total for (total,) in collect_rows(weekly, "cumsum_rotations")]
    assert running_totals == [50, 90, 140, 200, 270, 272, 275, 279]
    assert collect_rows(reports.prior_rotations(readings, AS_OF_DATE, FLEET_KEYS)) == [
        (22,)
    ]
    assert collect_rows(reports.compute_total_rotations(readings, FLEET_KEYS)) == [
        (22 + 279,)
    ]


def test_yearly_report_truncates_first_night_at_partition_boundary(readings):
    later_nights = [
        (date(2020, 10, 29), 60),
        (date(2020, 11, 1), 90),
        (date(2020, 11, 4), 60),
    ]
    later_nights += [(date(2020, 11, 5), 72), (date(2020, 11, 6), 7)]
    lifetime = reports.nightly_report(readings)
    yearly = reports.yearly_report(readings, AS_OF_DATE)
    assert collect_rows(lifetime, "day", "value") == [
        (date(2019, 1, 1), 12),
        *later_nights,
    ]
    assert collect_rows(yearly, "day", "value") == [
        (date(2019, 1, 1), 7),
        *later_nights,
    ]


def test_recent_activity_includes_december_only_with_cross_year(readings):
    december_df = readings.filter("year = 2018")
    january_date = date(2019, 1, 10)
    assert (
        collect_rows(reports.get_most_recent_activity(december_df, january_date)) == []
    )
    cross_year_df = reports.get_most_recent_activity(
        december_df, january_date, cross_year=True
    )
    assert collect_rows(cross_year_df) == [(1, utc_timestamp("2018-12-31 23:30"))]


def test_last_night_spans_twenty_five_local_hours(readings):
    last_night = curves.last_night_distance(readings, AS_OF_DATE, FLEET_KEYS)
    assert collect_rows(last_night, "active_hours", "rotations") == [(2, 5)]


def test_curve_includes_dst_fall_back_hour_twice(readings):
    curve = curves.with_plot_axes(curves.curve_from_readings(readings, AS_OF_DATE))
    assert collect_rows(curve, "lifetime_rotations", "local_hour")[:3] == [
        (72, datetime(2020, 10, 28, 20)),
        (112, datetime(2020, 11, 1, 1)),
        (162, datetime(2020, 11, 1, 1)),
    ]


def test_running_total_is_forward_filled_over_idle_hours(readings):
    filled = curves.fill_idle_hours(curves.curve_from_readings(readings, AS_OF_DATE))
    window_rotations = F.col("lifetime_rotations") - 22
    assert filled.agg(F.count("*"), F.sum(window_rotations)).first() == (187, 22_832)


def test_large_gap_is_filled_without_partition_skew(spark):
    rows = [
        (1, utc_timestamp(f"{year}-01-01 00:00"), 1, total)
        for total, year in enumerate((2024, 2224))
    ]
    schema = "device_id BIGINT, hour_utc TIMESTAMP, sum_rotations BIGINT, lifetime_rotations BIGINT"
    filled = curves.fill_idle_hours(frame(spark, schema, rows))
    row_counts = [
        n
        for (n,) in collect_rows(
            filled.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert (
        sum(row_counts) == 1_753_153
        and len(row_counts) == 4
        and max(row_counts) < 1.3 * min(row_counts)
    )


def test_publishing_preserves_single_null_sum(readings, published, tmp_path):
    published.refresh(readings, date(2000, 1, 1), [PRIOR])
    assert fetch_report(tmp_path / "public", PRIOR.name) == [
        ['"prior_rotations"', '""']
    ]
    assert collect_rows(published.read(PRIOR)) == [(None,)]


def test_refresh_fully_replaces_reports_and_retains_previous_versions(
    readings, published, tmp_path
):
    published.refresh(readings, AS_OF_DATE)
    published.refresh(readings.filter("year = 2018"), AS_OF_DATE)
    assert collect_rows(published.read_standing(), "report", "rotations") == [
        ("prior-7-day-window", 5),
        ("total-rotations", 5),
    ]
    assert fetch_report(tmp_path / "public", "1-year-window") == [['"value","day"']]
    results = sorted(map(parts, tmp_path.glob("results/*/total-rotations.csv")))
    assert results == [[['"total"', '"301"']], [['"total"', '"5"']]]


def test_publishing_across_file_systems_keeps_reports_available(
    spark, readings, tmp_path
):
    mount_key = f"fs.viewfs.mounttable.site{uuid.uuid4().hex}.link./www"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    public_dir = f"viewfs://{mount_key.split('.')[3]}/www/public"
    published = ReportSet(
        ReportStore(spark, str(tmp_path / "private"), public_dir), FLEET_KEYS
    )
    published.refresh(readings, AS_OF_DATE, [TOTAL])
    manifest = paths.read_text(spark, f"{public_dir}/{TOTAL.name}.json")

    def republish():
        for _ in range(50):
            paths.replace_text(spark, f"{public_dir}/{TOTAL.name}.json", manifest)
        published.refresh(readings.filter("year = 2018"), AS_OF_DATE, [TOTAL])

    with ThreadPoolExecutor() as pool:
        writer = pool.submit(republish)
        while not writer.done():
            assert fetch_report(tmp_path / "public", TOTAL.name)[0][1] in (
                '"301"',
                '"5"',
            )
    writer.result()
    assert collect_rows(published.read(TOTAL)) == [(5,)]


def test_retention_expires_runs_after_thirty_days_but_keeps_current_reports(
    readings, published
):
    for days, selected_reports in ((0, [TOTAL, PRIOR]), (1, [TOTAL]), (31, [TOTAL])):
        published.refresh(readings, AS_OF_DATE + timedelta(days=days), selected_reports)
    store = published.store
    assert [
        (version.as_of - AS_OF_DATE).days for version in store.kept(TOTAL.name)
    ] == [1, 31]
    obsolete = [
        (Path(f).parent.name, Path(f).name[:10]) for f in store.obsolete_folders()
    ]
    assert obsolete == [("results", "2020-11-05"), (TOTAL.name, "2020-11-05")]
    assert collect_rows(published.read(PRIOR)) == [(22,)]


def test_failed_report_leaves_published_reports_unchanged(readings, published):
    def fail(df, _as_of, _keys):
        return df.select(F.raise_error("disk full").cast("bigint").alias("total"))

    published.refresh(readings, AS_OF_DATE)
    before = collect_rows(published.read_standing())
    failing_report = Report("broken", fail, "total BIGINT", "total")
    with pytest.raises(Exception, match="disk full"):
        published.refresh(
            readings.filter("year = 2018"),
            AS_OF_DATE,
            [*STANDING_REPORTS, failing_report],
        )
    assert collect_rows(published.read_standing()) == before


def test_failed_manifest_update_rolls_back_published_reports(
    readings, published, monkeypatch
):
    def fail_on_yearly_manifest(spark, path, text):
        if path.endswith("1-year-window.json"):
            raise OSError("store unavailable")
        original_replace_text(spark, path, text)

    published.refresh(readings, AS_OF_DATE)
    before = collect_rows(published.read_standing())
    original_replace_text = paths.replace_text
    monkeypatch.setattr(paths, "replace_text", fail_on_yearly_manifest)
    with pytest.raises(OSError):
        published.refresh(readings.filter("year = 2018"), AS_OF_DATE)
    assert collect_rows(published.read_standing()) == before


def test_report_is_sorted_across_part_files(spark, tmp_path):
    device_reports = ReportSet(ReportStore.inside(spark, str(tmp_path)))
    with scoped_settings(spark, NO_COALESCE_CONF):
        device_reports.refresh(
            read_readings(spark, data_folder("sf0.001")), AS_OF_DATE, [LIFETIME]
        )
    part_files = fetch_report(tmp_path / "public", "lifetime")
    assert [part_files] == list(map(parts, tmp_path.glob("results/*/lifetime.csv")))
    rows = [
        line.replace('"', "").split(",") for part in part_files for line in part[1:]
    ]
    sort_keys = [(int(device_id), day) for device_id, _, day in rows]
    assert len(part_files) > 1 and {part[0] for part in part_files} == {
        '"device_id","value","day"'
    }
    assert sort_keys == sorted(sort_keys)


def test_refresh_discovers_new_day_partitions(spark, raw, tmp_path):
    totals = []
    for predicate in ("year < 2020", "year = 2020"):
        writer = raw.filter(predicate).write.partitionBy("year", "month", "day")
        writer.parquet(str(tmp_path / "readings.parquet"), mode="append")
        result = refresh_reports(
            spark, str(tmp_path), AS_OF_DATE, str(tmp_path / "out")
        )
        totals += collect_rows(result.filter("report = 'total-rotations'"), "rotations")
    assert totals == [(12,), (301,)]


def test_adhoc_sql_reproduces_weekly_report(spark, raw, readings, tmp_path):
    statement = """
        WITH hours AS (
          SELECT date_trunc('hour', from_iso8601_timestamp(datetime)) AS hour, sum(rotations) AS n
          FROM wheel GROUP BY 1
        )
        SELECT n, to_iso8601(hour) AS label, sum(n) OVER (ORDER BY hour) AS so_far
        FROM hours WHERE hour >= DATE '2020-10-29' ORDER BY hour DESC
    """
    with scoped_settings(spark, NO_COALESCE_CONF):
        run = adhoc_sql.execute(raw, statement, str(tmp_path), view="wheel")
    assert collect_rows(run.result()) == collect_rows(
        reports.weekly_report(readings, AS_OF_DATE, FLEET_KEYS)
    )
    assert [row.so_far for row in run.first_page(5)] == [279, 275, 272, 270, 200]
    assert [path.name for path in tmp_path.iterdir()] == [f"{run.name}.csv"]


def test_adhoc_sql_preserves_special_characters_and_timestamp_precision(raw, tmp_path):
    text = ' "a",\\ b\nc '
    statement = (
        f"SELECT r'{text}' AS text, TIMESTAMP '2024-01-02 03:04:05.678901' AS ts"
    )
    run = adhoc_sql.execute(raw, statement, str(tmp_path))
    assert collect_rows(run.result()) == [
        (text, utc_timestamp("2024-01-02 03:04:05.678901"))
    ]


@pytest.mark.parametrize(
    "columns",
    [
        "array(1, NULL), array(), map(1, 'a'), struct('' AS a, array(X'FF') AS b, NULL AS c)",
        "NULL",
        "''",
        r"'' AS a, string(NULL) AS a, r'\N' AS A, r'\\N' AS a_2, int(NULL) AS `a.b`",
        "X'00FF', X'', double('-Infinity'), 1.50, DATE '2024-01-02', INTERVAL 90 MINUTES",
    ],
)
def test_adhoc_sql_results_round_trip_for_any_schema(spark, raw, tmp_path, columns):
    statement = f"SELECT {columns}"
    run = adhoc_sql.execute(raw, statement, str(tmp_path))
    expected_df = spark.sql(statement)
    assert run.result().columns == expected_df.columns
    assert run.result().collect() == run.first_page() == expected_df.collect()


def test_adhoc_sql_supports_grouping_by_time_window(raw, tmp_path):
    statement = """
        SELECT window(ts, '1 day') AS day, sum(rotations) AS n
        FROM (SELECT from_iso8601_timestamp(datetime) AS ts, rotations FROM readings)
        WHERE ts < '2019' GROUP BY window(ts, '1 day')"""
    result = adhoc_sql.execute(raw, statement, str(tmp_path)).result()
    assert collect_rows(result, "day.start", "n") == [
        (utc_timestamp("2018-12-31 00:00"), 5)
    ]


def test_adhoc_sql_raises_on_invalid_statement(raw, tmp_path):
    with pytest.raises(PySparkException):
        adhoc_sql.execute(raw, "SELECT speed FROM readings", str(tmp_path))
