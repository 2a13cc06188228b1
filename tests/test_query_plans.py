"""Check executed Spark plans for the properties that let jobs scale to a large fleet."""

import re
from datetime import date

import pytest

from nightmiles.operators import reports
from nightmiles.plans.inputs import read_readings
from nightmiles.plans.registry import discover_jobs
from nightmiles.session import scoped_settings
from nightmiles.sources.fact_table import FactTable
from nightmiles.streaming.uploader import Uploader
from tests.support import utc_timestamp, frame

UNSCALABLE_PLAN_PATTERN = "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython"
SEARCH_JOBS = ["furthest_place", "places_within_radius"]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FULL_METADATA_CONF = {"spark.sql.maxMetadataStringLength": "1000"}
QUERY_STAGE_NODES = ("ShuffleQueryStage", "BroadcastQueryStage", "ResultQueryStage")


def get_executed_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def collect_file_scans(node, ancestors=()) -> list[tuple[dict, tuple[str, ...]]]:
    """Return each file scan's metadata and the operators between it and its first shuffle."""
    name = node.nodeName()
    if name.startswith("Scan parquet"):
        fields = ("Location", "ReadSchema", "PartitionFilters", "PushedFilters")
        return [({field: node.metadata().apply(field) for field in fields}, ancestors)]
    if name == "AdaptiveSparkPlan":
        return collect_file_scans(node.executedPlan())
    children = [node.children().apply(n) for n in range(node.children().size())]
    subplans = [node.plan()] if name in QUERY_STAGE_NODES else children
    ancestors = () if name == "Exchange" else (*ancestors, name)
    return [scan for child in subplans for scan in collect_file_scans(child, ancestors)]


@pytest.fixture
def computed(spark, monkeypatch):
    """Capture the physical plans of DataFrame actions run during a test, including checkpoints."""
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(self, *args, **kwargs):
            plans.append(self._jdf.queryExecution().executedPlan())
            return action(self, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, capture_plan(getattr(dataframe_cls, name))
        )
    with scoped_settings(spark, NO_BROADCAST_CONF | FULL_METADATA_CONF):
        yield plans


def find_scans_reading_column(plans, column) -> list[tuple[dict, tuple[str, ...]]]:
    scans = (scan for plan in plans for scan in collect_file_scans(plan))
    return [
        scan for scan in scans if re.search(rf"\b({column}):", scan[0]["ReadSchema"])
    ]


@pytest.mark.parametrize("job", SEARCH_JOBS)
def test_searches_use_only_equi_joins(spark, awkward_dir, job):
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN,
        get_executed_plan(discover_jobs()[job](spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "job", [*SEARCH_JOBS, "classify_species", "places_reached_by_hops"]
)
def test_no_cartesian_or_nested_loop_joins_when_broadcast_is_disabled(
    spark, awkward_dir, computed, job
):
    discover_jobs()[job](spark, awkward_dir).collect()
    assert not any(
        re.search("Cartesian|NestedLoop", plan.toString()) for plan in computed
    )


def test_route_search_shuffles_once_per_iteration(spark, awkward_dir, computed):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        discover_jobs()["places_reached_by_hops"](spark, awkward_dir)
    plans = [plan.toString().partition("== Initial Plan ==")[0] for plan in computed]
    iteration_plans = [plan for plan in plans if "AS goes_on" in plan]
    assert iteration_plans and all(
        plan.count("Exchange hashpartitioning") == 1 for plan in iteration_plans
    )


def test_upload_pass_prunes_scans_to_incoming_dates(spark, tmp_path, computed):
    uploader = Uploader(
        FactTable(spark, str(tmp_path / "table")), str(tmp_path / "state")
    )
    markers = frame(spark, "markers", [(1, "2021-01-01-00")])
    for file_id, day in enumerate(("2020-03-05", "2020-09-14", "2020-09-14")):
        computed.clear()
        file_row = (
            file_id,
            1,
            f"{day}-10.csv",
            utc_timestamp("2021-01-01 00:00"),
            f"{day}T10:00:07Z,5".encode(),
        )
        uploader.run_pass(
            frame(spark, "hour_files", [file_row]), markers
        ).receipts.collect()
    scans = [
        metadata for metadata, _ in find_scans_reading_column(computed, "source_hour")
    ]
    assert {"sums", "files"} == {
        re.search(r"table/(\w+)", s["Location"])[1] for s in scans
    }
    for metadata in scans:
        assert re.search(
            r"source_month#\d+ >= 2020-09-01", metadata["PartitionFilters"]
        )
        assert "GreaterThanOrEqual(source_date,2020-09-14)" in metadata["PushedFilters"]


def test_timestamp_filter_is_pushed_down_to_scan(spark, awkward_dir):
    recent_df = read_readings(spark, awkward_dir, since=date(2024, 10, 29))
    scan = recent_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert "GreaterThanOrEqual(datetime,2024-10-28)" in scan.metadata().apply(
        "PushedFilters"
    )


def test_reports_prune_fact_table_partitions(spark, awkward_dir, tmp_path):
    table = FactTable(spark, str(tmp_path))
    table.seed(read_readings(spark, awkward_dir))
    plan = get_executed_plan(reports.yearly_report(table.readings(), date(2024, 11, 5)))
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ >= 2023", plan)
