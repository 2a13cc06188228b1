"""Tests that every job expressible in SQL exactly matches its DuckDB reference query."""

import pytest

from nightmiles.plans import cross_checks
from nightmiles.plans.registry import discover_jobs
from nightmiles.sources.tables import SCHEMAS
from tests.support import (
    add_rows,
    assert_matches_sql,
    run_checks_concurrently,
    data_folder,
)

JOBS_WITHOUT_SQL = sorted(set(discover_jobs()) - set(cross_checks.list_job_names()))


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    def check_job(session, job):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert_matches_sql(discover_jobs()[job](session, awkward_dir), job, awkward_dir)

    return run_checks_concurrently(request, spark, check_job)


@pytest.fixture(scope="module")
def on_a_small_fleet(request, spark):
    def check_job(session, job):
        data_dir = data_folder("sf0.001")
        assert_matches_sql(discover_jobs()[job](session, data_dir), job, data_dir)

    return run_checks_concurrently(request, spark, check_job)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    def check_job(session, job):
        assert discover_jobs()[job](session, str(data_dir)).isEmpty()

    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        add_rows(data_dir, table_name, [])
    return run_checks_concurrently(request, spark, check_job)


@pytest.mark.parametrize(
    "job", [*JOBS_WITHOUT_SQL, "pulses_to_reports", "refresh_reports"]
)
def test_job_returns_no_rows_for_empty_tables(on_empty_tables, job):
    on_empty_tables[job].result()
