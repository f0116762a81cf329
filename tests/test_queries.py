"""Compare every query that has a SQL equivalent against DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from firmlake.queries import (
    estimates,
    extraction,
    loads,
    marts,
    networks,
    quality,
    reports,
    serving,
    staging,
    standardise,
    streams,
)
from tests.compare import assert_tables_equal, queries_with_sql, run_sql

CORE_MODULES = (standardise, staging, marts, extraction, reports)
STATEFUL_MODULES = (loads, quality, serving, streams, networks, estimates)


@pytest.fixture(scope="module")
def results(request, spark, dirty_dir, data_root):
    """Run the selected queries in a thread pool, since each uses only one core on tiny tables."""
    data_dirs = {"dirty": dirty_dir, "sf0.001": data_root / "sf0.001"}
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]

    def run_case(query, sql, folder):
        return query(spark, str(data_dirs[folder])).toArrow(), run_sql(
            sql, data_dirs[folder]
        )

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["query"], case["folder"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["dirty"])
@pytest.mark.parametrize(("query", "sql"), queries_with_sql(*STATEFUL_MODULES))
def test_jobs_match_sql(results, query, sql, folder):
    assert_tables_equal(*results[query, folder].result())


@pytest.mark.parametrize("folder", ["dirty", "sf0.001"])
@pytest.mark.parametrize(("query", "sql"), queries_with_sql(*CORE_MODULES))
def test_models_and_reports_match_sql(results, query, sql, folder):
    assert_tables_equal(*results[query, folder].result())
