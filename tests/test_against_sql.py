"""Compare jobs that have reference SQL against DuckDB, and run all jobs on empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from emberwatch.catalog import discover_jobs
from emberwatch.expected import SQL_FILES, load_expected_sql
from tests.support import assert_same_rows, collect_records, run_sql

JOBS = discover_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in SQL_FILES]

# Maps each dataset fixture to the SparkSession fixture used to run jobs on it.
SESSIONS = {
    "sample_data": "spark",
    "awkward_data": "spark_without_broadcasts",
    "empty_data": "spark",
}


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected test case. Jobs run concurrently because small jobs leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["data"], case["name"]): pool.submit(
                lambda job, spark, data_dir: collect_records(job(spark, data_dir)),
                JOBS[case["name"]],
                request.getfixturevalue(SESSIONS[case["data"]]),
                request.getfixturevalue(case["data"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_job_matches_reference_sql(request, results, data, name):
    expected = run_sql(request.getfixturevalue(data), load_expected_sql(name))
    assert expected, "the data should give the job something to find"
    assert_same_rows(results[data, name].result(), expected)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["empty_data"])
def test_job_handles_empty_tables(results, empty_data, data, name):
    expected = run_sql(empty_data, load_expected_sql(name)) if name in SQL_FILES else []
    assert_same_rows(results[data, name].result(), expected)
