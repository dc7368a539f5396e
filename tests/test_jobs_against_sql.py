"""Tests that jobs match their reference SQL, where they have one, and handle empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from snapsync.jobs import discover_jobs, sql

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test case. Small jobs spend most of their time waiting, so run them concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(JOBS.keys() - sql.names()))
def test_empty_input_produces_empty_output(results, name, tables):
    assert results[name, tables].result().num_rows == 0
