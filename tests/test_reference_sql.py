"""Compare every batch job that has an exact expected result against its reference SQL.

Query planning dominates run time on such small datasets, so jobs run concurrently.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from settlekit.cli import discover_jobs
from settlekit.operators.skew import HOT_KEY_ROWS_SETTING
from settlekit.plans import streams
from settlekit.plans.reference_sql import has_reference_sql, reference_sql
from tests.oracle import assert_matches_sql

EXACT_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if has_reference_sql(name) and job.__module__ != streams.__name__
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, data_dir) -> Iterator[dict[tuple, Future]]:
    """Submit one comparison per selected test, in test order, and yield the futures."""
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set(HOT_KEY_ROWS_SETTING, "2")
    setups = {
        "awkward": (low_threshold_session, awkward_dir),
        "ordinary": (spark, str(data_dir / "sf0.001")),
    }

    def compare(data: str, name: str) -> int:
        session, source_dir = setups[data]
        result = EXACT_JOBS[name](session, source_dir)
        return assert_matches_sql(result, source_dir, reference_sql(name))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["data"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("data", ["awkward", "ordinary"])
def test_job_matches_reference_sql(comparisons, data, name):
    row_count = comparisons[data, name].result()
    assert (
        row_count > 0 or data == "ordinary"
    ), "the awkward data must give every job work to do"
