"""Tests that every job with a reference SQL statement returns exactly that statement's result."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from mostrador.jobs import JOBS
from tests.compare import STATEMENTS, assert_same_rows, run_sql

# These jobs detect conditions that are too rare to occur in the small sample.
SAMPLES = {"discount_compliance": "large_sample"}

CASES = [
    (job, source)
    for job in STATEMENTS
    for source in (SAMPLES.get(job, "sample"), "awkward", "empty")
]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since one small job leaves most cores idle."""

    def run_job(job: str, source_dir: str) -> pa.Table:
        return JOBS[job](spark, source_dir).toArrow()

    selected = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["job"], test.callspec.params["source"])
        for test in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (job, source): pool.submit(run_job, job, request.getfixturevalue(source))
        for job, source in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "source"), CASES)
def test_job_matches_reference_sql(request, results, job, source):
    expected = run_sql(request.getfixturevalue(source), STATEMENTS[job])
    assert expected.num_rows or source == "empty"
    assert_same_rows(results[job, source].result(), expected)
