"""Check that each job with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import tillbook
from tests.support import SMALL_SLICE_CONF, assert_matches_sql, session_settings
from tillbook.cli import AREAS, discover_jobs
from tillbook.plans.definitions import get_reference_sql

JOBS_WITH_SQL = {
    f"{area}-{name}": job
    for area in AREAS
    for name, job in discover_jobs(area).items()
    if get_reference_sql(job)
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Compare the selected jobs on one dataset, concurrently since each thread mostly waits."""
    data_dir = request.getfixturevalue(request.param)
    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)

    def compare(job):
        assert_matches_sql(job(spark, data_dir), job, data_dir)

    settings = SMALL_SLICE_CONF if request.param == "awkward_dir" else {}
    with session_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(compare, job) for job in jobs}


@pytest.mark.parametrize("job", JOBS_WITH_SQL.values(), ids=JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()


def test_every_sql_file_belongs_to_a_job():
    sql_dirs = (
        Path(tillbook.__file__).parent / name for name in ("plans", "streaming")
    )
    assert sum(len(list(sql_dir.rglob("*.sql"))) for sql_dir in sql_dirs) == len(
        JOBS_WITH_SQL
    )
