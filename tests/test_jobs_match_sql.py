"""Every job with a reference SQL query must return exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tallygate.plans.catalog import Job, jobs
from tests.support import to_multiset, run_sql


def get_job_sql(job: Job) -> str | None:
    module = f"{job.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), job.__name__.upper(), None
    )


JOBS_WITH_SQL = {name: job for name, job in jobs().items() if get_job_sql(job)}


@pytest.fixture(
    scope="module",
    params=["small_sample", "odd_data", "publishable_odd_data", "no_data"],
)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run jobs concurrently, since query planning dominates the runtime on small inputs."""

    def run_job(job: Job):
        return job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_job, job) for name, job in JOBS_WITH_SQL.items()}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(name, data_dir, results):
    actual = results[name].result()
    expected = run_sql(get_job_sql(JOBS_WITH_SQL[name]), data_dir)
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_reference_sql_returns_rows_for_edge_case_data(
    name, odd_data, publishable_odd_data
):
    statement = get_job_sql(JOBS_WITH_SQL[name])
    assert any(
        run_sql(statement, input_dir).num_rows
        for input_dir in (odd_data, publishable_odd_data)
    )
