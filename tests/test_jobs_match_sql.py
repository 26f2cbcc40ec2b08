"""Compare every exact job with its reference SQL on sample, edge-case and empty tables.

The edge-case tables are tested a second time with broadcast joins disabled.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from tillflow.plans.catalog import all_jobs
from tillflow.plans.plain_sql import list_sql_jobs, build_job_sql


@pytest.fixture(scope="module")
def results(request):
    """Run all selected cases concurrently, since scheduling overhead dominates job runtime on small tables."""

    def run_job(job: str, spark, data_dir: str):
        result_df = all_jobs()[job](spark, data_dir)
        return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    keys = [(case["job"], case["session"], case["tables"]) for case in cases]
    yield {
        key: pool.submit(run_job, key[0], *map(request.getfixturevalue, key[1:]))
        for key in keys
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "session, tables",
    [
        ("spark", "sample_dir"),
        ("spark", "odd_dir"),
        ("spark", "empty_dir"),
        ("spark_at_scale", "odd_dir"),
    ],
)
@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_reference_sql(request, results, job, session, tables):
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(tables), build_job_sql(job)
    )
    columns, rows = results[job, session, tables].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or tables == "empty_dir"
