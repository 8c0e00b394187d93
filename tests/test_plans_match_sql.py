"""Tests that every plan expressible in SQL exactly matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from earshot.plans.index import all_plans, has_plain_sql, read_reference_sql
from tests.comparison import assert_same_table, run_sql

PLANS = all_plans()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected plans concurrently, since one small job leaves most cores idle."""

    def run_plan(name, data_dir):
        return PLANS[name](spark, data_dir).toArrow()

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    cases = [
        (params["name"], request.getfixturevalue(params["folder"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_plan, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(has_plain_sql, PLANS)))
def test_plan_matches_reference_sql(results, folder, name):
    expected = run_sql(read_reference_sql(name), folder)
    assert expected.num_rows, "an empty result would prove nothing"
    assert_same_table(results[name, folder].result(), expected)
