"""Check that every plan with a SQL equivalent returns the same result on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hourvane.plans.catalogue import get_plans
from hourvane.plans.sql import load_statements
from tests.comparison import assert_same_table, run_sql

PLANS = get_plans()
STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Small jobs mostly wait, so they run concurrently."""

    def run_plan(name: str, data_dir: str):
        return PLANS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_plan, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_plan_matches_reference_sql(request, results, name, tables):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(tables))
    assert_same_table(results[name, tables].result(), expected)
    assert (
        expected.num_rows or tables != "awkward_dir"
    ), "the awkward tables must exercise the plan"


@pytest.mark.parametrize("name", sorted(PLANS.keys() - STATEMENTS.keys()))
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_plan_without_reference_sql_handles_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0
