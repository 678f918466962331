"""Check that every job with a reference SQL statement matches DuckDB's result for that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_reference_sql
from tillbook.plans import jobs
from tillbook.plans.sql import load_statements

JOBS = jobs()
STATEMENTS = load_statements()
SORTED_REPORTS = {
    "kpi_monthly",
    "channel_performance",
    "category_profit",
    "top_products",
    "category_return_rate",
    "rfm_summary",
    "cohort_retention",
}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since one job cannot saturate the cores on small inputs."""

    def run_job(name: str, source: str):
        return JOBS[name](spark, source).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["shop"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["shop"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("shop", ["typical", "messy", "empty"])
def test_job_matches_reference_sql(request, results, shop, name):
    expected = run_reference_sql(STATEMENTS[name], request.getfixturevalue(shop))
    assert_same_rows(
        results[name, shop].result(), expected, in_order=name in SORTED_REPORTS
    )
    assert shop == "empty" or expected.num_rows > 0
