"""Tests that approximate jobs match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import as_tuples, run_reference_sql, sorted_tuples
from tillbook import Shop
from tillbook.distributed.frames import union_by_name
from tillbook.operators import sketches
from tillbook.plans import customers, products, reports
from tillbook.plans.sql import expand_subqueries, load_statements
from tillbook.sources.workspace import materialize


@pytest.fixture(params=["large", "messy", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def positions(sorted_values: list, value) -> tuple[int, int]:
    """Return the first and last 1-based positions of a value in a sorted list."""
    first = bisect_left(sorted_values, value) + 1
    last = bisect_right(sorted_values, value)
    assert first <= last, f"{value} does not occur"
    return first, last


def test_approx_distinct_buyers_are_within_two_percent(spark, source):
    exact_sql = """
        SELECT grain, if(grain = 'all', NULL, date_trunc(replace(grain, 'all', 'year'), order_date)::DATE),
               count(*), count(DISTINCT customer_id)
        FROM shop_orders, unnest(['month', 'quarter', 'year', 'all']) grains(grain)
        WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY ALL"""
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.02))
        for row in sorted_tuples(run_reference_sql(exact_sql, source))
    ]
    assert sorted_tuples(customers.approx_active_customers(spark, source)) == expected


def test_approx_quantiles_are_within_rank_error_bound(spark, source):
    exact_sql = f"""
        SELECT date_trunc('month', order_date)::DATE, channel, list(net_revenue ORDER BY net_revenue)
        FROM ({load_statements()["order_net_revenue_collapsed"]})
        WHERE status = 'completed' AND order_date IS NOT NULL
        GROUP BY ALL"""
    actual = sorted_tuples(reports.approx_order_value_quantiles(spark, source))
    for row, (month, channel, revenues) in zip(
        actual, sorted_tuples(run_reference_sql(exact_sql, source)), strict=True
    ):
        assert row[:3] == (month, channel, len(revenues))
        tolerance = 0.001 * len(revenues) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            first, last = positions(revenues, value)
            assert first - tolerance <= quantile * len(revenues) <= last + tolerance


def test_approx_rfm_scores_match_quintiles_within_rank_error_bound(spark, source):
    actual = sorted_tuples(customers.approx_rfm_scores(spark, source))
    expected = run_reference_sql(load_statements()["rfm_scores"], source).select(
        ["customer_id", "recency_days", "frequency", "monetary"]
    )
    assert [row[:4] for row in actual] == sorted_tuples(expected)
    tolerance = 0.001 * len(actual) + 1
    for column, sign in ((1, 1), (2, -1), (3, -1)):
        sorted_values = sorted(sign * row[column] for row in actual)
        scored = sorted({(sign * row[column], row[column + 3]) for row in actual})
        assert len(scored) == len(set(sorted_values))
        assert [score for _, score in scored] == sorted(score for _, score in scored)
        for value, score in scored:
            first, last = positions(sorted_values, value)
            assert (
                first - tolerance <= score / 5 * len(actual)
                and (score - 1) / 5 * len(actual) <= last + tolerance
            )


def test_best_sellers_match_exact_heavy_hitters(spark, source):
    exact_sql = """
        SELECT product_id, count(*) AS lines, sum(lines) OVER () AS total
        FROM shop_order_items WHERE product_id IS NOT NULL
        GROUP BY product_id QUALIFY 500 * lines >= total"""
    assert sorted_tuples(products.approx_best_sellers(spark, source)) == sorted_tuples(
        run_reference_sql(exact_sql, source)
    )


def test_best_sellers_finds_evenly_distributed_product_in_high_cardinality_input(spark):
    items_df = spark.range(200_000, numPartitions=7).selectExpr(
        "if(id % 100 = 0, -1, id) AS product_id"
    )
    assert as_tuples(sketches.best_sellers(items_df, min_share=0.01)) == [
        (-1, 2000, 200_000)
    ]


def test_best_sellers_runs_one_task_per_input_partition(spark):
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    context.setLocalProperty("spark.jobGroup.id", "best sellers")
    sketches.best_sellers(spark.range(1000, numPartitions=97).toDF("product_id"))
    context.setLocalProperty("spark.jobGroup.id", None)
    stages = (
        stage
        for job in tracker.getJobIdsForGroup("best sellers")
        for stage in tracker.getJobInfo(job).stageIds
    )
    assert max(tracker.getStageInfo(stage).numCompletedTasks for stage in stages) == 97


def test_overlaps_of_small_categories_are_exact(spark, source):
    expected = sorted_tuples(
        run_reference_sql(expand_subqueries("FROM $_category_overlap"), source)
    )
    assert sorted_tuples(customers.approx_category_overlap(spark, source)) == expected


def test_overlaps_of_large_categories_use_bounded_mergeable_sketches(spark):
    """Customers buy from every category whose ID divides their customer ID, so exact overlaps are known."""
    category_ids = (1, 2, 3, 5, 700)
    num_buyers = 1_470_000
    categories_df = spark.range(1).selectExpr(
        f"explode(array{category_ids}) AS category_id"
    )
    orders_df = spark.range(num_buyers).selectExpr(
        "id AS order_id", "id AS customer_id", "'completed' AS status"
    )
    items_df = orders_df.selectExpr(
        "order_id", f"explode(array{category_ids}) AS product_id"
    ).where("order_id % product_id = 0")
    null_columns = [
        f"NULL AS {name}"
        for name in ("order_date", "channel", "product_name", "unit_cost", "list_price")
    ]
    tables = {
        "orders": orders_df.selectExpr("*", *null_columns),
        "products": categories_df.selectExpr(
            "*", "category_id AS product_id", *null_columns
        ),
        "categories": categories_df.selectExpr(
            "*", "string(category_id) AS category_name"
        ),
    }
    overlapping_dfs = (
        items_df.where(predicate)
        for predicate in ("order_id < 900000", "order_id > 500000")
    )
    sketches_df = union_by_name(
        sketches.category_buyer_sketches(Shop.of(tables | {"order_items": df}))
        for df in overlapping_dfs
    )
    merged_df = materialize(sketches.merge_buyer_sketches(sketches_df))
    assert merged_df.selectExpr("max(length(buyers))").first()[0] <= 2**20
    pairs = as_tuples(sketches.category_overlap(merged_df))
    assert len(pairs) == 10
    for a, b, *estimates, overlap in pairs:
        exact_counts = [num_buyers / int(a), num_buyers / int(b)]
        assert estimates == pytest.approx(exact_counts, rel=0.015)
        assert overlap == pytest.approx(
            num_buyers / math.lcm(int(a), int(b)), abs=0.01 * max(exact_counts)
        )
