"""Tests for aggregations that size their tasks by row count, using synthetic shop data."""

from collections.abc import Iterator
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.comparison import assert_same_rows, run_reference_sql
from tests.shops import rows, write_shop
from tillbook import Shop
from tillbook.distributed import grouping
from tillbook.distributed.components import connected_components
from tillbook.operators.baskets import Baskets, product_pairs
from tillbook.plans import jobs
from tillbook.plans.sql import load_statements

JOBS = jobs()
ROWS_PER_TASK = 1000


@pytest.fixture(scope="module")
def varied(tmp_path_factory) -> str:
    """Write single-file tables where line IDs are sparse and nearly every order line has a distinct grouping key."""
    orders = (
        (n, n, f"2025-{n % 11 + 1:02d}-15", "completed", "web") for n in range(1000)
    )
    order_items = ((1000 * n, n // 4, n % 1200, 1, 5, 0) for n in range(4000))
    return write_shop(
        tmp_path_factory.mktemp("varied"),
        categories=rows(
            "category_id category_name", *((n, f"Shelf {n}") for n in range(4))
        ),
        products=rows(
            "product_id category_id unit_cost", *((n, n % 4, 3) for n in range(1200))
        ),
        orders=rows("order_id customer_id order_date status channel", *orders),
        order_items=rows(
            "order_item_id order_id product_id quantity unit_price discount_amount",
            *order_items,
        ),
    )


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def assert_exact(spark, monkeypatch):
    """Check a job against its reference SQL, forcing even small inputs to be split across tasks."""

    def assert_matches_sql(job_name: str, source: str) -> None:
        monkeypatch.setattr(grouping, "ROWS_PER_TASK", 1)
        monkeypatch.setattr(grouping, "MAX_TASKS", 9)
        assert_same_rows(
            JOBS[job_name](spark, source),
            run_reference_sql(load_statements()[job_name], source),
        )

    return assert_matches_sql


def measure_groups_per_task(df: DataFrame) -> float:
    """Execute `df` and return the highest mean number of groups per task among its map-side aggregations."""

    def walk_plan(node) -> Iterator[float]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan())
        elif (
            node_type == "HashAggregateExec"
            and node.requiredChildDistributionExpressions().isEmpty()
        ):
            yield node.metrics().apply(
                "numOutputRows"
            ).value() / node.execute().getNumPartitions()
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return max(walk_plan(df._jdf.queryExecution().executedPlan()))


def test_sales_cube_bounds_customers_per_task(spark, varied, messy, assert_exact):
    assert measure_groups_per_task(JOBS["sales_cube"](spark, varied)) <= ROWS_PER_TASK
    assert_exact("sales_cube", messy)


def test_product_families_bounds_edges_per_task(
    spark, varied, messy, assert_exact, monkeypatch
):
    groups_per_task = []

    def spy_connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
        groups_per_task.append(measure_groups_per_task(edges_df))
        return connected_components(nodes_df, edges_df)

    with monkeypatch.context() as patch:
        patch.setattr(
            "tillbook.operators.baskets.connected_components", spy_connected_components
        )
        assert (
            JOBS["product_families"](spark, varied).where("family_size = 4").count()
            == 1200
        )
    assert groups_per_task[0] <= ROWS_PER_TASK
    assert_exact("product_families", messy)


def test_product_pairs_bounds_pairs_per_task(spark, varied, messy, assert_exact):
    assert (
        measure_groups_per_task(JOBS["product_pairs"](spark, varied)) <= ROWS_PER_TASK
    )
    assert_exact("product_pairs", messy)


def test_task_sizing_includes_pairs_from_bulk_baskets(spark):
    order_items_df = spark.range(600, numPartitions=1).selectExpr(
        "id div 60 AS order_id", "id AS product_id"
    )
    orders_df = spark.range(10).selectExpr("id AS order_id", "'completed' AS status")
    pairs_df = product_pairs(
        Baskets.of(Shop.of({"orders": orders_df, "order_items": order_items_df}), 10),
        min_baskets=1,
    )
    assert pairs_df.count() == 10 * 60 * 59 // 2
    assert (
        max(
            pq.read_metadata(urlparse(file).path).num_rows
            for file in pairs_df.inputFiles()
        )
        <= ROWS_PER_TASK
    )


def test_category_margin_bounds_monthly_product_sums_per_task(
    spark, varied, messy, assert_exact
):
    assert (
        measure_groups_per_task(JOBS["category_margin_monthly"](spark, varied))
        <= ROWS_PER_TASK
    )
    for job_name in (
        "category_margin_monthly",
        "discount_band_margin",
        "margin_sensitivity",
    ):
        assert_exact(job_name, messy)


def test_check_unique_bounds_distinct_values_per_task(
    spark, varied, messy, assert_exact
):
    assert measure_groups_per_task(JOBS["check_unique"](spark, varied)) <= ROWS_PER_TASK
    assert_exact("check_unique", messy)


def test_check_unique_distinguishes_ids_at_bitmap_word_boundaries(
    source_of, assert_exact
):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1, None]
    assert_exact(
        "check_unique",
        source_of(returns=rows("return_id order_id", *enumerate([*ids, *ids, 63, 62]))),
    )
