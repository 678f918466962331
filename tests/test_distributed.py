"""Tests that the skew-resistant primitives match their single-task equivalents."""

import random

import pytest

from tests.comparison import sorted_tuples
from tillbook import Shop
from tillbook.distributed.components import connected_components
from tillbook.distributed.frames import concat_columns, create_small_df, union_by_name
from tillbook.distributed.joins import skew_join
from tillbook.distributed.ordering import (
    SLICE_COLUMN,
    RunningAggregate,
    with_global_row_number,
    range_partition,
    top_n_per_group,
    with_running_aggregates,
    with_ntiles,
)
from tillbook.distributed.periods import fill_missing_periods
from tillbook.operators.revenue import order_net_revenue

pytestmark = pytest.mark.usefixtures("many_partitions")


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3000 rows, half of them with key 5."""
    value_expr = "if(id % 11 = 0, NULL, pmod(hash(id), 100)) AS value"
    return spark.range(3000, numPartitions=6).selectExpr(
        "id", "if(id % 2 = 0, 5, id % 97) AS key", value_expr
    )


@pytest.fixture
def everything_is_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def test_running_aggregates_match_window_when_hot_key_is_split(lopsided):
    partitioned_df = range_partition(lopsided, ["key"], ["id"])
    result_df = with_running_aggregates(
        partitioned_df,
        ["key"],
        ["id"],
        total=RunningAggregate("sum", "value"),
        highest=RunningAggregate("max", "value"),
        next_id=RunningAggregate("min", "id", over="after"),
    )
    window = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = lopsided.selectExpr(
        "*",
        f"coalesce(sum(value) {window}, 0)",
        f"max(value) {window}",
        "lead(id) OVER (PARTITION BY key ORDER BY id)",
    )
    assert sorted_tuples(result_df.drop(SLICE_COLUMN)) == sorted_tuples(expected_df)
    assert partitioned_df.where("key = 5").select(SLICE_COLUMN).distinct().count() >= 4


def test_global_row_number_is_consecutive_across_partitions(lopsided):
    result_df, count = with_global_row_number(lopsided, ["key", "id"])
    assert count == 3000
    assert sorted_tuples(result_df) == sorted_tuples(
        lopsided.selectExpr("*", "row_number() OVER (ORDER BY key, id)")
    )


@pytest.mark.parametrize("count", [0, 1, 3, 5, 7, 14, 203])
def test_with_ntiles_matches_sql_ntile(spark, count):
    df = spark.range(count).selectExpr("id", "id % 3 AS few", "hash(id) AS many")
    expected_df = df.selectExpr(
        "*", "ntile(5) OVER (ORDER BY few, id)", "ntile(5) OVER (ORDER BY -many, id)"
    )
    assert sorted_tuples(
        with_ntiles(df, "id", 5, {"a": "few", "b": "-many"})
    ) == sorted_tuples(expected_df)


def test_top_n_per_group_applies_limit_before_shuffle(lopsided):
    plan = get_executed_plan(
        top_n_per_group(lopsided, ["key"], "id DESC", 3, rank="place")
    )
    assert "row_number(), 3, Partial" in plan


@pytest.mark.usefixtures("everything_is_large")
def test_only_skew_join_splits_hot_key_when_joining_group_totals(lopsided):
    totals_df = lopsided.groupBy("key").count()
    plain_join_df = lopsided.join(totals_df, "key")
    skew_join_df = skew_join(lopsided, totals_df, "key")
    assert sorted_tuples(skew_join_df) == sorted_tuples(plain_join_df)
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert "skew=true" in get_executed_plan(
        skew_join_df.groupBy("key").sum("id", "value", "count")
    )


@pytest.mark.usefixtures("everything_is_large")
def test_skew_is_detected_with_thousands_of_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "2100",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    skewed_df = spark.range(200_000, numPartitions=4).selectExpr(
        "hash(id) AS value", "if(id % 3 = 0, 1, id) AS key"
    )
    joined_df = skew_join(
        skewed_df, spark.range(200_000, numPartitions=1).toDF("key"), "key"
    )
    assert "skew=true" in get_executed_plan(joined_df.selectExpr("sum(value)"))


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize("hot", ["payments", "returns"])
def test_order_net_revenue_splits_skewed_payments_or_returns(
    spark, empty, lopsided, hot
):
    columns = (
        "id AS payment_id",
        "'captured' AS status",
        "id AS paid_amount",
        "id AS refund_amount",
    )
    orders_df = union_by_name(
        [Shop.read(spark, empty).orders, spark.range(200).toDF("order_id")]
    )
    inputs = dict.fromkeys(
        ("payments", "returns"), spark.range(50).selectExpr("id", "id AS key")
    ) | {hot: lopsided}
    tables = {
        name: df.selectExpr("key AS order_id", *columns) for name, df in inputs.items()
    }
    revenue_df = order_net_revenue(Shop.of(tables | {"orders": orders_df}))
    assert revenue_df.count() == 3000 + 200 - 97
    assert "skew=true" in get_executed_plan(revenue_df)


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(3).sample(range(1000, 1400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300)),
        (-4, -3),
        (-3, -4),
        (900, 900),
    ]
    groups = [chain, [500, *range(300)], [-4, -3], [900], [901]]
    nodes_df = create_small_df(
        spark, [(node,) for group in groups for node in group], "node BIGINT"
    )
    result_df = connected_components(
        nodes_df, create_small_df(spark, edges, "a BIGINT, b BIGINT")
    )
    assert sorted_tuples(result_df) == sorted(
        (node, min(group), len(group)) for group in groups for node in group
    )


def test_missing_periods_are_filled_within_each_series(spark):
    df = create_small_df(
        spark,
        [("a", 1, 5, 4), ("a", 3, 6, 4), ("b", 4, 7, 4)],
        "s STRING, p INT, n INT, last INT",
    )
    assert sorted_tuples(
        fill_missing_periods(df, "p", ["n"], series=["s"], until="last")
    ) == [
        ("a", 1, 5),
        ("a", 2, 0),
        ("a", 3, 6),
        ("a", 4, 0),
        ("b", 4, 7),
    ]


def test_concat_columns_returns_null_for_empty_dataframe(spark):
    assert sorted_tuples(
        concat_columns(spark.range(7, 8).toDF("a"), spark.range(0).toDF("b"))
    ) == [(7, None)]
