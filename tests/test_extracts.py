"""Tests for filtering rows by a key list of any size, and for the extracts built with that filter."""

import pytest

from tests.comparison import assert_same_rows, run_reference_sql, sorted_tuples
from tests.shops import rows
from tests.traffic import count_shuffled_rows
from tillbook import Shop
from tillbook.distributed import bloom, joins
from tillbook.distributed.bloom import BloomFilter
from tillbook.distributed.frames import create_small_df
from tillbook.distributed.joins import KeyFilter
from tillbook.plans import reports, warehouse
from tillbook.plans.sql import load_statements
from tillbook.schema import TABLES
from tillbook.sources.workspace import materialize


@pytest.fixture
def long_lists(monkeypatch, configure) -> None:
    """Treat every key list as too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize(
    ("bits_per_key", "wrong_share"), [(16, 0.002), (8, 0.03), (2, 0.42)]
)
def test_bloom_filter_has_no_false_negatives_at_any_load(
    spark, monkeypatch, bits_per_key, wrong_share
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 100 * bits_per_key)
    ids_df = spark.range(-256_000, 256_000)
    bloom_filter = BloomFilter.of(
        ids_df.where("id % 10 = 0"), "id", expected_keys=51_200
    )
    true_positives, false_positives = (
        bloom_filter.passing(ids_df, "id")
        .selectExpr("count_if(id % 10 = 0)", "count_if(id % 10 <> 0)")
        .first()
    )
    assert true_positives == 51_200 and false_positives < wrong_share * 460_800
    assert bloom_filter.blocks.count() <= bloom.MAX_BLOCKS


@pytest.mark.usefixtures("long_lists")
def test_large_key_filter_matches_semi_join_with_less_shuffle(spark):
    df = materialize(
        spark.range(200_000).selectExpr(
            "id", "if(id % 999 = 0, NULL, int(id div 2)) AS key"
        )
    )
    keys_df = materialize(
        spark.range(0, 120_000, 25).selectExpr("nullif(id - id % 50, 100) AS key")
    )
    filtered_df = KeyFilter(keys_df, "key").only(df)
    semi_join_df = df.join(keys_df, "key", "left_semi").select("id", "key")
    assert count_shuffled_rows(filtered_df) < count_shuffled_rows(semi_join_df) / 15
    assert sorted_tuples(filtered_df) == sorted_tuples(semi_join_df)


@pytest.mark.parametrize("limit", [0, 10])
def test_key_filter_handles_string_keys_nulls_and_empty_list(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    df = create_small_df(
        spark, [(1, "a"), (2, "A"), (3, None), (4, ""), (1, "a")], "id INT, key STRING"
    )
    keys_df = create_small_df(
        spark, [("a",), ("a",), (None,), ("",), ("z",)], "key STRING"
    )
    assert sorted_tuples(KeyFilter(keys_df, "key").only(df)) == [
        (1, "a"),
        (1, "a"),
        (4, ""),
    ]
    assert KeyFilter(keys_df.limit(0), "key").only(df).isEmpty()


def test_key_range_is_pushed_down_to_scan(spark, messy, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    filtered_df = KeyFilter(spark.range(7, 10).toDF("order_id"), "order_id").only(
        Shop.read(spark, messy).order_items
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_id,7), LessThanOrEqual(order_id,9)" in plan


@pytest.mark.usefixtures("long_lists")
def test_extract_with_bloom_filters_matches_reference_sql(spark, messy):
    expected = run_reference_sql(load_statements()["warehouse_order_extract"], messy)
    assert_same_rows(warehouse.warehouse_order_extract(spark, messy), expected)


def test_extract_includes_transitive_parents_but_not_their_other_children(
    spark, source_of, target, tmp_path
):
    source = source_of(
        customers=rows("customer_id", (1,), (2,), (3,)),
        categories=rows("category_id", (1,), (2,)),
        products=rows("product_id category_id", (1, None), (2, 2), (3, 1)),
        orders=rows(
            "order_id customer_id status",
            (1, 1, "completed"),
            (2, 2, "completed"),
            (3, 3, "completed"),
        ),
        order_items=rows(
            "order_item_id order_id product_id",
            (10, 1, 1),
            (20, 2, 2),
            (21, 2, 3),
            (40, 404, 3),
        ),
        payments=rows(
            "payment_id order_id status paid_amount",
            *[(1, 1, "captured", 9)] * 2,
            (2, 2, "captured", 5),
        ),
        returns=rows("return_id order_id", (1, 1), (2, 2)),
        return_items=rows(
            "return_item_id return_id order_item_id",
            (1, 1, 20),
            (2, 1, 999),
            (3, 2, 21),
        ),
    )
    order_ids_path = str(tmp_path / "list")
    create_small_df(spark, [(1,), (1,), (404,), (None,)], "order_id INT").write.parquet(
        order_ids_path
    )
    assert warehouse.warehouse_order_extract(spark, source, target).isEmpty()
    assert all(
        Shop.read(spark, target)[name].schema == table.schema
        for name, table in TABLES.items()
    )
    assert sorted_tuples(
        warehouse.warehouse_order_extract(spark, source, target, order_ids_path)
    ) == [
        ("categories", 2, "parent", 1),
        *(("customers", 1, "parent", 1), ("customers", 2, "parent", 1)),
        *(("order_items", 10, "owned", 1), ("order_items", 20, "parent", 1)),
        *(("orders", 1, "listed", 1), ("orders", 2, "parent", 1)),
        ("payments", 1, "owned", 2),
        *(("products", 1, "parent", 1), ("products", 2, "parent", 1)),
        *(("return_items", 1, "owned", 1), ("return_items", 2, "owned", 1)),
        ("returns", 1, "owned", 1),
    ]
    assert reports.financial_totals(spark, target).first().net_revenue == 9
