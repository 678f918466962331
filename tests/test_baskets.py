"""Test market basket analysis against brute-force results, with and without bulk order handling."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, permutations

import pytest

from tests.comparison import sorted_tuples
from tests.shops import rows, write_shop
from tests.traffic import count_broadcast_rows
from tillbook import Shop
from tillbook.distributed import joins
from tillbook.operators import centrality
from tillbook.operators.baskets import (
    Baskets,
    count_cooccurrences,
    find_frequent_itemsets,
    product_pairs,
)


def generate_baskets() -> list[set[int]]:
    rng = random.Random(5)
    regular = [
        set(rng.choices(range(12), weights=range(12, 0, -1), k=rng.randint(1, 5)))
        for _ in range(150)
    ]
    bulk = [
        set(range(40)),
        set(range(5, 30)),
        set(range(20, 28)),
        set(range(25, 36)),
        set(range(50, 60)),
    ]
    return [*regular, *bulk, {70}, {70}, {71}]


BASKETS = generate_baskets()


def write_basket_source(source_dir, baskets: list[set[int]]) -> str:
    lines = [
        (order, product)
        for order, basket in enumerate(baskets)
        for product in [*basket, min(basket), None]
    ]
    ignored = [(-1, 1), (-1, 99), (None, 1), (-2, 1)]
    return write_shop(
        source_dir,
        orders=rows(
            "order_id status",
            (-1, "cancelled"),
            *((order, "completed") for order in range(len(baskets))),
        ),
        order_items=rows(
            "order_item_id order_id product_id",
            *((n, *line) for n, line in enumerate(lines + ignored)),
        ),
    )


@pytest.fixture(
    scope="module",
    params=[1000, 5, 2],
    ids=["no bulk orders", "a few", "mostly bulk orders"],
)
def baskets(request, spark, tmp_path_factory) -> Baskets:
    return Baskets.of(
        Shop.read(
            spark, write_basket_source(tmp_path_factory.mktemp("baskets"), BASKETS)
        ),
        request.param,
    )


@pytest.mark.parametrize("needed", [1, 3])
def test_product_pairs_match_brute_force(baskets, needed):
    pair_counts = Counter(
        pair for basket in BASKETS for pair in combinations(sorted(basket), 2)
    )
    pairs_df = product_pairs(baskets, needed).select(
        "product_a", "product_b", "together"
    )
    assert sorted_tuples(pairs_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= needed
    )


@pytest.mark.parametrize(("share", "needed"), [("0.0001", 4), ("0.05", 8)])
def test_frequent_itemsets_match_brute_force(baskets, share, needed):
    expected, itemsets = [], [[product] for product in range(72)]
    while itemsets:
        candidates = (
            [*itemset, product]
            for itemset in itemsets
            for product in range(itemset[-1] + 1, 72)
        )
        support_counts = [
            (ids, len(ids), sum(basket.issuperset(ids) for basket in BASKETS))
            for ids in candidates
        ]
        expected += [row for row in support_counts if row[2] >= needed]
        itemsets = [ids for ids, _, count in support_counts if count >= needed]
    assert sorted_tuples(find_frequent_itemsets(baskets, 4, Decimal(share))) == sorted(
        expected
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_copurchase_rank_matches_reference_pagerank(
    baskets, broadcast_limit, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    monkeypatch.setattr(centrality, "PRODUCTS_PER_BLOCK", 10)
    graph = {product: Counter() for product in sorted(set().union(*BASKETS))}
    for basket in BASKETS:
        for product, neighbour in permutations(basket, 2):
            graph[product][neighbour] += 1
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(6):
        contributions = Counter()
        for product, neighbours in graph.items():
            weights = neighbours or Counter(graph.keys())
            for neighbour, weight in weights.items():
                contributions[neighbour] += scores[product] * weight / weights.total()
        scores = {
            product: 0.15 / len(graph) + 0.85 * contributions[product]
            for product in graph
        }

    actual = sorted_tuples(centrality.copurchase_rank(baskets, iterations=6))
    assert actual == [
        (product, len(graph[product]), pytest.approx(scores[product], rel=1e-12))
        for product in graph
    ]


def test_scores_are_materialized_only_every_few_iterations(
    spark, tmp_path, monkeypatch
):
    materialized_cols = []
    materialize = centrality.materialize
    monkeypatch.setattr(
        centrality,
        "materialize",
        lambda df: materialized_cols.append(df.columns) or materialize(df),
    )
    ranks_df = centrality.copurchase_rank(
        Baskets.of(Shop.read(spark, write_basket_source(tmp_path, BASKETS)), 5),
        iterations=10,
    )
    assert sum("score" in columns for columns in materialized_cols) == 2
    assert ranks_df.selectExpr("sum(score)").first()[0] == pytest.approx(1)


def test_scores_are_not_broadcast_when_total_across_iterations_exceeds_limit(
    spark, tmp_path, monkeypatch
):
    baskets = Baskets.of(Shop.read(spark, write_basket_source(tmp_path, BASKETS)))
    expected = sorted_tuples(centrality.copurchase_rank(baskets, iterations=3))
    broadcast_counts = []
    materialize = centrality.materialize

    def materialize_spy(df):
        if "score" in df.columns:
            broadcast_counts.append(count_broadcast_rows(df))
        return materialize(df)

    monkeypatch.setattr(centrality, "materialize", materialize_spy)
    monkeypatch.setattr(centrality, "LINKS_PER_LIST", 10)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2 * len(expected))
    actual = sorted_tuples(centrality.copurchase_rank(baskets, iterations=3))
    assert broadcast_counts == [0]
    assert actual == [
        (*exact_fields, pytest.approx(score, rel=1e-12))
        for *exact_fields, score in expected
    ]


def test_catalogue_sized_orders_are_not_exploded_into_pairs(spark, tmp_path):
    orders = [set(range(50_000)), set(range(1, 50_010)), {1, 2}]
    baskets = Baskets.of(Shop.read(spark, write_basket_source(tmp_path, orders)))
    assert sorted_tuples(
        count_cooccurrences(baskets, 2, "product_id < partner_id")
    ) == [(1, 2, 3, 2)]
    ranks_df = centrality.copurchase_rank(baskets, iterations=1)
    assert sorted_tuples(
        ranks_df.selectExpr("min(neighbours)", "max(neighbours)", "sum(score)")
    ) == [(49_999, 50_009, pytest.approx(1))]


def test_overlapping_bulk_orders_are_ranked_without_enumerating_pairs(spark):
    items_df = spark.range(600_000).selectExpr(
        "id div 50000 AS order_id", "id % 50000 + 1000 * order_id AS product_id"
    )
    orders_df = spark.range(12).selectExpr("id AS order_id", "'completed' AS status")
    ranks_df = centrality.copurchase_rank(
        Baskets.of(Shop.of({"orders": orders_df, "order_items": items_df})),
        iterations=1,
    )
    sample_df = ranks_df.where("product_id IN (0, 1000, 30000, 60999)").drop("score")
    assert sorted_tuples(sample_df) == [
        (0, 49_999),
        (1000, 50_999),
        (30_000, 60_999),
        (60_999, 49_999),
    ]
    assert ranks_df.selectExpr("sum(score)").first()[0] == pytest.approx(1)


def test_product_pairs_when_min_support_exceeds_bulk_basket_limit(spark, tmp_path):
    orders = [set(range(start, start + 14)) for start in range(12)]
    pair_counts = Counter(
        pair for basket in orders for pair in combinations(sorted(basket), 2)
    )
    pairs_df = product_pairs(
        Baskets.of(Shop.read(spark, write_basket_source(tmp_path, orders)), 5),
        min_baskets=10,
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 10
    )
    assert (
        sorted_tuples(pairs_df.select("product_a", "product_b", "together"))
        == expected
        != []
    )
