"""Approximate aggregations using bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import exprs
from tillbook.functions.dates import utc_month
from tillbook.operators.facts import (
    COMPLETED,
    completed_lines,
    purchases,
    with_catalogue,
)
from tillbook.operators.rfm import SCORE_SORT_KEYS, NUM_QUINTILES
from tillbook.shop import Shop
from tillbook.sources.workspace import materialize

# 2^15 registers: about 16 KB per sketch, with a standard error of 0.6%.
HLL_PRECISION = 15

# A theta sketch retains the 2^16 smallest hashes, and up to twice that between rebuilds (at most 1 MB). It is exact for
# smaller sets. For larger ones, cardinality and intersection estimates have a standard error of 0.4% of the larger set.
THETA_PRECISION = 16

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

COUNTER_GROUPS = 1000


def monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the completed order count and a HyperLogLog sketch of buyers for each month."""
    measures = exprs(
        "count(*) AS completed_orders",
        f"hll_sketch_agg(customer_id, {HLL_PRECISION}) AS buyers",
    )
    return (
        purchases(orders)
        .groupBy(F.expr(f"{utc_month('order_date')} AS month"))
        .agg(*measures)
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by month, quarter, year and overall, using only `monthly_buyer_sketches` output."""
    periods = """stack(4, 'month', month, 'quarter', trunc(month, 'quarter'), 'year', trunc(month, 'year'), 'all', NULL)
                 AS (grain, period_start)"""
    measures = exprs(
        "sum(completed_orders) AS completed_orders",
        "hll_sketch_estimate(hll_union_agg(buyers)) AS approx_customers",
    )
    return (
        sketches.selectExpr("*", periods)
        .groupBy("grain", "period_start")
        .agg(*measures)
    )


def category_buyer_sketches(shop: Shop, precision: int = THETA_PRECISION) -> DataFrame:
    """Build a theta sketch of `buyers` per category name: customers with a completed order for one of its items.

    Unlike HyperLogLog, a theta sketch retains a sample of the set, so it supports intersection.
    """
    lines = (
        completed_lines(shop)
        .where("customer_id IS NOT NULL")
        .selectExpr("product_id", "customer_id")
    )
    buyer_sketch = F.expr(f"theta_sketch_agg(customer_id, {precision:d}) AS buyers")
    return with_catalogue(lines, shop).groupBy("category_name").agg(buyer_sketch)


def merge_buyer_sketches(
    sketches: DataFrame, precision: int = THETA_PRECISION
) -> DataFrame:
    """Union the sketches of each category, e.g. a stored sketch and a daily increment, counting each buyer once."""
    return sketches.groupBy("category_name").agg(
        F.expr(f"theta_union_agg(buyers, {precision:d}) AS buyers")
    )


def category_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate individual and shared buyer counts for each category pair. Names within a pair are sorted, nulls last.

    Uses only `category_buyer_sketches` output. Pairs are repartitioned as two indices before the sketches are joined.
    """
    index_expr = "row_number() OVER (ORDER BY category_name NULLS LAST) AS place"
    indices = sketches.selectExpr("category_name AS name", index_expr)
    indexed = sketches.join(indices, F.expr("category_name <=> name")).selectExpr(
        "place", "name", "buyers", "theta_sketch_estimate(buyers)"
    )
    a, b = (
        indexed.toDF(
            side, f"category_{side}", f"buyers_{side}", f"approx_buyers_{side}"
        )
        for side in "ab"
    )
    pairs = (
        indices.where("place > 1")
        .selectExpr("explode(sequence(1, place - 1)) AS a", "place AS b")
        .repartition("a")
    )
    overlap_expr = "theta_sketch_estimate(theta_intersection(buyers_a, buyers_b))"
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .selectExpr(
            "category_a",
            "category_b",
            "approx_buyers_a",
            "approx_buyers_b",
            f"least({overlap_expr}, approx_buyers_a, approx_buyers_b) AS approx_shared",
        )
    )


def order_value_quantiles(balances: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of net revenue per completed order, by month and channel."""
    quantiles = (
        f"percentile_approx(net_revenue, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        balances.where(f"{COMPLETED} AND order_date IS NOT NULL")
        .groupBy(*exprs(f"{utc_month('order_date')} AS month", "channel"))
        .agg(*exprs("count(*) AS completed_orders", f"{quantiles} AS q"))
        .selectExpr(
            "month",
            "channel",
            "completed_orders",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def rfm_scores(customers: DataFrame) -> DataFrame:
    """Score `rfm.with_recency` rows against approximate quintile boundaries (1 is best), avoiding a global sort.

    Equal values always get the same score, so quintiles are uneven when many customers tie.
    """
    customers = materialize(customers.drop("last_order_date"))
    quantiles = ", ".join(str(i / NUM_QUINTILES) for i in range(1, NUM_QUINTILES))
    boundaries = customers.selectExpr(
        *(
            f"percentile_approx({key}, array({quantiles}), {QUANTILE_ACCURACY})"
            for key in SCORE_SORT_KEYS.values()
        )
    ).first()
    score_exprs = (
        " + ".join(
            ["1", *(f"int({key} > {boundary})" for boundary in key_boundaries or ())]
        )
        + f" AS {score_col}"
        for (score_col, key), key_boundaries in zip(
            SCORE_SORT_KEYS.items(), boundaries, strict=True
        )
    )
    return customers.selectExpr("*", *score_exprs)


def best_sellers(order_items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return products with at least `min_share` of all order lines (heavy hitters), with their count and the total.

    The first pass keeps 8 / min_share counters per task, enough to rule out false negatives, and merges them in two
    stages so that no single task merges them all. The second pass counts the candidates exactly, grouping all other
    products together, to remove false positives.
    """
    lines = order_items.where("product_id IS NOT NULL").selectExpr("product_id")
    num_counters = math.ceil(8 / min_share)
    counters = (
        lines.selectExpr("*", f"spark_partition_id() % {COUNTER_GROUPS} AS group")
        .groupBy("group")
        .agg(F.expr(f"approx_top_k_accumulate(product_id, {num_counters}) AS counters"))
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(counters, {num_counters}), {num_counters}).item"
    candidates = [] if lines.isEmpty() else counters.selectExpr(top_k_expr).first()[0]
    is_candidate = f"product_id IN ({', '.join(map(str, candidates)) or 'NULL'})"
    return (
        lines.groupBy(F.expr(f"if({is_candidate}, product_id, NULL) AS product_id"))
        .agg(F.expr("count(*) AS approx_lines"))
        .selectExpr("*", "sum(approx_lines) OVER () AS total_lines")
        .where(
            f"product_id IS NOT NULL AND approx_lines >= {min_share:f} * total_lines"
        )
    )
