"""Personalized product recommendations based on popularity, weighted by the customer's category affinity.

A product's score for a customer is its number of buyers times the `boost` of its category. The boost is 1 for a
category that the customer has never bought from, and grows with their purchases in it relative to its share of all
purchases.

The top products are computed exactly, without scoring the full catalogue for every customer. Within a category, score
order matches the popularity ranking, so if a customer owns b of its products, their top n are among its first n + b.
The same bound applies to the overall ranking, which covers the categories without a boost.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import skew_join
from tillbook.distributed.ordering import (
    RunningAggregate,
    range_partition,
    top_n_per_group,
    with_running_aggregates,
)
from tillbook.functions import exprs
from tillbook.functions.dates import utc_midnight
from tillbook.operators.facts import purchases
from tillbook.shop import Shop
from tillbook.sources.releases import Release
from tillbook.sources.workspace import materialize

# Prior strength: the number of purchases at which a customer's own affinity has the same weight as the shop average.
PRIOR_PURCHASES = 20

PLACES_PER_BLOCK = 1000

# Every product appears in the overall ranking and, if it has a category, in that category's ranking.
_RANKING_KEYS = ["overall", "chart_id"]
_STACK_RANKING_KEYS = "stack(2, true, 0L, false, category_id) AS (overall, chart_id)"


def bought_products(shop: Shop, cutoff: date) -> DataFrame:
    """Return one row per customer and purchased product, with flags for purchases `before` and `after` the cutoff."""
    orders = purchases(shop.orders).selectExpr(
        "order_id", "customer_id", f"order_date < {utc_midnight(cutoff)} AS early"
    )
    return (
        shop.order_items.join(orders, "order_id")
        .groupBy("customer_id", "product_id")
        .agg(*exprs("bool_or(early) AS before", "bool_or(NOT early) AS after"))
        .join(
            shop.products.selectExpr("product_id", "category_id", "is_active"),
            "product_id",
        )
    )


def train(owned: DataFrame, release: Release) -> None:
    """Save the popularity rankings of active products (`charts`) and the customers' category affinities (`tastes`).

    `owned` holds rows from `bought_products`.
    """
    sort_keys = ["negated", "product_id"]
    entries = (
        owned.where("is_active")
        .groupBy("product_id", "category_id")
        .count()
        .selectExpr(_STACK_RANKING_KEYS, "product_id", "-count AS negated")
        .dropna()
    )
    charts = with_running_aggregates(
        range_partition(entries, _RANKING_KEYS, sort_keys),
        _RANKING_KEYS,
        sort_keys,
        ahead=RunningAggregate("sum", "1"),
    ).selectExpr(
        *_RANKING_KEYS, "ahead + 1 AS place", "product_id", "-negated AS buyers"
    )

    keyed_purchases = owned.selectExpr("customer_id", _STACK_RANKING_KEYS).dropna()
    shares = keyed_purchases.groupBy(*_RANKING_KEYS).agg(
        F.expr(f"count(*) / {max(owned.count(), 1)} AS share")
    )
    owned_counts = keyed_purchases.groupBy("customer_id", *_RANKING_KEYS).agg(
        F.expr("count(*) AS owned")
    )
    tastes = skew_join(owned_counts, shares, _RANKING_KEYS).selectExpr(
        "customer_id",
        *_RANKING_KEYS,
        "owned",
        f"if(overall, 1D, 1 + owned / ({PRIOR_PURCHASES} * share)) AS boost",
    )
    release.write_all({"charts": charts, "tastes": tastes})


def recommend(owned: DataFrame, release: Release, slots: int = 10) -> DataFrame:
    """Return the top-scoring products that each customer doesn't own, using the model saved in `release`."""
    return _top_unowned_products(
        owned, release.read("tastes"), release.read("charts"), slots
    )


def hit_rates(
    purchased: DataFrame, recommendations: DataFrame, release: Release, slots: int = 10
) -> DataFrame:
    """Compute the hit rate and the number of distinct products recommended to returning customers.

    The hit rate is the share of those customers who bought a recommended product. Both metrics are reported for the
    "model" and for a popularity-only "baseline".
    """
    returning = materialize(
        purchased.groupBy("customer_id")
        .agg(F.expr("bool_or(before) AND bool_or(after) AS came_back"))
        .where("came_back")
    )
    history = skew_join(purchased, returning, "customer_id", "left_semi")
    baseline_tastes = (
        release.read("tastes")
        .where("overall")
        .join(returning, "customer_id", "left_semi")
    )
    recs_by_method = {
        "model": recommendations.join(returning, "customer_id", "left_semi"),
        "baseline": _top_unowned_products(
            history.where("before"), baseline_tastes, release.read("charts"), slots
        ),
    }
    metrics = exprs(
        f"try_divide(count(DISTINCT if(after, customer_id, NULL)), {returning.count()}) AS hit_rate",
        "count(DISTINCT product_id) AS distinct_products",
    )
    return (
        union_by_name(
            df.selectExpr("*", f"'{method}' AS method")
            for method, df in recs_by_method.items()
        )
        .join(purchased.where("after"), ["customer_id", "product_id"], "left")
        .groupBy("method")
        .agg(*metrics)
    )


def _top_unowned_products(
    owned: DataFrame, tastes: DataFrame, charts: DataFrame, slots: int
) -> DataFrame:
    max_rank = f"owned + {slots:d}"
    # The guest account may own most of the catalogue, so generate ranks in blocks across many tasks to avoid skew.
    candidates = (
        tastes.selectExpr(
            "*", f"explode(sequence(1, {max_rank}, {PLACES_PER_BLOCK})) AS block"
        )
        .repartition("customer_id", "block")
        .selectExpr(
            "*",
            f"explode(sequence(block, least(block + {PLACES_PER_BLOCK - 1}, {max_rank}))) AS place",
        )
        .join(charts, [*_RANKING_KEYS, "place"])
        .selectExpr("customer_id", "product_id", "buyers * boost AS score")
    )
    # A single aggregation deduplicates a product's overall and category entries and flags already owned products.
    unowned = (
        union_by_name(
            [
                candidates,
                owned.selectExpr("customer_id", "product_id", "true AS has_it"),
            ]
        )
        .groupBy("customer_id", "product_id")
        .agg(*exprs("max(score) AS score", "max(has_it) AS has_it"))
        .where("has_it IS NULL")
    )
    top_products = top_n_per_group(
        unowned, ["customer_id"], "score DESC, product_id", slots, rank="slot"
    )
    return top_products.selectExpr("customer_id", "slot", "product_id", "score")
