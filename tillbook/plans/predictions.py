"""Model training and scoring jobs. Jobs that take a `target` save the model there and predict from the saved copy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import utc_midnight
from tillbook.models import churn, clusters, demand, recommendations, return_risk
from tillbook.models.logistic import evaluate_rankings
from tillbook.operators import rfm
from tillbook.operators.facts import order_balances
from tillbook.plans.defaults import (
    LAST_HALF_YEAR_START,
    LAST_MONTH_START,
    LAST_QUARTER_START,
    REPORT_DATE,
    SEED,
)
from tillbook.shop import Shop
from tillbook.sources.releases import Target
from tillbook.sources.workspace import frees_scratch, materialize


@frees_scratch
def return_risk_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = LAST_HALF_YEAR_START,
) -> DataFrame:
    """Train on orders placed before `cutoff` and predict the return probability of each order from then on.

    Publishes the model, the `scores` and `quality` metrics, with ranking by line count as the baseline.
    """
    shop = Shop.read(spark, source)
    orders = materialize(return_risk.orders_with_history(shop))
    with Target(spark, target).new_release() as release:
        return_risk.train(shop, orders, cutoff, release)
        scored = return_risk.score(
            shop, orders.where(f"order_date >= {utc_midnight(cutoff)}"), release
        )
        release.write(
            "scores",
            scored.selectExpr("order_id", "returned", "return_probability", "lines"),
        )
        rankings = {"model": "return_probability", "line_count": "lines"}
        release.write(
            "quality", evaluate_rankings(release.read("scores"), "returned", rankings)
        )
    return release.read("scores").drop("lines")


@frees_scratch
def churn_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = LAST_QUARTER_START,
    until: date = REPORT_DATE,
) -> DataFrame:
    """Predict each customer's probability of not buying between `cutoff` and `until`, to target retention offers.

    Publishes the model, the `scores` and `quality` metrics for that holdout period, with a recency-only baseline.
    """
    orders = Shop.read(spark, source).orders
    horizon_days = (until - cutoff).days
    with Target(spark, target).new_release() as release:
        churn.train(orders, cutoff, horizon_days, release)
        scored = churn.score(orders, cutoff, horizon_days, release)
        release.write(
            "scores",
            scored.selectExpr(
                "customer_id", "churned", "churn_probability", "recency_days"
            ),
        )
        rankings = {"model": "churn_probability", "recency": "recency_days"}
        release.write(
            "quality", evaluate_rankings(release.read("scores"), "churned", rankings)
        )
    return release.read("scores").drop("recency_days")


def customer_clusters(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
    count: int = 5,
) -> DataFrame:
    """Segment customers using k-means on recency, frequency and monetary value.

    Publishes `scaling` and `centres` for assigning new customers to clusters. Cluster 1 has the highest spend.
    """
    rfm_metrics = rfm.rfm_base(order_balances(Shop.read(spark, source)))
    customers = materialize(
        rfm.with_recency(rfm_metrics, as_of).drop("last_order_date")
    )
    with Target(spark, target).new_release() as release:
        clusters.train(customers, release, count, SEED)
    return clusters.assign_clusters(customers, release)


@frees_scratch
def product_recommendations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = LAST_QUARTER_START,
    slots: int = 10,
) -> DataFrame:
    """Recommend active products that each customer has not yet bought, based on purchases before `cutoff`.

    Publishes the model, the `suggestions` and `quality` metrics: the post-cutoff hit rate and a best-seller baseline.
    """
    purchases = materialize(
        recommendations.bought_products(Shop.read(spark, source), cutoff)
    )
    train_purchases = purchases.where("before")
    with Target(spark, target).new_release() as release:
        recommendations.train(train_purchases, release)
        release.write(
            "suggestions", recommendations.recommend(train_purchases, release, slots)
        )
        release.write(
            "quality",
            recommendations.hit_rates(
                purchases, release.read("suggestions"), release, slots
            ),
        )
    return release.read("suggestions")


def category_demand_forecast(
    spark: SparkSession,
    source: str,
    start: date = LAST_MONTH_START,
    until: date = REPORT_DATE,
) -> DataFrame:
    """Forecast daily units per category from `start` to `until` using earlier sales, and return them with actuals."""
    return demand.category_forecast(
        Shop.read(spark, source), start, (until - start).days
    )


def price_elasticity(spark: SparkSession, source: str) -> DataFrame:
    """Estimate price elasticity per category: the percent change in quantity for a 1% change in price.

    The model is fitted on sold lines using the price paid relative to list price. It shows association, not causation.
    """
    return demand.price_elasticity(Shop.read(spark, source))
