"""Predict churn, the probability that a customer makes no purchase in the next period, from past purchase timing."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import array_of, exprs
from tillbook.functions.dates import date_literal, utc_day
from tillbook.models import logistic
from tillbook.operators.facts import purchases
from tillbook.sources.releases import Release

FEATURES = (
    "ln(1 + recency_days)",
    "recency_days / 365",
    "ln(1 + tenure_days)",
    "ln(orders)",
    "ln(1 + recent_orders)",
)


def build_snapshots(
    orders: DataFrame, snapshot_dates: set[date], horizon_days: int
) -> DataFrame:
    """Build features as of each date, and a `churned` label over the horizon, for customers with a prior purchase."""
    if horizon_days < 1:
        raise ValueError("the period to predict must be at least one day long")
    aggregates = exprs(
        "min(age) FILTER (WHERE age > 0) AS recency_days",
        "max(age) AS tenure_days",
        "count_if(age > 0) AS orders",
        f"count_if(age > 0 AND age <= {horizon_days:d}) AS recent_orders",
        f"count_if(age <= 0 AND age > -{horizon_days:d}) = 0 AS churned",
    )
    return (
        purchases(orders)
        .selectExpr(
            "*",
            f"explode({array_of(map(date_literal, sorted(snapshot_dates)))}) AS as_of",
        )
        .withColumn("age", F.expr(f"datediff(as_of, {utc_day('order_date')})"))
        .groupBy("customer_id", "as_of")
        .agg(*aggregates)
        .where("orders > 0")
    )


def train(orders: DataFrame, cutoff: date, horizon_days: int, release: Release) -> None:
    """Train on periods that ended by `cutoff`, and save the model in `release`.

    The period just before the cutoff reflects current customers, and the one a year earlier captures seasonality.
    """
    snapshot_dates = {
        cutoff - timedelta(horizon_days),
        cutoff - timedelta(max(horizon_days, 365)),
    }
    logistic.train(
        build_snapshots(orders, snapshot_dates, horizon_days),
        FEATURES,
        "churned",
        release,
    )


def score(
    orders: DataFrame, as_of: date, horizon_days: int, release: Release
) -> DataFrame:
    """Return customer snapshots at `as_of` with `churn_probability`, using the model saved in `release`."""
    customers = build_snapshots(orders, {as_of}, horizon_days)
    return logistic.with_probability(
        customers, FEATURES, release.path_of("model"), "churn_probability"
    )
