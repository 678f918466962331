"""Predict a new order's return probability from its basket, its channel and the customer's return history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_join
from tillbook.functions import exprs
from tillbook.functions.dates import epoch_day, days_before, utc_midnight
from tillbook.models import logistic
from tillbook.operators.facts import COMPLETED
from tillbook.shop import Shop
from tillbook.sources.releases import Release

# Nearly all returns are made within this many days of the order.
RETURN_WINDOW_DAYS = 30

# Return rates are smoothed with a prior of one return in this many orders.
PRIOR_ORDERS = 15

FEATURES = (
    "ln(1 + lines)",
    "basket_risk",
    "ln(1 + greatest(gross, 0))",
    "least(greatest(try_divide(discount, gross), 0), 1)",
    "channel <=> 'app'",
    f"ln((earlier_returns + 1) / (earlier_orders / {PRIOR_ORDERS} + 1))",
    "window_still_open",
)


def orders_with_history(shop: Shop) -> DataFrame:
    """Return dated, completed orders with `returned`, `returned_at` and the customer's history before the order day.

    Order and return counts are pre-aggregated by customer and day, so even the guest account's window partition has
    at most one row per day.
    """
    first_return = exprs(
        "true AS returned", "min(coalesce(return_date, created_at)) AS returned_at"
    )
    orders = (
        shop.orders.where(f"{COMPLETED} AND order_date IS NOT NULL")
        .selectExpr(
            "order_id",
            "customer_id",
            "order_date",
            "channel",
            f"{epoch_day('order_date')} AS day",
        )
        .join(shop.returns.groupBy("order_id").agg(*first_return), "order_id", "left")
    )
    # Clamp to the order day so that a return dated before its own order cannot leak into that order's history.
    return_day = (
        f"if(returned_at IS NULL, NULL, greatest({epoch_day('returned_at')}, day))"
    )
    window = "OVER (PARTITION BY customer_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    running_totals = (
        f"sum(placed) {window} AS earlier_orders",
        f"sum(sent_back) {window} AS earlier_returns",
    )
    history = (
        orders.selectExpr(
            "customer_id",
            f"stack(2, day, 1, 0, {return_day}, 0, 1) AS (day, placed, sent_back)",
        )
        .dropna()
        .groupBy("customer_id", "day")
        .agg(*exprs("sum(placed) AS placed", "sum(sent_back) AS sent_back"))
        .selectExpr("customer_id", "day", *running_totals)
    )
    enriched = skew_join(orders, history, ["customer_id", "day"], "left")
    return enriched.fillna(
        {"returned": False, "earlier_orders": 0, "earlier_returns": 0}
    )


def train(shop: Shop, orders: DataFrame, cutoff: date, release: Release) -> None:
    """Train on the orders and returns in `orders_with_history` before `cutoff`, and save the model to `release`.

    The most recent orders are right-censored: their return window is still open at the cutoff. A feature holds the
    fraction that remains, and is set to 0 for scoring, so these orders don't bias the predictions downward.
    """
    train_df = orders.where(f"order_date < {utc_midnight(cutoff)}").selectExpr(
        "*",
        f"(returned_at < {utc_midnight(cutoff)}) IS TRUE AS known_return",
        f"greatest(1 - {days_before(cutoff, 'order_date')} / {RETURN_WINDOW_DAYS}, 0) AS window_still_open",
    )
    risk = F.expr(
        f"ln((count_if(known_return) + 1) / (count(*) / {PRIOR_ORDERS} + 1)) AS category_risk"
    )
    release.write(
        "category_risk",
        _categorised_lines(shop)
        .join(train_df, "order_id")
        .groupBy("category_id")
        .agg(risk),
    )
    logistic.train(
        _with_basket_features(train_df, shop, release),
        FEATURES,
        "known_return",
        release,
    )


def score(shop: Shop, orders: DataFrame, release: Release) -> DataFrame:
    """Add `lines` and `return_probability` to the output of `orders_with_history`, using the model in `release`."""
    features_df = _with_basket_features(orders, shop, release).selectExpr(
        "*", "0 AS window_still_open"
    )
    return logistic.with_probability(
        features_df, FEATURES, release.path_of("model"), "return_probability"
    )


def _categorised_lines(shop: Shop) -> DataFrame:
    return shop.order_items.join(
        shop.products.selectExpr("product_id", "category_id"), "product_id", "left"
    )


def _with_basket_features(orders: DataFrame, shop: Shop, release: Release) -> DataFrame:
    aggregates = exprs(
        "count(*) AS lines",
        "avg(category_risk) AS basket_risk",
        "sum(quantity * double(unit_price)) AS gross",
        "sum(double(discount_amount)) AS discount",
    )
    lines = _categorised_lines(shop).join(
        release.read("category_risk"), "category_id", "left"
    )
    basket_features = lines.groupBy("order_id").agg(*aggregates)
    return orders.join(basket_features, "order_id", "left").fillna(
        {"lines": 0, "basket_risk": 0}
    )
