"""Return rate and return reason metrics. Returns are counted regardless of status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import exprs
from tillbook.functions.dates import epoch_day, epoch_month, utc_month
from tillbook.functions.money import percent, total
from tillbook.functions.text import folded
from tillbook.operators.facts import (
    COMPLETED,
    completed_lines,
    with_catalogue,
    with_returned,
)
from tillbook.shop import Shop
from tillbook.sources.workspace import materialize


def _completed_orders(shop: Shop) -> DataFrame:
    return with_returned(
        shop.orders.where(COMPLETED).selectExpr("order_id", "order_date"), shop.returns
    )


def _orders_by_category(shop: Shop) -> DataFrame:
    order_categories = (
        with_catalogue(shop.order_items, shop)
        .selectExpr("order_id", "category_name")
        .distinct()
    )
    return order_categories.join(_completed_orders(shop), "order_id")


def _return_rate(orders: DataFrame, *group_cols: str) -> DataFrame:
    return (
        orders.groupBy(*group_cols)
        .agg(
            *exprs(
                "count_if(returned) AS returned_orders", "count(*) AS completed_orders"
            )
        )
        .selectExpr(
            "*", f"{percent('returned_orders', 'completed_orders')} AS return_rate_pct"
        )
    )


def overall_return_rate(shop: Shop) -> DataFrame:
    """Compute the share of all completed orders that have a return. An order with multiple returns counts once."""
    return _return_rate(_completed_orders(shop))


def category_return_rate(shop: Shop) -> DataFrame:
    """Compute the return rate of completed orders containing each category, regardless of which items were returned."""
    rates = _return_rate(_orders_by_category(shop), "category_name")
    return rates.orderBy(F.desc("return_rate_pct"), F.asc_nulls_last("category_name"))


def category_return_rate_monthly(
    shop: Shop, baseline_months: int = 12, z_threshold: int = 3
) -> DataFrame:
    """Compute `category_return_rate` by order month, with a baseline rate over the preceding `baseline_months`.

    `alert` flags months that exceed the baseline by more than `z_threshold` standard errors of the difference, so
    low-volume categories need a larger increase. Recent months are understated until their returns arrive.
    """
    orders = _orders_by_category(shop).where("order_date IS NOT NULL")
    window = f"""OVER (PARTITION BY category_name ORDER BY {epoch_month("month")}
                       RANGE BETWEEN {baseline_months:d} PRECEDING AND 1 PRECEDING)"""
    rate_diff = (
        "returned_orders / completed_orders - returned_before / completed_before"
    )
    pooled_rate = (
        "(returned_orders + returned_before) / (completed_orders + completed_before)"
    )
    std_error = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / completed_orders + 1 / completed_before))"
    rates = _return_rate(
        orders.selectExpr("*", f"{utc_month('order_date')} AS month"),
        "category_name",
        "month",
    )
    return rates.selectExpr(
        "*",
        f"sum(returned_orders) {window} AS returned_before",
        f"sum(completed_orders) {window} AS completed_before",
    ).selectExpr(
        *rates.columns,
        f"{percent('returned_before', 'completed_before')} AS baseline_pct",
        f"({rate_diff} > {z_threshold:d} * {std_error}) IS TRUE AS alert",
    )


def return_lag_curve(shop: Shop) -> DataFrame:
    """Aggregate returns and refunds of completed orders by calendar days since the order, with cumulative shares.

    This shows how long a month's net revenue keeps falling, and what a shorter return window would exclude. Returns
    with no date, or dated before their order, are filtered out. The unpartitioned window has only one row per lag.
    """

    def cumulative_pct(column: str) -> str:
        return percent(
            f"sum({column}) OVER (ORDER BY days_after_order)", f"sum({column}) OVER ()"
        )

    lag = f"{epoch_day('return_date')} - {epoch_day('order_date')} AS days_after_order"
    return (
        shop.returns.join(
            shop.orders.where(COMPLETED).selectExpr("order_id", "order_date"),
            "order_id",
        )
        .where("return_date >= order_date")
        .groupBy(F.expr(lag))
        .agg(
            *exprs(
                "count(*) AS return_count", f"{total('refund_amount')} AS refund_amount"
            )
        )
        .selectExpr(
            "*",
            f"{cumulative_pct('return_count')} AS cumulative_returns_pct",
            f"{cumulative_pct('refund_amount')} AS cumulative_refunds_pct",
        )
    )


def sku_return_rate(shop: Shop) -> DataFrame:
    """Compute units returned over units sold for each product, ranked within its category. Ties share a rank."""
    returned_items = (
        shop.return_items.where("quantity > 0")
        .groupBy("order_item_id")
        .agg(*exprs("sum(quantity) AS returned", "sum(refund_amount) AS refunded"))
    )
    measures = exprs(
        "sum(quantity) AS units_sold",
        "coalesce(sum(returned), 0) AS units_returned",
        f"{total('refunded')} AS refund_amount",
    )
    rates = materialize(
        completed_lines(shop)
        .where("quantity > 0")
        .join(returned_items, "order_item_id", "left")
        .groupBy("product_id")
        .agg(*measures)
        .join(shop.products, "product_id")
        .selectExpr(
            "product_id",
            "sku",
            "category_id",
            "units_sold",
            "units_returned",
            "refund_amount",
            f"{percent('units_returned', 'units_sold')} AS return_rate_pct",
        )
    )
    # Rank distinct rounded rates to keep window partitions small, since a category can have any number of products.
    running_count = (
        "sum(count) OVER (PARTITION BY category_id ORDER BY return_rate_pct DESC)"
    )
    ranks = (
        rates.groupBy("category_id", "return_rate_pct")
        .count()
        .selectExpr(
            "category_id AS category",
            "return_rate_pct AS rate",
            f"{running_count} - count + 1 AS category_rank",
        )
    )
    return rates.join(
        ranks, F.expr("category_id <=> category AND return_rate_pct = rate")
    ).drop("category", "rate")


def return_reasons_by_category(shop: Shop) -> DataFrame:
    """Aggregate returns, units and refunds by item category and reason, with each reason's share of the category."""
    returned_items = shop.return_items.join(
        shop.order_items.selectExpr("order_item_id", "product_id"), "order_item_id"
    )
    per_return = (
        with_catalogue(returned_items, shop)
        .groupBy("return_id", "category_name")
        .agg(*exprs("sum(quantity) AS units", "sum(refund_amount) AS refunded"))
    )
    reasons = shop.returns.selectExpr(
        "return_id", f"coalesce({folded('reason')}, 'unknown') AS reason"
    )
    measures = exprs(
        "count(*) AS return_count",
        "coalesce(sum(units), 0) AS units",
        f"{total('refunded')} AS refund_amount",
    )
    counts = materialize(
        per_return.join(reasons, "return_id")
        .groupBy("category_name", "reason")
        .agg(*measures)
    )
    # Free-text reasons have too high a cardinality for a per-category window, so join the totals back instead.
    totals = counts.groupBy(F.expr("category_name AS category")).agg(
        F.expr("sum(return_count) AS category_returns")
    )
    return counts.join(totals, F.expr("category_name <=> category")).selectExpr(
        *counts.columns, f"{percent('return_count', 'category_returns')} AS share_pct"
    )
