"""Definitions of purchases, settled payments and sales shared by the reports.

The two revenue metrics need not match. *Net revenue* is settled payments minus refunds, so it includes
shipping. *Line revenue* is the value of the goods ordered, regardless of payments or returns.

Operators that take `scope` support multiple storefronts in the same tables. It lists the columns, such as
`export_id`, that form a composite key with each id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.grouping import scattered
from tillbook.functions import exprs
from tillbook.functions.money import amount
from tillbook.schema import SETTLED_CONDITION
from tillbook.shop import Shop

COMPLETED = "status = 'completed'"
CANCELLED = "status = 'cancelled'"
LINE_REVENUE = "quantity * unit_price - discount_amount"

_HAS_REVENUE = (
    "quantity IS NOT NULL AND unit_price IS NOT NULL AND discount_amount IS NOT NULL"
)


def purchases(orders: DataFrame) -> DataFrame:
    """Return completed orders with a non-null customer id and order date."""
    return orders.where(
        f"{COMPLETED} AND customer_id IS NOT NULL AND order_date IS NOT NULL"
    )


def settled_payments(payments: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated captured or authorized payments with a non-null order id."""
    settled = payments.where(f"{SETTLED_CONDITION} AND order_id IS NOT NULL")
    return settled.selectExpr(
        *scope, "payment_id", "order_id", "paid_amount"
    ).distinct()


def paid_per_order(payments: DataFrame) -> DataFrame:
    """Count and sum settled payments per order id."""
    measures = exprs("count(*) AS settled_payments", "sum(paid_amount) AS paid_amount")
    return settled_payments(payments).groupBy("order_id").agg(*measures)


def settlements(shop: Shop, scope: Sequence[str] = ()) -> DataFrame:
    """Count and sum settled payments, and returns of any status, per order id."""
    refunds = shop.returns.where("order_id IS NOT NULL").selectExpr(
        *scope, "return_id", "order_id", "refund_amount"
    )
    measures = exprs(
        "count(payment_id) AS payment_count",
        "sum(paid_amount) AS paid",
        "count(return_id) AS return_count",
        "sum(refund_amount) AS refunded",
    )
    return (
        union_by_name([settled_payments(shop.payments, scope), refunds])
        .groupBy(*scope, "order_id")
        .agg(*measures)
    )


def with_balance(
    orders: DataFrame, order_settlements: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join each order to its `settlements` and derive the balance columns. `orders` may be a streaming DataFrame.

    `net_revenue` counts every payment and refund once. The net revenue view instead fans out to one *entry* per
    combination of an order's payments and returns, and the KPI and RFM reports aggregate those. `entries` and
    `entries_net` are their count and sum, computed without performing the fan-out join.
    """
    paid = "coalesce(paid, 0)"
    refunded = "coalesce(refunded, 0)"
    net = f"{paid} - {refunded}"
    payment_rows = "greatest(payment_count, 1)"
    return_rows = "greatest(return_count, 1)"
    fanout_net = f"{paid} * {return_rows} - {refunded} * {payment_rows}"
    entries_net = f"if(payment_count > 1 OR return_count > 1, {fanout_net}, {net})"
    return orders.join(order_settlements, [*scope, "order_id"], "left").selectExpr(
        *orders.columns,
        "coalesce(payment_count, 0) AS settled_payments",
        "coalesce(return_count, 0) AS return_count",
        f"{amount(paid)} AS paid_amount",
        f"{amount(refunded)} AS refund_amount",
        f"{amount(net)} AS net_revenue",
        f"{payment_rows} * {return_rows} AS entries",
        f"{amount(entries_net)} AS entries_net",
    )


def order_balances(shop: Shop, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per order with its paid and refunded amounts. See `with_balance`."""
    return with_balance(shop.orders, settlements(shop, scope), scope)


def with_returned(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Add `returned`: whether the order has a return of any status."""
    flags = (
        returns.selectExpr("order_id")
        .distinct()
        .selectExpr("order_id", "true AS returned")
    )
    return orders.join(flags, "order_id", "left").fillna({"returned": False})


def with_catalogue(df: DataFrame, shop: Shop) -> DataFrame:
    """Add product details and the category name, dropping rows with no matching product or category.

    The two tables are joined sequentially because Spark has a size estimate for each but not for their join.
    """
    products = shop.products.selectExpr(
        "product_id", "category_id", "product_name", "unit_cost", "list_price"
    )
    categories = shop.categories.selectExpr("category_id", "category_name")
    return df.join(products, "product_id").join(categories, "category_id")


def completed_lines(shop: Shop) -> DataFrame:
    """Return the items of completed orders, with the order's customer, date and channel."""
    orders = shop.orders.where(COMPLETED).selectExpr(
        "order_id", "customer_id", "order_date", "channel"
    )
    return shop.order_items.join(orders, "order_id")


def with_line_profit(lines: DataFrame, shop: Shop) -> DataFrame:
    """Add revenue and cost to catalogued `lines`, dropping those missing either. Uses the product's current unit cost."""
    revenue = amount(LINE_REVENUE)
    cost = amount("quantity * unit_cost")
    valid_lines = with_catalogue(lines.where(_HAS_REVENUE), shop).where(
        "unit_cost IS NOT NULL"
    )
    return valid_lines.selectExpr(
        "*", f"{revenue} AS revenue_line", f"{cost} AS cogs_line"
    )


def product_sales(
    shop: Shop,
    lines: DataFrame | None = None,
    by: Sequence[str] = (),
    also: Sequence[str] = (),
) -> DataFrame:
    """Aggregate units, discount, revenue and cost of goods per product, over the same lines as `with_line_profit`.

    `lines` defaults to `completed_lines`; `by` adds grouping expressions and `also` adds aggregates. Lines are
    aggregated before the catalogue join so that best sellers do not skew it. There may be nearly as many groups as
    lines, so the lines are first repartitioned to bound the size of each task.
    """
    lines = completed_lines(shop) if lines is None else lines
    measures = (
        "sum(quantity) AS units",
        "sum(quantity * unit_price) AS gross",
        "sum(discount_amount) AS discount",
    )
    priced_lines = scattered(
        lines.where(_HAS_REVENUE), shop.order_items.count(), "product_id"
    )
    product_totals = priced_lines.groupBy(*exprs("product_id", *by)).agg(
        *exprs(*measures, *also)
    )
    return (
        with_catalogue(product_totals, shop)
        .where("unit_cost IS NOT NULL")
        .selectExpr(
            "*",
            f"{amount('gross - discount')} AS revenue",
            f"{amount('units * unit_cost')} AS cogs",
        )
    )
