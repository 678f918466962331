"""Net revenue by order, month, channel and day. `balances` is always `facts.order_balances`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.periods import fill_missing_periods
from tillbook.functions import exprs
from tillbook.functions.dates import epoch_day, utc_month
from tillbook.functions.money import percent, ratio, total
from tillbook.operators.facts import (
    CANCELLED,
    COMPLETED,
    LINE_REVENUE,
    order_balances,
    purchases,
)
from tillbook.shop import Shop
from tillbook.views import NET_REVENUE_VIEW, net_revenue_template

_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "channel", "status")
_CANCEL_RATE = f"{percent('cancelled_orders', 'entries')} AS cancel_rate_pct"
_ORDER_VALUE = ratio("net_revenue", "completed_orders")


def order_net_revenue(shop: Shop, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Return one net revenue entry per combination of order, settled payment and return.

    Orders with no payment or return are kept, with the missing amount set to 0. The joins fan out: an order with two
    payments has two entries, each with the full refund. Use `order_net_revenue_collapsed` to avoid double counting.
    """
    return shop.orders.sparkSession.sql(
        net_revenue_template(scope_cols),
        orders=shop.orders.selectExpr(*scope_cols, *_ORDER_COLUMNS),
        payments=shop.payments.selectExpr(
            *scope_cols, "order_id", "payment_id", "status", "paid_amount"
        ),
        returns=shop.returns.selectExpr(*scope_cols, "order_id", "refund_amount"),
    )


def define_net_revenue_view(shop: Shop, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Offer `order_net_revenue` to the session's SQL users as `v_order_net_revenue`, and return it."""
    entries = order_net_revenue(shop, scope_cols)
    entries.createOrReplaceTempView(NET_REVENUE_VIEW)
    return entries


def order_net_revenue_collapsed(balances: DataFrame) -> DataFrame:
    """Return one row per order, with its settled payments and refunds summed."""
    return balances.selectExpr(
        *_ORDER_COLUMNS,
        "settled_payments",
        "paid_amount",
        "refund_amount",
        "net_revenue",
    )


def _entry_totals(balances: DataFrame, *group_exprs: str) -> DataFrame:
    measures = exprs(
        "sum(entries) AS entries",
        f"sum(if({COMPLETED}, entries, 0)) AS completed_orders",
        f"sum(if({CANCELLED}, entries, 0)) AS cancelled_orders",
        f"sum(entries_net) FILTER (WHERE {COMPLETED}) AS net_revenue",
    )
    return balances.groupBy(*exprs(*group_exprs)).agg(*measures)


def monthly_totals(balances: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the `kpi_monthly` metrics without sorting. `balances` may be a streaming DataFrame."""
    return _entry_totals(
        balances, *scope_cols, f"{utc_month('order_date')} AS month"
    ).selectExpr(
        *scope_cols,
        "month",
        "completed_orders",
        "cancelled_orders",
        _CANCEL_RATE,
        "net_revenue",
        f"{_ORDER_VALUE} AS aov_net",
    )


def kpi_monthly(balances: DataFrame) -> DataFrame:
    """Compute completed and cancelled entry counts, cancel rate, net revenue and average order value by order month.

    Refunds are attributed to the order month. A month without completed orders has null revenue.
    """
    return monthly_totals(balances).orderBy(F.asc_nulls_last("month"))


def channel_performance(balances: DataFrame) -> DataFrame:
    """Compute completed entry count, average net value and cancel rate by channel, sorted by count descending."""
    return (
        _entry_totals(balances, "channel")
        .selectExpr(
            "channel",
            "completed_orders",
            f"{_ORDER_VALUE} AS avg_order_value_net",
            _CANCEL_RATE,
        )
        .orderBy(F.desc("completed_orders"), "channel")
    )


def revenue_bridge_monthly(shop: Shop) -> DataFrame:
    """Build the monthly revenue bridge for completed orders.

    Line revenue + shipping - uncollected = collected, and collected - refunds = net revenue.
    """
    line_totals = shop.order_items.groupBy("order_id").agg(
        F.expr(f"sum({LINE_REVENUE}) AS line_revenue")
    )
    measures = exprs(
        f"{total('line_revenue')} AS line_revenue",
        f"{total('shipping_fee')} AS shipping",
        f"{total('paid_amount')} AS collected",
        f"{total('refund_amount')} AS refunds",
    )
    return (
        order_balances(shop)
        .where(COMPLETED)
        .join(line_totals, "order_id", "left")
        .groupBy(F.expr(f"{utc_month('order_date')} AS month"))
        .agg(*measures)
        .selectExpr(
            "month",
            "line_revenue",
            "shipping",
            "line_revenue + shipping - collected AS uncollected",
            "collected",
            "refunds",
            "collected - refunds AS net_revenue",
        )
    )


def daily_revenue_trend(shop: Shop) -> DataFrame:
    """Compute daily completed orders and net revenue, with rolling 7-day revenue and 30-day distinct buyers."""
    sales = (
        order_balances(shop)
        .where(f"{COMPLETED} AND order_date IS NOT NULL")
        .selectExpr(f"{epoch_day('order_date')} AS day", "order_id", "net_revenue")
    )
    measures = exprs(
        "count(order_id) AS completed_orders",
        f"{total('net_revenue')} AS net_revenue",
        "coalesce(sum(buyers_change), 0) AS buyers_change",
    )
    # After this aggregation, the unpartitioned windows process only one row per calendar day.
    daily_totals = (
        union_by_name([sales, _buyer_count_deltas(shop.orders, window_days=30)])
        .groupBy("day")
        .agg(*measures)
        .selectExpr("*", "max(if(completed_orders > 0, day, NULL)) OVER () AS last_day")
        .where("day <= last_day")
    )
    return fill_missing_periods(
        daily_totals, "day", ["completed_orders", "net_revenue", "buyers_change"]
    ).selectExpr(
        "date_from_unix_date(day) AS day",
        "completed_orders",
        "net_revenue",
        "sum(net_revenue) OVER (ORDER BY day ROWS 6 PRECEDING) AS net_revenue_7d",
        "sum(buyers_change) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING) AS customers_30d",
    )


def _buyer_count_deltas(orders: DataFrame, window_days: int) -> DataFrame:
    """Return deltas whose running sum is the distinct buyer count in a sliding window.

    Each customer's purchase day emits +1, then -1 when it leaves the window or on their next purchase day, whichever
    comes first. This produces two rows per customer and purchase day, regardless of window length.
    """
    next_purchase_day = "lead(day) OVER (PARTITION BY customer_id ORDER BY day)"
    return (
        purchases(orders)
        .selectExpr("customer_id", f"{epoch_day('order_date')} AS day")
        .distinct()
        .selectExpr(
            "day AS first_day",
            f"least({next_purchase_day}, day + {window_days}) AS end_day",
        )
        .selectExpr("stack(2, first_day, 1, end_day, -1) AS (day, buyers_change)")
    )
