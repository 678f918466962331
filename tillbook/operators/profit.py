"""Line revenue, cost of goods and margin, by product and category. `sales` is always `facts.product_sales`.

Categories are grouped by name, so categories that share a name are merged into one row.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.grouping import pre_aggregate, spread
from tillbook.distributed.ordering import (
    RunningAggregate,
    range_partition,
    with_running_aggregates,
)
from tillbook.functions import exprs
from tillbook.functions.dates import utc_month
from tillbook.functions.money import CENT, amount, percent, ratio, total
from tillbook.operators.facts import (
    COMPLETED,
    completed_lines,
    product_sales,
    with_line_profit,
)
from tillbook.shop import Shop

MARGIN_FLOOR_PCT = Decimal(20)

_REVENUE_AND_PROFIT = ("sum(revenue) AS revenue", "sum(revenue - cogs) AS gross_profit")
_MARGIN = f"{percent('gross_profit', 'revenue')} AS gross_margin_pct"


def sales_lines(shop: Shop) -> DataFrame:
    """Return the revenue and cost of each completed order line. `shop.order_items` may be a streaming DataFrame."""
    return with_line_profit(completed_lines(shop), shop).selectExpr(
        "order_item_id",
        "order_id",
        "order_date",
        "product_id",
        "product_name",
        "category_name",
        "quantity",
        "revenue_line",
        "cogs_line",
    )


def margins(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate revenue, gross profit and margin from any batch or streaming DataFrame with `revenue` and `cogs`."""
    return (
        sales.groupBy(*group_cols)
        .agg(*exprs(*_REVENUE_AND_PROFIT))
        .selectExpr("*", _MARGIN)
    )


def category_profit(sales: DataFrame) -> DataFrame:
    """Compute revenue, cost of goods, gross profit and margin by category, sorted by gross profit descending."""
    return (
        margins(sales, "category_name")
        .selectExpr(
            "category_name",
            "revenue",
            "revenue - gross_profit AS cogs",
            "gross_profit",
            "gross_margin_pct",
        )
        .orderBy(F.desc("gross_profit"), F.asc_nulls_last("category_name"))
    )


def top_products(sales: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top products by gross profit, breaking ties by lowest product id."""
    return (
        sales.selectExpr(
            "product_id",
            "product_name",
            "category_name",
            "units AS units_sold",
            "revenue",
            "revenue - cogs AS gross_profit",
        )
        .orderBy(F.desc("gross_profit"), "product_id")
        .limit(limit)
    )


def category_revenue_share(sales: DataFrame) -> DataFrame:
    """Compute each category's share of total line revenue. The unpartitioned window has only one row per category."""
    return (
        margins(sales, "category_name")
        .selectExpr("category_name", "revenue", "sum(revenue) OVER () AS all_revenue")
        .selectExpr(
            "category_name",
            "revenue",
            f"{percent('revenue', 'all_revenue')} AS revenue_share_pct",
        )
    )


def category_margin_monthly(
    shop: Shop, floor_pct: Decimal = MARGIN_FLOOR_PCT
) -> DataFrame:
    """Compute monthly margin and its month-over-month change by category, flagging margins below `floor_pct`."""
    dated_lines = completed_lines(shop).where("order_date IS NOT NULL")
    sales = product_sales(shop, dated_lines, by=[f"{utc_month('order_date')} AS month"])
    previous_row = "lag(struct(month, gross_margin_pct)) OVER (PARTITION BY category_name ORDER BY month)"
    margin_change = "if(previous.month = add_months(month, -1), gross_margin_pct - previous.gross_margin_pct, NULL)"
    return (
        margins(sales, "category_name", "month")
        .selectExpr("*", f"{previous_row} AS previous")
        .selectExpr(
            "*",
            f"{margin_change} AS margin_change",
            f"(gross_margin_pct < {floor_pct:f}) IS TRUE AS alert",
        )
        .drop("previous")
    )


def discount_band_margin(shop: Shop, band_width_pct: int = 5) -> DataFrame:
    """Compute margin by category and discount band. Each band is labelled by its inclusive upper bound."""
    step = f"{band_width_pct:d} * (quantity * unit_price)"
    band = f"int({band_width_pct:d} * ((100 * discount_amount + {step} - {CENT}) div ({step})))"
    lines = completed_lines(shop).where(
        "quantity * unit_price > 0 AND discount_amount >= 0 AND discount_amount <= quantity * unit_price"
    )
    return (
        product_sales(
            shop, lines, by=[f"{band} AS band_pct"], also=["count(*) AS line_count"]
        )
        .groupBy("category_name", "band_pct")
        .agg(
            *exprs(
                "sum(line_count) AS line_count",
                f"{total('discount')} AS discount",
                *_REVENUE_AND_PROFIT,
            )
        )
        .selectExpr("*", _MARGIN)
    )


def margin_sensitivity(
    shop: Shop, extra_returns_pct: Decimal = Decimal(2)
) -> DataFrame:
    """Compute post-refund profit and margin by category, both actual and with an extra share of revenue refunded."""
    item_refunds = shop.return_items.groupBy("order_item_id").agg(
        F.expr("sum(refund_amount) AS refunded")
    )
    lines = completed_lines(shop).join(item_refunds, "order_item_id", "left")
    extra_refunds = ratio(f"revenue * {extra_returns_pct:f}", "100")
    return (
        product_sales(shop, lines, also=["sum(refunded) AS refunds"])
        .groupBy("category_name")
        .agg(
            *exprs(
                "sum(revenue) AS revenue",
                "sum(cogs) AS cogs",
                f"{total('refunds')} AS refunds",
            )
        )
        .selectExpr(
            "*",
            "revenue - refunds - cogs AS profit",
            f"{percent('profit', 'revenue - refunds')} AS margin_pct",
            f"{extra_refunds} AS extra_refunds",
            "profit - extra_refunds AS stressed_profit",
            f"{percent('stressed_profit', 'revenue - refunds - extra_refunds')} AS stressed_margin_pct",
        )
    )


def product_abc_classes(
    sales: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of all higher-ranked products."""
    sort_cols = ["negated", "product_id"]
    partitioned = range_partition(
        sales.where("revenue > 0").selectExpr(
            "product_id", "revenue", "-revenue AS negated"
        ),
        [],
        sort_cols,
    )
    total_revenue = f"{partitioned.selectExpr(total('revenue')).first()[0]:f}"
    ranked = with_running_aggregates(
        partitioned,
        [],
        sort_cols,
        ahead=RunningAggregate("sum", "1"),
        held=RunningAggregate("sum", "revenue"),
    )
    return ranked.selectExpr(
        "product_id",
        "revenue",
        "ahead + 1 AS revenue_rank",
        f"{percent('held + revenue', total_revenue)} AS cumulative_share_pct",
        f"""CASE WHEN 100 * held < {a_pct:d} * {total_revenue} THEN 'A'
                 WHEN 100 * held < {b_pct:d} * {total_revenue} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def sales_cube(shop: Shop) -> DataFrame:
    """Build a cube of orders, customers, units, revenue and profit over month, channel and category.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for month, 2 for channel and 1 for category. A plain cube
    with two distinct counts would expand every line 24 times. Since an order has a single month and channel, only
    category is rolled up at line level; order counts are then additive, and only customers need a separate grouping.
    A line can still produce eight customer-level groups, so partitions are sized accordingly.
    """
    sums = ("sum(units) AS units", "sum(revenue) AS revenue", "sum(cogs) AS cogs")
    lines = with_line_profit(shop.order_items, shop).selectExpr(
        "order_id",
        "category_name",
        "quantity AS units",
        "revenue_line AS revenue",
        "cogs_line AS cogs",
    )
    line_count = shop.order_items.count()
    group_count = 8 * line_count
    # Unlike grouping sets, explode preserves the partitioning by order_id, avoiding another shuffle before the join.
    per_order = (
        spread(
            pre_aggregate(lines, line_count, ["order_id", "category_name"], *sums),
            group_count,
            "order_id",
        )
        .selectExpr("*", "explode(array(0, 1)) AS all_categories")
        .groupBy(
            *exprs(
                "order_id",
                "all_categories",
                "if(all_categories = 0, category_name, NULL) AS category_name",
            )
        )
        .agg(*exprs(*sums))
    )
    orders = shop.orders.where(COMPLETED).selectExpr(
        "order_id", "customer_id", "channel", f"{utc_month('order_date')} AS month"
    )
    base_cols = ["customer_id", "category_name", "all_categories"]
    grouping_sets = [
        [*base_cols, *dims]
        for dims in (["month", "channel"], ["month"], ["channel"], [])
    ]
    rolled_up = (
        "int(4 * grouping(month) + 2 * grouping(channel) + all_categories) AS rolled_up"
    )
    return (
        per_order.join(spread(orders, group_count, "order_id"), "order_id")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*exprs(rolled_up, "count(*) AS order_count", *sums))
        .groupBy("rolled_up", "month", "channel", "category_name")
        .agg(
            *exprs(
                "sum(order_count) AS order_count",
                "count(customer_id) AS customer_count",
                *sums,
            )
        )
        .selectExpr("* EXCEPT (cogs)", f"{amount('revenue - cogs')} AS gross_profit")
    )
