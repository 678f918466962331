"""Single-row executive summaries. They share the detailed reports' definitions, so the figures reconcile."""

from pyspark.sql import DataFrame

from tillbook.distributed.frames import concat_columns
from tillbook.functions.money import percent, total
from tillbook.operators.cohorts import month1_retention
from tillbook.operators.facts import COMPLETED, order_balances, product_sales
from tillbook.operators.profit import margins
from tillbook.shop import Shop


def _net_revenue(shop: Shop, *extra_measures: str) -> DataFrame:
    return (
        order_balances(shop)
        .where(COMPLETED)
        .selectExpr(f"{total('entries_net')} AS net_revenue", *extra_measures)
    )


def financial_totals(shop: Shop) -> DataFrame:
    """Compute total net revenue, line revenue and gross profit, and the gross margin on line revenue."""
    sales_totals = product_sales(shop).selectExpr(
        f"{total('revenue')} AS line_revenue",
        f"{total('revenue - cogs')} AS gross_profit",
    )
    margin = f"{percent('gross_profit', 'line_revenue')} AS gross_margin_pct"
    return concat_columns(_net_revenue(shop), sales_totals).selectExpr("*", margin)


def executive_summary(shop: Shop) -> DataFrame:
    """Report net revenue, gross profit, return rate, month-1 retention and the most profitable category's margin and share."""
    profit_sort_key = "struct(-gross_profit, category_name IS NULL, category_name)"
    category_summary = margins(product_sales(shop), "category_name").selectExpr(
        f"{total('revenue')} AS line_revenue",
        f"{total('gross_profit')} AS gross_profit",
        f"min_by(struct(category_name, gross_margin_pct, revenue), {profit_sort_key}) AS leader",
    )
    return_rate = (
        f"{percent('count_if(return_count > 0)', 'count(*)')} AS return_rate_pct"
    )
    metrics = concat_columns(
        _net_revenue(shop, return_rate), category_summary, month1_retention(shop.orders)
    )
    return metrics.selectExpr(
        "net_revenue",
        "gross_profit",
        "return_rate_pct",
        "leader.category_name AS top_category",
        "leader.gross_margin_pct AS top_category_margin_pct",
        f"{percent('leader.revenue', 'line_revenue')} AS top_category_share_pct",
        "avg_retention_pct AS month1_retention_pct",
    )
