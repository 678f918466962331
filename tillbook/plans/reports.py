"""Revenue, profit and return reports."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.distributed.frames import union_by_name
from tillbook.functions.money import total
from tillbook.operators import (
    cohorts,
    headlines,
    profit,
    quality,
    returns,
    revenue,
    rfm,
    sketches,
)
from tillbook.operators.facts import order_balances, product_sales
from tillbook.operators.profit import MARGIN_FLOOR_PCT
from tillbook.plans.defaults import REPORT_DATE
from tillbook.session import together
from tillbook.shop import Shop
from tillbook.sources.releases import Target
from tillbook.sources.workspace import frees_scratch, materialize

# The SQL expression summed to compute each published report's control total.
CONTROL_TOTALS = {
    "kpi_monthly": "net_revenue",
    "channel_performance": "completed_orders",
    "category_profit": "gross_profit",
    "top_products": "gross_profit",
    "category_return_rate": "returned_orders",
    "rfm_summary": "customers",
    "cohort_retention": "active_customers",
    "data_quality_checks": "orphan_orders + orphan_items + bad_returns + refund_overpaid",
}


@frees_scratch
def report_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Rebuild the seven standard reports and the data quality counts, and publish them in one release.

    Returns each published table's row count and control total. Data quality violations don't fail the run. The
    order-payment and line-order joins are materialized once and shared by the reports that need them.
    """
    shop = Shop.read(spark, source)
    with Target(spark, target).new_release() as release:

        def write_revenue_reports() -> None:
            columns = (
                "customer_id",
                "order_date",
                "status",
                "channel",
                "settled_payments",
                "entries",
                "entries_net",
            )
            balances_df = materialize(order_balances(shop).selectExpr(*columns))
            release.write_all(
                {
                    "kpi_monthly": revenue.kpi_monthly(balances_df),
                    "channel_performance": revenue.channel_performance(balances_df),
                    "rfm_summary": rfm.rfm_summary(
                        rfm.rfm_segments(rfm.rfm_base(balances_df), as_of)
                    ),
                }
            )

        def write_profit_reports() -> None:
            sales_df = materialize(product_sales(shop))
            release.write("category_profit", profit.category_profit(sales_df))
            release.write("top_products", profit.top_products(sales_df))

        together(
            spark,
            write_revenue_reports,
            write_profit_reports,
            lambda: release.write(
                "category_return_rate", returns.category_return_rate(shop)
            ),
            lambda: release.write(
                "cohort_retention", cohorts.cohort_retention(shop.orders)
            ),
            lambda: release.write(
                "data_quality_checks", quality.data_quality_checks(shop)
            ),
            lambda: revenue.define_net_revenue_view(shop),
        )
    return union_by_name(
        release.read(name).selectExpr(
            f"'{name}' AS report",
            "count(*) AS row_count",
            f"{total(expr)} AS control_total",
        )
        for name, expr in CONTROL_TOTALS.items()
    )


def executive_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return a one-row summary of revenue, profit, return rate, top category and month-1 retention.

    The top category is the one with the highest gross profit. Every metric matches its detailed report.
    """
    return headlines.executive_summary(Shop.read(spark, source))


def financial_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return all-time revenue and profit totals in one row.

    Net revenue is payments received minus refunds. Line revenue is the value of goods sold and the basis for margin.
    """
    return headlines.financial_totals(Shop.read(spark, source))


def order_net_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Payment less refund for each order, payment and return; also defines the SQL view `v_order_net_revenue`.

    Only captured and authorized payments count, and every order appears. An order with two payments has two rows.
    """
    return revenue.define_net_revenue_view(Shop.read(spark, source))


def order_net_revenue_collapsed(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate net revenue to one row per order, so split payments don't double-count the order or its refund."""
    return revenue.order_net_revenue_collapsed(order_balances(Shop.read(spark, source)))


def kpi_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly KPIs: order volume, cancellations, net revenue and average order value.

    Aggregates the rows of `order_net_revenue` by order month, so a refund is attributed to the month of the sale.
    Orders with a null date are grouped separately.
    """
    return revenue.kpi_monthly(order_balances(Shop.read(spark, source)))


def channel_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compute completed orders, their average net value and the cancellation rate per sales channel.

    Uses the same definitions as `kpi_monthly`. A misspelled or null channel gets its own row.
    """
    return revenue.channel_performance(order_balances(Shop.read(spark, source)))


def revenue_bridge_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile monthly line revenue to net revenue through shipping, uncollected amounts and refunds.

    Each completed order counts once, with all its lines, including those of unknown products.
    """
    return revenue.revenue_bridge_monthly(Shop.read(spark, source))


def daily_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily net revenue, its rolling 7-day total and the rolling 30-day distinct buyer count.

    Each completed order counts once. Days without sales are included, so the series can be charted without gap filling.
    """
    return revenue.daily_revenue_trend(Shop.read(spark, source))


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value by month and channel.

    Each estimate is the net value of an actual completed order, with a rank error of at most 0.05% of the group size.
    """
    return sketches.order_value_quantiles(order_balances(Shop.read(spark, source)))


def sales_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue and cost per order line, for drilling down into the profit reports.

    A line is included if its order is completed, its product and category exist and its amounts are not null.
    """
    return profit.sales_lines(Shop.read(spark, source))


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Build a sales cube by month, channel and category, with all subtotals.

    `rolled_up` distinguishes subtotals from null values. Orders and buyers are distinct counts and are not additive.
    """
    return profit.sales_cube(Shop.read(spark, source))


def category_profit(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate `sales_lines` by category, most profitable first.

    Payments, refunds and shipping are excluded. Categories with the same name are grouped into one row.
    """
    return profit.category_profit(product_sales(Shop.read(spark, source)))


def category_revenue_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute each category's share of line revenue to show revenue concentration."""
    return profit.category_revenue_share(product_sales(Shop.read(spark, source)))


def category_margin_monthly(
    spark: SparkSession, source: str, floor_pct: Decimal = MARGIN_FLOOR_PCT
) -> DataFrame:
    """Compute monthly margin per category and flag margins below the floor.

    `margin_change` is in percentage points, and null if the category had no sales in the previous month.
    """
    return profit.category_margin_monthly(Shop.read(spark, source), floor_pct)


def discount_band_margin(
    spark: SparkSession, source: str, band_width_pct: int = 5
) -> DataFrame:
    """Compute margin by category and discount band to show where discounts become unprofitable.

    Bands are labeled by their upper bound, and band 0 is full price. Free lines and invalid discounts are excluded.
    """
    return profit.discount_band_margin(Shop.read(spark, source), band_width_pct)


def margin_sensitivity(
    spark: SparkSession, source: str, extra_returns_pct: Decimal = Decimal(2)
) -> DataFrame:
    """Estimate each category's remaining profit if an additional share of its revenue is refunded.

    Refunds come from the returned lines, and the cost of returned goods is written off.
    """
    return profit.margin_sensitivity(Shop.read(spark, source), extra_returns_pct)


def overall_return_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of completed orders with a return."""
    return returns.overall_return_rate(Shop.read(spark, source))


def category_return_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the return rate of the completed orders containing each category.

    A return is attributed to every category in its order; `sku_return_rate` counts only the items actually returned.
    """
    return returns.category_return_rate(Shop.read(spark, source))


def category_return_rate_monthly(
    spark: SparkSession, source: str, baseline_months: int = 12, sigmas: int = 3
) -> DataFrame:
    """Compute the monthly return rate per category and flag statistically significant increases."""
    return returns.category_return_rate_monthly(
        Shop.read(spark, source), baseline_months, sigmas
    )


def return_lag_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of days from order to return, to show when a month's net revenue is final."""
    return returns.return_lag_curve(Shop.read(spark, source))


def return_reasons_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Summarize return reasons by the category of the returned items.

    Reasons are trimmed and compared case-insensitively. Blank reasons are reported as "unknown".
    """
    return returns.return_reasons_by_category(Shop.read(spark, source))
