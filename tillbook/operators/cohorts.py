"""Customer retention by cohort, defined by the UTC month of first purchase (not sign-up).

Orders are first aggregated to one row per customer and month. Customer histories and window partitions are
therefore bounded by the number of months, even for a hot key such as the guest checkout account.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.ordering import top_n_per_group
from tillbook.distributed.periods import fill_missing_periods
from tillbook.functions import exprs
from tillbook.functions.dates import (
    MICROS_PER_DAY,
    epoch_month_to_date,
    epoch_month,
    utc_day,
    utc_month,
)
from tillbook.functions.money import percent, ratio
from tillbook.operators.facts import purchases

_ORDER_MONTH = epoch_month(utc_day("order_date"))


def _active_months(orders: DataFrame) -> DataFrame:
    """Return one row per customer and purchase `month`, with all of that customer's `months`, as epoch months."""
    history = (
        purchases(orders)
        .groupBy("customer_id")
        .agg(F.expr(f"collect_set({_ORDER_MONTH}) AS months"))
    )
    return history.selectExpr("months", "array_min(months) AS cohort").selectExpr(
        "*", "explode(months) AS month"
    )


def _first_purchases(orders: DataFrame) -> DataFrame:
    first_orders = (
        purchases(orders)
        .groupBy("customer_id")
        .agg(F.expr("min(order_date) AS first_order_date"))
    )
    return first_orders.selectExpr(
        "*", f"{utc_month('first_order_date')} AS cohort_month"
    )


def cohort_sizes(orders: DataFrame) -> DataFrame:
    """Count the customers acquired in each month."""
    return (
        _first_purchases(orders)
        .groupBy("cohort_month")
        .agg(F.expr("count(*) AS cohort_customers"))
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Return each customer's first purchase date, cohort and cohort size. The broadcast side has one row per month."""
    members = _first_purchases(orders).join(
        F.broadcast(cohort_sizes(orders)), "cohort_month"
    )
    return members.selectExpr(
        "customer_id", "first_order_date", "cohort_month", "cohort_customers"
    )


def cohort_activity(orders: DataFrame) -> DataFrame:
    """Count distinct buyers per cohort and month. Months without buyers are omitted."""
    return (
        _active_months(orders)
        .groupBy("cohort", "month")
        .count()
        .selectExpr(
            f"{epoch_month_to_date('cohort')} AS cohort_month",
            f"{epoch_month_to_date('month')} AS active_month",
            "month - cohort AS month_index",
            "count AS active_customers",
        )
    )


def cohort_retention(orders: DataFrame, max_index: int = 6) -> DataFrame:
    """Compute each cohort's retention rate for months 0 to `max_index`. Months without buyers are omitted."""
    # Every customer is active in their first month, so the maximum active count equals the cohort size.
    cohort_size = "max(active_customers) OVER (PARTITION BY cohort_month)"
    return (
        cohort_activity(orders)
        .where(f"month_index <= {max_index:d}")
        .selectExpr(
            "cohort_month",
            "month_index",
            f"{cohort_size} AS cohort_customers",
            "active_customers",
        )
        .selectExpr(
            "*", f"{percent('active_customers', 'cohort_customers')} AS retention_pct"
        )
        .orderBy("cohort_month", "month_index")
    )


def month1_retention(orders: DataFrame) -> DataFrame:
    """Compute the percentage of new customers who buy again in the next calendar month.

    The average is the unweighted mean of the month-1 rates from `cohort_retention`. The pooled rate weights cohorts
    by size, includes those with zero retention, and excludes the latest month's cohort, which has no month-1 data yet.
    """
    measures = exprs(
        "max(active_customers) AS members",
        "sum(if(month_index = 1, active_customers, 0)) AS retained",
        "max(active_month) AS last_active",
    )
    return (
        cohort_activity(orders)
        .groupBy("cohort_month")
        .agg(*measures)
        .selectExpr(
            "retained",
            f"{percent('nullif(retained, 0)', 'members')} AS rate",
            "if(cohort_month < max(last_active) OVER (), members, 0) AS observed",
        )
        .selectExpr(
            f"{ratio('sum(rate)', 'count(rate)')} AS avg_retention_pct",
            f"{percent('sum(retained)', 'sum(observed)')} AS pooled_retention_pct",
        )
    )


def customer_growth_monthly(orders: DataFrame) -> DataFrame:
    """Count each month's active, new, retained, reactivated and lapsed customers, relative to the previous month."""
    measures = exprs(
        "count(*) AS active",
        "count_if(month = cohort) AS new",
        "count_if(array_contains(months, month - 1)) AS kept",
    )
    counts = _active_months(orders).groupBy("month").agg(*measures)
    return fill_missing_periods(counts, "month", ["active", "new", "kept"]).selectExpr(
        f"{epoch_month_to_date('month')} AS month",
        "active AS active_customers",
        "new AS new_customers",
        "kept AS retained_customers",
        "active - new - kept AS reactivated_customers",
        "lag(active, 1, 0) OVER (ORDER BY month) - kept AS lapsed_customers",
    )


def cohort_lifetime_value(balances: DataFrame) -> DataFrame:
    """Compute each cohort's monthly net revenue and cumulative value per customer, through the shop's last month."""
    cohort_window = "OVER (PARTITION BY cohort ORDER BY month)"
    cohort_revenue = (
        purchases(balances)
        .groupBy(*exprs("customer_id", f"{_ORDER_MONTH} AS month"))
        .agg(F.expr("sum(net_revenue) AS net_revenue"))
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS cohort")
        .groupBy("cohort", "month")
        .agg(*exprs("count(*) AS buyers", "sum(net_revenue) AS net_revenue"))
        .selectExpr("*", "max(month) OVER () AS last_month")
    )
    return (
        fill_missing_periods(
            cohort_revenue,
            "month",
            ["buyers", "net_revenue"],
            series=["cohort"],
            until="last_month",
        )
        .selectExpr(
            f"{epoch_month_to_date('cohort')} AS cohort_month",
            "month - cohort AS month_index",
            f"first(buyers) {cohort_window} AS cohort_customers",
            "net_revenue",
            f"sum(net_revenue) {cohort_window} AS cumulative_revenue",
        )
        .selectExpr(
            "*",
            f"{ratio('cumulative_revenue', 'cohort_customers')} AS value_per_customer",
        )
    )


def second_purchase_30d(orders: DataFrame) -> DataFrame:
    """Report second purchases per cohort: the total, those within 720 hours, and the median gap in whole days."""
    history = purchases(orders).selectExpr("customer_id", "order_date")
    gap_micros = "if(count(*) = 2, unix_micros(max(order_date)) - unix_micros(min(order_date)), NULL)"
    measures = exprs(
        "count(*) AS customers",
        "count(gap) AS repeaters",
        f"count_if(gap <= {30 * MICROS_PER_DAY}) AS within_30d",
        # The exact median keeps one counter per distinct number of days.
        f"int(percentile_disc(0.5) WITHIN GROUP (ORDER BY gap div {MICROS_PER_DAY})) AS median_gap_days",
    )
    repeat_rate = f"{percent('within_30d', 'customers')} AS within_30d_pct"
    return (
        top_n_per_group(
            history, ["customer_id"], "order_date", limit=2, rank="purchase"
        )
        .groupBy("customer_id")
        .agg(
            *exprs(
                f"{utc_month('min(order_date)')} AS cohort_month",
                f"{gap_micros} AS gap",
            )
        )
        .groupBy("cohort_month")
        .agg(*measures)
        .selectExpr(
            "cohort_month",
            "customers",
            "repeaters",
            "within_30d",
            repeat_rate,
            "median_gap_days",
        )
    )


def signup_conversion(
    customers: DataFrame, orders: DataFrame, within_days: int = 30
) -> DataFrame:
    """Compute purchase conversion by sign-up month, both overall and within `within_days` 24-hour days.

    Unlike the first-purchase cohorts above, this includes accounts that never bought. A purchase that predates its
    account, as when a guest registers afterwards, counts as within the conversion window.
    """
    converted_early = f"unix_micros(first_order_date) - unix_micros(created_at) <= {within_days * MICROS_PER_DAY:d}"
    measures = exprs(
        "count(*) AS accounts",
        "count(cohort_month) AS buyers",
        f"count_if({converted_early}) AS early_buyers",
    )
    return (
        customers.where("created_at IS NOT NULL")
        .join(_first_purchases(orders), "customer_id", "left")
        .groupBy(F.expr(f"{utc_month('created_at')} AS signup_month"))
        .agg(*measures)
        .selectExpr(
            "*",
            f"{percent('buyers', 'accounts')} AS conversion_pct",
            f"{percent('early_buyers', 'accounts')} AS early_conversion_pct",
        )
    )
