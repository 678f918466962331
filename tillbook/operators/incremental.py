"""Incrementally refresh a stored monthly KPI table, recomputing only the affected months."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillbook.functions.dates import date_literal, utc_midnight, utc_month
from tillbook.operators.changes import IS_DELETE, merge_orders
from tillbook.operators.facts import order_balances
from tillbook.operators.revenue import monthly_totals
from tillbook.shop import Shop

_ORDER_MONTH = utc_month("order_date")


def find_affected_months(orders: DataFrame, changes: DataFrame) -> set[date | None]:
    """Return the months of all stored and logged versions of changed orders. None represents a null order date.

    Superseded changes are included, since an earlier refresh may have counted the order in their month.
    """
    stored_dates = orders.join(
        changes.selectExpr("order_id").distinct(), "order_id", "left_semi"
    ).selectExpr("order_date")
    logged_dates = changes.where(f"NOT {IS_DELETE}").selectExpr("order_date")
    return {
        month
        for (month,) in stored_dates.union(logged_dates)
        .selectExpr(_ORDER_MONTH)
        .distinct()
        .collect()
    }


def refresh_kpis(stored_kpis: DataFrame, shop: Shop, changes: DataFrame) -> DataFrame:
    """Return `stored_kpis` with the months affected by `changes` recomputed, or removed if they have no orders left.

    `changes` is the full log since `shop.orders` was extracted. Months are recomputed rather than adjusted, so the
    refresh is idempotent. Payments and returns are read only for the id range of the affected orders.
    """
    months = find_affected_months(shop.orders, changes)
    if not months:
        return stored_kpis
    candidates = shop.orders.where(_date_range_predicate(months)).where(
        _month_predicate(_ORDER_MONTH, months)
    )
    orders = merge_orders(
        candidates.selectExpr("order_id", "order_date", "status", "updated_at"), changes
    )
    ids = candidates.selectExpr("order_id").union(changes.selectExpr("order_id"))
    min_id, max_id = ids.selectExpr("min(order_id)", "max(order_id)").first()
    in_id_range = f"order_id BETWEEN {min_id} AND {max_id}"
    shop_subset = shop.replace(
        orders=orders,
        payments=shop.payments.where(in_id_range),
        returns=shop.returns.where(in_id_range),
    )
    return stored_kpis.where(f"NOT {_month_predicate('month', months)}").unionByName(
        monthly_totals(order_balances(shop_subset))
    )


def _month_predicate(month_expr: str, months: Collection[date | None]) -> str:
    month_literals = (
        ", ".join(date_literal(month) for month in sorted(filter(None, months)))
        or "NULL"
    )
    return f"if({month_expr} IS NULL, {None in months}, ({month_expr} IN ({month_literals})) IS TRUE)"


def _date_range_predicate(months: Collection[date | None]) -> str:
    """Build an `order_date` range predicate covering `months` that can be pushed down for file skipping."""
    sorted_months = sorted(filter(None, months))
    if not sorted_months:
        return "order_date IS NULL"
    return f"order_date IS NULL OR order_date BETWEEN {utc_midnight(sorted_months[0])} AND {utc_midnight(sorted_months[-1] + timedelta(31))}"
