"""Sessionization: group each customer's orders into sessions, starting a new one when the inactivity gap is exceeded."""

from pyspark.sql import DataFrame

from tillbook.functions import exprs
from tillbook.functions.money import amount
from tillbook.operators.facts import COMPLETED

GAP_MINUTES = 30
MICROS_PER_MINUTE = 60_000_000

TOTALS = ("order_count", "completed_orders", "completed_total")
SESSION_COLUMNS = ("customer_id", "first_order_at", "last_order_at", *TOTALS)


def order_sessions(orders: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessionize orders with a non-null customer and date, regardless of status. A session may have a single order."""
    single_order_sessions = orders.where(
        "customer_id IS NOT NULL AND order_date IS NOT NULL"
    ).selectExpr(
        "customer_id",
        "order_date AS first_order_at",
        "order_date AS last_order_at",
        "1L AS order_count",
        f"if({COMPLETED}, 1L, 0L) AS completed_orders",
        f"{amount(f'if({COMPLETED}, coalesce(order_total, 0), 0)')} AS completed_total",
    )
    return merge_sessions(single_order_sessions, gap_minutes)


def merge_sessions(sessions: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most `gap_minutes` apart.

    Merging incrementally gives the same result. Sessions are first grouped into time buckets one gap wide; those
    starting in the same bucket always merge, so they are aggregated map-side. This bounds window partitions by the
    time range: a hot key such as the guest account has one row per bucket, regardless of its order count.
    """
    if gap_minutes < 1:
        raise ValueError("the gap must be at least a minute")
    gap_micros = f"{gap_minutes * MICROS_PER_MINUTE:d}L"
    start_micros = "unix_micros(first_order_at)"
    measures = exprs(
        "min(first_order_at) AS first_order_at",
        "max(last_order_at) AS last_order_at",
        *(f"sum({name}) AS {name}" for name in TOTALS),
    )
    window_prefix = (
        "PARTITION BY customer_id ORDER BY cell ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        sessions.groupBy(
            *exprs(
                "customer_id",
                f"{start_micros} - pmod({start_micros}, {gap_micros}) AS cell",
            )
        )
        .agg(*measures)
        .selectExpr(
            "*",
            f"{start_micros} - max(unix_micros(last_order_at)) OVER ({window_prefix} 1 PRECEDING) AS pause",
        )
        .selectExpr(
            "*",
            f"count_if(pause > {gap_micros}) OVER ({window_prefix} CURRENT ROW) AS session",
        )
        .groupBy("customer_id", "session")
        .agg(*measures)
        .drop("session")
    )
