"""Finalize daily sales using a watermark on the orders' `created_at` timestamp.

A day stays open for a grace period after it ends. The state holds one row of totals per open day. Once the watermark
passes a day's cutoff, its row moves from the state to `closed_days`, and later orders for that day go to `corrections`.

Spark's built-in watermark would evict days the same way, but it drops late rows and cannot be flushed at end of input.
The small state is therefore stored in each batch's release, where it is committed atomically with both tables.
"""

from pyspark.sql import DataFrame

from tillbook.distributed.frames import union_by_name
from tillbook.functions import exprs
from tillbook.functions.dates import add_seconds, utc_day
from tillbook.functions.money import total
from tillbook.operators.facts import COMPLETED
from tillbook.sources.releases import Target
from tillbook.streaming.runner import cached, null_if_future_expr, run

GRACE_HOURS = 48

# Each release appends to the first two tables. The other two hold state; all days before `first_open_day` are closed.
CLOSED_DAYS = "closed_days"
CORRECTIONS = "corrections"
OPEN_DAYS = "open_days"
WATERMARK = "watermark"


def close_days(
    orders: DataFrame,
    target: Target,
    grace_hours: int = GRACE_HOURS,
    every: str | None = None,
) -> None:
    """Maintain the output and state tables from orders streamed in `created_at` order. Blocks like `runner.run`.

    A correction's `reason` is "no_date", "not_recorded", "late" or "overtaken". The last means the order was recorded
    on time but arrived after newer orders had closed its day. Orders are never dropped, and closed days are immutable.
    An order with a future `created_at` does not advance the watermark.
    """

    def first_open_day_expr(timestamp: str) -> str:
        return utc_day(add_seconds(timestamp, f"{-grace_hours * 3600:d}L"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_release = target.latest(before=batch_id)
        prev_state = {
            name: [prev_release.read(name)] if prev_release else []
            for name in (OPEN_DAYS, WATERMARK)
        }
        reason_expr = f"""CASE WHEN day IS NULL THEN 'no_date'
                          WHEN created_at IS NULL THEN 'not_recorded'
                          WHEN is_late THEN 'late'
                          WHEN day < {_compute_watermark(prev_state[WATERMARK])} THEN 'overtaken' END"""
        with cached(batch_df.selectExpr("*", f"{reason_expr} AS reason")) as classified:
            watermark = _compute_watermark([classified, *prev_state[WATERMARK]])
            on_time = classified.where("reason IS NULL").selectExpr(
                "day", "1L AS closed_orders", "sales AS closed_sales"
            )
            with cached(
                _sum_by_day([on_time, *prev_state[OPEN_DAYS]], "closed")
            ) as daily_totals:
                tables = {
                    CLOSED_DAYS: daily_totals.where(f"day < {watermark}").repartition(
                        1
                    ),
                    OPEN_DAYS: daily_totals.where(f"day >= {watermark}").repartition(1),
                    CORRECTIONS: classified.where("reason IS NOT NULL").drop(
                        "is_late", "first_open_day"
                    ),
                    WATERMARK: target.spark.sql(
                        f"SELECT {watermark} AS first_open_day"
                    ),
                }
                target.publish(tables, batch_id)

    enriched_orders = orders.selectExpr(
        "order_id",
        f"{utc_day('order_date')} AS day",
        "created_at",
        f"if({COMPLETED}, coalesce(order_total, 0), 0) AS sales",
        f"day < {first_open_day_expr('created_at')} AS is_late",
        f"{first_open_day_expr(null_if_future_expr('created_at'))} AS first_open_day",
    )
    run(enriched_orders, target, process_batch, "append", every)


def close_open_days(target: Target) -> None:
    """Close all remaining open days as part of the last batch, once the input has ended. Idempotent."""
    release = target.current()
    open_days = release.read(OPEN_DAYS)
    if not open_days.isEmpty():
        tables = {
            CLOSED_DAYS: union_by_name([release.read(CLOSED_DAYS), open_days]),
            OPEN_DAYS: open_days.limit(0),
            CORRECTIONS: release.read(CORRECTIONS),
            WATERMARK: open_days.selectExpr("date_add(max(day), 1) AS first_open_day"),
        }
        target.publish(tables, release.number)


def read_daily_sales(target: Target) -> DataFrame:
    """Return each day's closed totals and correction totals. Open days report their totals so far."""
    corrections = target.read_appended(CORRECTIONS).selectExpr(
        "day", "1L AS late_orders", "sales AS late_sales"
    )
    return _sum_by_day(
        [target.read_appended(CLOSED_DAYS), target.read(OPEN_DAYS), corrections],
        "closed",
        "late",
    )


def _compute_watermark(dfs: list[DataFrame]) -> str:
    """Return the latest `first_open_day` in `dfs` as a SQL date expression, which is null if no row has one."""
    max_epoch_day = (
        union_by_name(dfs).selectExpr("unix_date(max(first_open_day))").first()[0]
        if dfs
        else None
    )
    return f"date_from_unix_date({'NULL' if max_epoch_day is None else max_epoch_day})"


def _sum_by_day(dfs: list[DataFrame], *prefixes: str) -> DataFrame:
    sum_exprs = []
    for prefix in prefixes:
        sum_exprs += [
            f"coalesce(sum({prefix}_orders), 0) AS {prefix}_orders",
            f"{total(f'{prefix}_sales')} AS {prefix}_sales",
        ]
    return union_by_name(dfs).groupBy("day").agg(*exprs(*sum_exprs))
