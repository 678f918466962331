"""Incrementally updated streaming reports. Each job blocks like `runner.run` and returns its output table."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import build_prefilter
from tillbook.distributed.ordering import top_n_per_group
from tillbook.functions import array_of, exprs
from tillbook.functions.dates import utc_day, utc_month
from tillbook.functions.money import amount, percent
from tillbook.operators.facts import (
    COMPLETED,
    settlements,
    with_balance,
    with_line_profit,
)
from tillbook.operators.profit import MARGIN_FLOOR_PCT, margins
from tillbook.operators.revenue import monthly_totals
from tillbook.operators.rfm import rfm_base
from tillbook.schema import SETTLED_CONDITION
from tillbook.shop import Shop
from tillbook.sources.releases import Release, Target
from tillbook.streaming.keyed_table import KeyedTable, id_partition_expr
from tillbook.streaming.runner import join_lookup_table, lookup_table, run

WEEKS_PER_PARTITION = 13


def maintain_kpi_monthly(
    orders: DataFrame, shop: Shop, target: Target, every: str | None = None
) -> DataFrame:
    """Maintain `kpi_monthly` from a stream of orders and the shop's static payments and returns."""
    with lookup_table(settlements(shop), "order_id") as settlement_lookup:
        kpis = monthly_totals(with_balance(orders, settlement_lookup))
        run(
            kpis,
            target,
            lambda df, batch_id: target.publish({"kpi_monthly": df}, batch_id),
            "complete",
            every,
        )
    return target.read("kpi_monthly")


def rfm_base_table(target: Target) -> KeyedTable:
    """Return the table written by `maintain_rfm_base`. Safe to read while the stream is running."""
    return KeyedTable(
        target, key=["customer_id"], part=id_partition_expr("customer_id")
    )


def maintain_rfm_base(
    orders: DataFrame, shop: Shop, target: Target, every: str | None = None
) -> DataFrame:
    """Maintain `rfm.rfm_base` from a stream of orders. Each batch upserts only the customers that changed."""
    rfm_table = rfm_base_table(target)
    with lookup_table(settlements(shop), "order_id") as settlement_lookup:
        run(
            rfm_base(with_balance(orders, settlement_lookup)),
            target,
            rfm_table.upsert,
            "update",
            every,
            state_per_key=True,
        )
    return rfm_table.read()


def maintain_payments_daily(
    payments: DataFrame, target: Target, every: str | None = None
) -> DataFrame:
    """Maintain `payments_daily`: deduplicated payment attempts, failures and settled amounts by day and method.

    Processed payments are stored, so duplicates are detected however late they arrive. Duplicates within a batch are
    combined before the shuffle, so a burst of redeliveries does not skew a single task.
    """
    seen_payments = KeyedTable(
        target / "counted", key=["payment_id"], part=id_partition_expr("payment_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_payments = seen_payments.insert_unseen(
            batch_df.distinct(), batch_id
        ).selectExpr(
            f"{utc_day('paid_at')} AS day",
            "method",
            "1L AS attempts",
            "bigint(status <=> 'failed') AS failed",
            f"if({SETTLED_CONDITION}, 1L, 0L) AS settled",
            f"if({SETTLED_CONDITION}, {amount('coalesce(paid_amount, 0)')}, 0) AS settled_amount",
        )
        daily_totals = _add_to_running_totals(
            target.latest(before=batch_id),
            "payments_daily",
            new_payments,
            key=["day", "method"],
        )
        failure_rate = f"{percent('failed', 'attempts')} AS failure_rate_pct"
        target.publish(
            {"payments_daily": daily_totals.selectExpr("*", failure_rate)}, batch_id
        )

    dated_payments = payments.where("paid_at IS NOT NULL").selectExpr(
        "payment_id", "paid_at", "method", "status", "paid_amount"
    )
    run(dated_payments, target, process_batch, "append", every)
    return target.read("payments_daily")


def maintain_margin_alerts(
    order_items: DataFrame,
    shop: Shop,
    target: Target,
    floor_pct: Decimal = MARGIN_FLOOR_PCT,
    every: str | None = None,
) -> DataFrame:
    """Maintain `open_alerts`: the category-month pairs whose gross margin is below `floor_pct`.

    Each batch also updates `margins` and appends a "raised" or "withdrawn" event to `alert_events` for every alert
    that changed state.
    """
    group_key = ["category_name", "month"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_release = target.latest(before=batch_id)
        sales = [
            with_line_profit(batch_df, shop)
            .groupBy("order_id", "category_name")
            .agg(*exprs("sum(revenue_line) AS revenue", "sum(cogs_line) AS cogs"))
            .join(build_prefilter(batch_df, "order_id")(order_lookup), "order_id")
            .selectExpr("*", f"{utc_month('order_date')} AS month")
        ]
        alert_deltas = []
        if prev_release:
            sales.append(
                prev_release.read("margins").selectExpr(
                    "*", "revenue - gross_profit AS cogs"
                )
            )
            alert_deltas.append(
                prev_release.read("open_alerts").selectExpr(*group_key, "-1 AS change")
            )
        with target.new_release(batch_id) as release:
            release.write("margins", margins(union_by_name(sales), *group_key))
            alerts = release.read("margins").where(f"gross_margin_pct < {floor_pct:f}")
            alert_deltas.append(alerts.selectExpr(*group_key, "1 AS change"))
            event_expr = "CASE sum(change) WHEN 1 THEN 'raised' WHEN -1 THEN 'withdrawn' END AS event"
            events = (
                union_by_name(alert_deltas)
                .groupBy(*group_key)
                .agg(*exprs(event_expr, f"{batch_id}L AS batch_id"))
            )
            release.write_all(
                {
                    "open_alerts": alerts,
                    "alert_events": events.where("event IS NOT NULL"),
                }
            )

    with lookup_table(_get_sale_dates(shop), "order_id") as order_lookup:
        run(order_items, target, process_batch, "append", every)
    return target.read("open_alerts")


def maintain_trending_products(
    order_items: DataFrame,
    shop: Shop,
    target: Target,
    limit: int = 20,
    weeks: int = 4,
    every: str | None = None,
) -> DataFrame:
    """Maintain `rankings`: the top products by units sold in sliding windows of `weeks` weeks, starting each Monday.

    Units are stored per product and week. Totals only increase, so a window's new top products must come from its
    previous ranking or the batch's sales in that window. A batch reads only the quarterly partitions that share a
    window with its weeks.
    """
    partition_expr = f"unix_date(week) div {7 * WEEKS_PER_PARTITION}"
    weekly_table = KeyedTable(
        target / "weekly_units",
        key=["week", "product_id"],
        part=partition_expr,
        summed=["units"],
    )
    window_start_expr = f"explode({array_of(f'week - {7 * offset}' for offset in range(weeks))}) AS window_start"
    window_weeks_expr = f"explode({array_of(f'week + {7 * offset}' for offset in range(1 - weeks, weeks))}) AS week"
    ranking_key = ["window_start", "product_id"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_units = weekly_table.upsert(
            join_lookup_table(batch_df, order_lookup, "order_id")
            .groupBy(
                *exprs("product_id", f"trunc({utc_day('order_date')}, 'week') AS week")
            )
            .agg(F.expr("sum(quantity) AS units")),
            batch_id,
        )
        weekly_units = weekly_table.read(
            matching=batch_units.selectExpr("product_id", window_weeks_expr)
        )
        candidates = (
            weekly_units.selectExpr("*", window_start_expr)
            .groupBy(*ranking_key)
            .agg(F.expr("sum(units) AS units"))
        )
        if prev_release := target.latest(before=batch_id):
            # Windows unaffected by this batch may have partial sums. These never exceed the true total, so max is safe.
            combined = union_by_name([candidates, prev_release.read("rankings")])
            candidates = combined.groupBy(*ranking_key).agg(
                F.expr("max(units) AS units")
            )
        rankings = top_n_per_group(
            candidates,
            ["window_start"],
            "units DESC, product_id",
            limit,
            rank="sales_rank",
        )
        target.publish(
            {
                "rankings": rankings.selectExpr(
                    "window_start", "sales_rank", "product_id", "units"
                )
            },
            batch_id,
        )

    valid_items = order_items.where("product_id IS NOT NULL AND quantity > 0")
    with lookup_table(_get_sale_dates(shop), "order_id") as order_lookup:
        run(
            valid_items.selectExpr("order_id", "product_id", "quantity"),
            target,
            process_batch,
            "append",
            every,
        )
    return target.read("rankings")


def _get_sale_dates(shop: Shop) -> DataFrame:
    return shop.orders.where(f"{COMPLETED} AND order_date IS NOT NULL").selectExpr(
        "order_id", "order_date"
    )


def _add_to_running_totals(
    prev_release: Release | None, table: str, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Sum `df` by `key` and add the result to the totals stored by the previous batch."""
    sum_exprs = exprs(
        *(f"sum({name}) AS {name}" for name in df.columns if name not in key)
    )
    return (
        union_by_name([df, prev_release.read(table)] if prev_release else [df])
        .groupBy(*key)
        .agg(*sum_exprs)
    )
