"""Streaming jobs.

Each job processes the available source files, at most `files_per_batch` per micro-batch, and returns the stored result.
A rerun with the same `target` resumes from its checkpoint. If `every` sets a trigger interval, such as "1 minute", the
job keeps running instead. A single-file source is replayed as several micro-batches.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.distributed.frames import union_by_name
from tillbook.operators.lifecycle import Deadlines, order_events
from tillbook.operators.profit import MARGIN_FLOOR_PCT
from tillbook.operators.sessions import GAP_MINUTES
from tillbook.schema import get_table
from tillbook.shop import Shop
from tillbook.sources.releases import Target
from tillbook.streaming import closing, ingest, lifecycles, orders, reports, sessions
from tillbook.streaming.arrivals import (
    FILES_PER_BATCH,
    read_source_stream,
    can_grow,
    prepare_csv_landing_zone,
)


def stream_csv_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    table: str = "order_items",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the CSV files that land in `source` to a typed table, and quarantine bad records."""
    store = Target(spark, target)
    table_def = get_table(table)
    return ingest.ingest_csv(
        prepare_csv_landing_zone(source, table_def, store, files_per_batch),
        table_def,
        store,
        every,
    )


def stream_kpi_monthly(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the monthly KPI table from the order stream, no matter how late an order arrives."""
    store = Target(spark, target)
    orders_df = read_source_stream(source, "orders", store, files_per_batch)
    return reports.maintain_kpi_monthly(
        orders_df, Shop.read(spark, source), store, every
    )


def stream_rfm_base(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update `rfm_base` from the order stream, so segments can be scored without rereading history."""
    store = Target(spark, target)
    orders_df = read_source_stream(source, "orders", store, files_per_batch)
    return reports.maintain_rfm_base(orders_df, Shop.read(spark, source), store, every)


def stream_payments_daily(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update daily payment totals and failure rates by method, deduplicating redelivered payments."""
    store = Target(spark, target)
    return reports.maintain_payments_daily(
        read_source_stream(source, "payments", store, files_per_batch), store, every
    )


def stream_margin_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    floor_pct: Decimal = MARGIN_FLOOR_PCT,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Raise an alert when new order lines push a category's monthly margin below the floor; clear it on recovery."""
    store = Target(spark, target)
    order_items_df = read_source_stream(source, "order_items", store, files_per_batch)
    return reports.maintain_margin_alerts(
        order_items_df, Shop.read(spark, source), store, floor_pct, every
    )


def stream_trending_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    limit: int = 20,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the top-selling products per four-week sliding window as order lines arrive."""
    store = Target(spark, target)
    order_items_df = read_source_stream(source, "order_items", store, files_per_batch)
    return reports.maintain_trending_products(
        order_items_df, Shop.read(spark, source), store, limit, every=every
    )


def stream_orders_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Replicate the orders table from its CDC stream. Duplicate and late changes never overwrite a newer one."""
    store = Target(spark, target)
    return orders.maintain_latest_orders(
        read_source_stream(source, "order_changes", store, files_per_batch),
        store,
        every,
    )


def stream_order_payment_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    within_hours: int = 24,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match the order and payment streams, and flag completed orders that were not paid on time.

    An order stays overdue until a settled payment dated within the time limit arrives, regardless of arrival time.
    """
    store = Target(spark, target)
    orders_df, payments_df = (
        read_source_stream(source, name, store, files_per_batch)
        for name in ("orders", "payments")
    )
    return orders.match_payments(orders_df, payments_df, store, within_hours, every)


def stream_return_gate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate each incoming return against its order and payments, and store it as accepted or rejected."""
    store = Target(spark, target)
    returns_df = read_source_stream(source, "returns", store, files_per_batch)
    validated_df = orders.route_returns(
        returns_df, Shop.read(spark, source), store, every
    )
    return validated_df.selectExpr(
        "return_id", "order_id", "refund_amount", "paid_amount", "verdict"
    )


def stream_daily_close(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    grace_hours: int = closing.GRACE_HOURS,
    input_ended: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Finalize each day's sales after a grace period, and record orders that arrive later as corrections.

    Appends to `closed_days` and `corrections`, which together cover every order, and returns both summed by day. Open
    days are also closed at end of input. This is automatic for a single file; for a directory, set `input_ended`.
    """
    store = Target(spark, target)
    orders_df = read_source_stream(
        source, "orders", store, files_per_batch, replay_order="created_at"
    )
    closing.close_days(orders_df, store, grace_hours, every)
    if input_ended or not can_grow(spark, source, "orders"):
        closing.close_open_days(store)
    return closing.read_daily_sales(store)


def stream_order_lifecycle(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    pay_hours: int = Deadlines().pay_hours,
    return_hours: int = Deadlines().return_hours,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each order through payment and return, and store its outcome on a terminal event or an expired deadline.

    Returns every order as "not_completed", "unpaid", "returned" or "kept", as if all deadlines had passed. Events may
    arrive before their order, and late events correct the stored outcome.
    """
    store = Target(spark, target)
    streams = (
        read_source_stream(source, name, store, files_per_batch)
        for name in ("orders", "payments", "returns")
    )
    lifecycles.track_order_lifecycles(
        order_events(*streams), store, Deadlines(pay_hours, return_hours), every
    )
    return union_by_name(
        [lifecycles.finished_orders(store), lifecycles.waiting_orders(store)]
    )


def stream_order_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    gap_minutes: int = GAP_MINUTES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally sessionize each customer's orders to distinguish multi-order visits from repeat purchases."""
    store = Target(spark, target)
    return sessions.maintain_sessions(
        read_source_stream(source, "orders", store, files_per_batch),
        store,
        gap_minutes,
        every,
    )
