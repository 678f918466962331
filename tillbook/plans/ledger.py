"""Ledger jobs that transform the checkout and return request feeds into rows of the shop's tables."""

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import (
    bookings,
    inserts,
    loading,
    order_ledger,
    return_ledger,
    sampling,
)
from tillbook.plans.defaults import LOAD_TIME, SEED
from tillbook.schema import ORDERS, TABLES
from tillbook.session import together
from tillbook.shop import Shop
from tillbook.sources import appending
from tillbook.sources.releases import Release, Target
from tillbook.sources.workspace import frees_scratch, materialize

REFUND_COLUMNS = (
    "order_id",
    "status",
    "return_date",
    "reason",
    "paid_amount",
    "selected_lines",
    "selected_net",
    "refund_amount",
)


@frees_scratch
def order_ledger_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Process the checkout feed and publish `orders`, `order_items`, `payments` and `unpriced_lines`.

    The first three are cast to their declared schemas, and payment ids continue from the highest id in use. An order
    whose amount overflows its column is quarantined with its items and payment in `refused_<table>` tables, which are
    created only when needed. Returns each order's totals and priced and rejected line counts. Reruns overwrite output.
    """
    ledger = bookings.book_checkouts(Shop.read(spark, source), load_time)
    # Checking orders is sufficient because no line or payment exceeds its order's totals.
    overflows = bookings.find_overflows({"orders": ledger.rows["orders"]})
    if overflows.isEmpty():
        tables = {
            name: bookings.cast_to_schema(df, TABLES[name])
            for name, df in ledger.rows.items()
        }
    else:
        tables = bookings.split_rejected_bookings(ledger.rows, materialize(overflows))
    Target(spark, target).publish(tables | {"unpriced_lines": ledger.unbooked})
    return ledger.summary.selectExpr(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "channel",
        "shipping_fee",
        "priced_lines",
        "line_count - priced_lines AS rejected_lines",
        *order_ledger.TOTALS,
    )


def price_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Compute the unit price and discount of each checkout line from the current list price.

    Drops lines with an unknown product, no positive quantity, or a missing or negative factor, rate or price.
    """
    shop = Shop.read(spark, source)
    priced_lines = order_ledger.priced_lines(shop.checkout_lines, shop.products)
    line_timestamps = shop.checkout_lines.selectExpr(
        "order_id", "order_item_id", "created_at"
    )
    return order_ledger.order_items(
        priced_lines, order_ledger.checkout_headers(line_timestamps)
    )


def order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the stored orders with subtotal, discount and total recomputed from their lines."""
    shop = Shop.read(spark, source)
    return order_ledger.with_totals(shop.orders, shop.order_items).selectExpr(
        *ORDERS.columns
    )


def derive_payments(spark: SparkSession, source: str) -> DataFrame:
    """Derive the amount paid for each completed checkout: the order total, or zero if the payment failed."""
    shop = Shop.read(spark, source)
    priced_lines = order_ledger.priced_lines(shop.checkout_lines, shop.products)
    orders_with_totals = order_ledger.with_totals(
        order_ledger.checkout_headers(shop.checkout_lines), priced_lines
    )
    return order_ledger.payments(orders_with_totals).drop("created_at")


def apply_defaults(
    spark: SparkSession, source: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Convert checkout headers to full order rows, using schema defaults for columns missing from the feed."""
    headers = order_ledger.checkout_headers(Shop.read(spark, source).checkout_lines)
    return inserts.apply_defaults(headers, ORDERS, load_time)


@frees_scratch
def return_ledger_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Process the return requests and publish `returns`, `return_items` and `refused_requests` with rejection reasons.

    Returns each approved request with its refund and the inputs used to compute it. Reruns overwrite the output, and an
    order that already has a stored return is never refunded again.
    """
    ledger = bookings.book_return_requests(Shop.read(spark, source), load_time)
    Target(spark, target).publish(ledger.rows | {"refused_requests": ledger.unbooked})
    return ledger.summary.selectExpr(*REFUND_COLUMNS)


@frees_scratch
def warehouse_append(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Incrementally load the checkouts and return requests in `source` into the warehouse in `target`.

    A booking that would violate a schema constraint is quarantined in full, and reruns are idempotent. Returns the row
    counts and last ids of the five tables.

    The first batch is processed against the tables in `source`, if present, and an empty target is initialized with
    their valid rows. Later batches are processed as in `warehouse_book_deliveries`.
    """
    shop = Shop.read(spark, source)
    warehouse = Target(spark, target)
    if appending.has_deliveries(warehouse) or not shop.has("products"):
        return _append_delivery(shop, warehouse, load_time).read(
            appending.APPEND_REPORT
        )
    _, (booked, unbooked) = together(
        spark,
        lambda: warehouse.latest() or warehouse.publish(loading.screen_shop(shop)[0]),
        lambda: bookings.book_feeds(shop, load_time),
    )

    def validate_bookings(stored: Shop, _: Mapping[str, int]) -> dict[str, DataFrame]:
        return (
            bookings.split_rejected_bookings(
                booked, materialize(bookings.find_constraint_violations(booked, stored))
            )
            | unbooked
        )

    return appending.append_delivery(shop, warehouse, validate_bookings).read(
        appending.APPEND_REPORT
    )


@frees_scratch
def warehouse_book_deliveries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Append the next batch, a `source` with only checkouts and return requests, to the warehouse in `target`.

    Prices, orders and ids come from the current warehouse state. Each booking is appended in full or quarantined with a
    reason. Returns the appended bookings with their new ids. Replaying a batch adds nothing, even after later batches.
    """
    return appending.get_appended_bookings(
        _append_delivery(Shop.read(spark, source), Target(spark, target), load_time)
    )


def return_eligible_orders(spark: SparkSession, source: str) -> DataFrame:
    """Find refundable orders: completed orders whose latest payment is positive."""
    return return_ledger.eligible_orders(Shop.read(spark, source))


def cap_refunds(spark: SparkSession, source: str) -> DataFrame:
    """Compute the refund for each valid return request as a dry run, without recording it."""
    shop = return_ledger.prefilter_for_requests(Shop.read(spark, source))
    return _get_approved_requests(shop, return_ledger.requested_lines(shop)).selectExpr(
        *REFUND_COLUMNS
    )


@frees_scratch
def allocate_refunds(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each new refund across its returned lines in proportion to net value, rounded to the cent.

    The rounding remainder goes to the line with the highest id. The returned quantity does not affect the amounts.
    """
    shop = return_ledger.prefilter_for_requests(Shop.read(spark, source))
    lines = materialize(return_ledger.requested_lines(shop))
    return return_ledger.allocate_refunds(
        _get_approved_requests(shop, lines), lines
    ).drop("return_id")


def key_high_water(spark: SparkSession, source: str) -> DataFrame:
    """Return each table's row count, highest id (high-water mark) and next available id."""
    return inserts.key_high_water(Shop.read(spark, source))


def assign_ids(spark: SparkSession, source: str) -> DataFrame:
    """Assign each request a return id, keeping supplied ids and generating the rest above the highest id in use."""
    return return_ledger.assign_return_ids(Shop.read(spark, source)).selectExpr(
        "order_id", "return_id", "assigned"
    )


def sample_exact(
    spark: SparkSession,
    source: str,
    fraction: Decimal = Decimal("0.06"),
    seed: int = SEED,
) -> DataFrame:
    """Deterministically sample an exact fraction of the refundable orders, for audits and test runs."""
    return sampling.sample_exact(
        return_ledger.eligible_orders(Shop.read(spark, source)),
        "order_id",
        fraction,
        seed,
    )


def sample_per_group(
    spark: SparkSession, source: str, size: int = 3, seed: int = SEED
) -> DataFrame:
    """Deterministically sample up to `size` lines from each order."""
    lines = Shop.read(spark, source).order_items.selectExpr(
        "order_item_id", "order_id", "product_id", "quantity"
    )
    return sampling.sample_per_group(lines, "order_id", "order_item_id", size, seed)


def _get_approved_requests(shop: Shop, lines: DataFrame) -> DataFrame:
    headers = return_ledger.request_headers(shop.return_requests)
    return return_ledger.filter_approved_requests(
        return_ledger.evaluate_requests(shop, headers, lines)
    )


def _append_delivery(feeds: Shop, warehouse: Target, load_time: datetime) -> Release:
    return appending.append_delivery(
        feeds, warehouse, partial(bookings.book_delivery, feeds, load_time=load_time)
    )
