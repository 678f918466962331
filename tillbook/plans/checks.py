"""Data quality checks, schema validation and reconciliation jobs."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import CENT
from tillbook.operators import bursts, inserts, integrity, quality, reconcile
from tillbook.shop import Shop
from tillbook.sources.workspace import frees_scratch


def data_quality_checks(spark: SparkSession, source: str) -> DataFrame:
    """Return one row counting orphan orders, orphan lines, returns of non-completed orders and excess refunds."""
    return quality.data_quality_checks(Shop.read(spark, source))


def orphan_orders(spark: SparkSession, source: str) -> DataFrame:
    """Count orders with no matching customer."""
    return quality.orphan_orders(Shop.read(spark, source))


def orphan_items(spark: SparkSession, source: str) -> DataFrame:
    """Count order lines with no matching order or product."""
    return quality.orphan_items(Shop.read(spark, source))


def bad_returns(spark: SparkSession, source: str) -> DataFrame:
    """Count returns whose order is not completed."""
    return quality.bad_returns(Shop.read(spark, source))


def refund_overpaid(
    spark: SparkSession, source: str, tolerance: Decimal = CENT
) -> DataFrame:
    """Count cases where a refund exceeds a payment on the same order."""
    return quality.refund_overpaid(Shop.read(spark, source), tolerance)


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each of the eight tables, as a sanity check on an incoming batch."""
    return inserts.key_high_water(Shop.read(spark, source)).selectExpr(
        "table_name", "row_count AS rows"
    )


def order_status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count completed orders and cancelled orders."""
    return quality.order_status_counts(Shop.read(spark, source).orders)


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls in each required column."""
    return integrity.check_not_null(Shop.read(spark, source))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate rows, excluding the first occurrence, for each primary key and unique column."""
    return integrity.check_unique(Shop.read(spark, source))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count rows that reference a missing parent, for each foreign key."""
    return integrity.check_foreign_keys(Shop.read(spark, source))


def check_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Count negative amounts, quantities below 1 and discounts that exceed their line's value."""
    return integrity.check_ranges(Shop.read(spark, source))


def check_enums(spark: SparkSession, source: str) -> DataFrame:
    """Count statuses, channels and payment methods outside their allowed values."""
    return integrity.check_enums(Shop.read(spark, source))


def gate_returns(spark: SparkSession, source: str) -> DataFrame:
    """Annotate each return with its order's status and whether it is allowed. Only completed orders can be returned."""
    shop = Shop.read(spark, source)
    return integrity.gate_returns(shop.returns, shop.orders)


def order_totals_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Find orders whose stored totals do not match the sum of their lines."""
    return reconcile.order_totals_reconcile(Shop.read(spark, source))


def reconcile_payments(
    spark: SparkSession, source: str, tolerance: Decimal = CENT
) -> DataFrame:
    """Find orders that are unpaid, underpaid, overpaid or charged when nothing was due.

    Settled payments are compared with the stored total for completed orders, and with 0 for all others.
    """
    return reconcile.payment_reconcile(Shop.read(spark, source), tolerance)


def find_duplicate_charges(spark: SparkSession, source: str) -> DataFrame:
    """Find orders overpaid through duplicate charges of the same amount, with the refund due."""
    return reconcile.duplicate_charges(Shop.read(spark, source))


def reconcile_refunds(
    spark: SparkSession, source: str, tolerance: Decimal = CENT
) -> DataFrame:
    """Find returns whose lines do not sum to the refund, belong to another order or exceed what was purchased."""
    return reconcile.refund_reconcile(Shop.read(spark, source), tolerance)


@frees_scratch
def payment_failure_bursts(
    spark: SparkSession, source: str, min_failures: int = 2
) -> DataFrame:
    """Find runs of consecutive failures per payment method and the orders placed in each, to estimate sales at risk."""
    shop = Shop.read(spark, source)
    return bursts.with_trade_at_risk(
        bursts.failure_bursts(shop.payments, min_failures), shop.orders
    )
