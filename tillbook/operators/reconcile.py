"""Finance reconciliation reports that list discrepancies between related tables."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_join
from tillbook.functions import exprs
from tillbook.functions.money import CENT, amount
from tillbook.operators.facts import COMPLETED, paid_per_order, settled_payments
from tillbook.operators.order_ledger import TOTALS, with_totals
from tillbook.shop import Shop


def order_totals_reconcile(shop: Shop) -> DataFrame:
    """Find orders whose stored subtotal, discount or total is null or differs from that recomputed from their lines."""
    totals_struct = f"struct({', '.join(TOTALS)})"
    stored_totals = shop.orders.selectExpr(
        "order_id", "shipping_fee", f"{totals_struct} AS stored"
    )
    return (
        with_totals(stored_totals, shop.order_items)
        .where(" OR ".join(f"NOT stored.{name} <=> {name}" for name in TOTALS))
        .selectExpr(
            "order_id",
            "line_count",
            "stored.*",
            "items_subtotal AS expected_subtotal",
            "discount_total AS expected_discount",
            "order_total AS expected_total",
        )
    )


def payment_reconcile(shop: Shop, tolerance: Decimal = CENT) -> DataFrame:
    """Find order ids whose settled payments differ from the amount due: the order total if completed, otherwise 0."""
    orders = shop.orders.selectExpr(
        "order_id", "order_total", f"({COMPLETED}) IS TRUE AS completed"
    )
    issue = """CASE WHEN completed IS NULL THEN 'no_order'
                    WHEN NOT completed THEN 'not_completed'
                    WHEN settled_payments IS NULL THEN 'unpaid'
                    WHEN difference < 0 THEN 'underpaid'
                    ELSE 'overpaid' END"""
    paid_amount = amount("coalesce(paid_amount, 0)")
    return (
        orders.join(paid_per_order(shop.payments), "order_id", "full")
        .selectExpr(
            "order_id",
            "coalesce(settled_payments, 0) AS settled_payments",
            f"{paid_amount} AS paid_amount",
            "if(completed, coalesce(order_total, 0), 0) AS amount_due",
            f"{paid_amount} - amount_due AS difference",
            f"{issue} AS issue",
        )
        .where(f"abs(difference) > {tolerance:f}")
    )


def duplicate_charges(shop: Shop) -> DataFrame:
    """Find overpaid completed orders that were charged the same amount under multiple payment ids.

    `surplus_charges` is the number of those payments that can be refunded while keeping at least one and leaving the
    order fully paid. Orders paid in two equal instalments and redelivered payment records are not reported.
    """
    charges = (
        settled_payments(shop.payments)
        .groupBy("order_id", "paid_amount")
        .agg(*exprs("count(*) AS charges", "max(payment_id) AS last_payment_id"))
    )
    paid_totals = charges.groupBy("order_id").agg(
        F.expr("sum(charges * paid_amount) AS received")
    )
    order_totals = shop.orders.where(COMPLETED).selectExpr("order_id", "order_total")
    overpaid = paid_totals.join(order_totals, "order_id").where(
        "received > order_total"
    )
    return (
        skew_join(
            charges.where("charges > 1 AND paid_amount > 0"), overpaid, "order_id"
        )
        .where("received - order_total >= paid_amount")
        .selectExpr(
            *charges.columns,
            "least(charges - 1, (received - order_total) div paid_amount) AS surplus_charges",
            f"{amount('surplus_charges * paid_amount')} AS surplus_amount",
        )
    )


def refund_reconcile(shop: Shop, tolerance: Decimal = CENT) -> DataFrame:
    """Find returns with no lines, a refund mismatch, lines from another order or more units than were purchased."""
    per_item = shop.return_items.groupBy("return_id", "order_item_id").agg(
        *exprs(
            "count(*) AS lines",
            "sum(quantity) AS sent_back",
            "sum(refund_amount) AS credited",
        )
    )
    order_items = shop.order_items.selectExpr(
        "order_item_id", "order_id AS bought_in", "quantity AS bought"
    )
    measures = exprs(
        "sum(lines) AS lines",
        "sum(credited) AS credited",
        "sum(if(bought_in = order_id, 0, lines)) AS foreign_lines",
        "count_if(bought_in = order_id AND sent_back > bought) AS excess_items",
    )
    headers = shop.returns.selectExpr("return_id", "order_id")
    enriched_items = skew_join(
        per_item.join(order_items, "order_item_id", "left"), headers, "return_id"
    )
    return (
        shop.returns.join(
            enriched_items.groupBy("return_id").agg(*measures), "return_id", "left"
        )
        .selectExpr(
            "return_id",
            "order_id",
            "coalesce(lines, 0) AS line_count",
            f"{amount('coalesce(credited, 0)')} AS lines_refund",
            "coalesce(refund_amount, 0) - lines_refund AS difference",
            "coalesce(foreign_lines, 0) AS foreign_lines",
            "coalesce(excess_items, 0) AS excess_items",
        )
        .where(
            f"line_count = 0 OR abs(difference) > {tolerance:f} OR foreign_lines > 0 OR excess_items > 0"
        )
    )
