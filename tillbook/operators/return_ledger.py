"""Return request processing: eligibility checks, refund calculation and refund allocation across lines.

A request consists of all rows in the request feed that share an `order_id`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import build_prefilter, skew_join
from tillbook.distributed.ordering import select_one_per_group
from tillbook.functions import exprs
from tillbook.functions.dates import SECONDS_PER_DAY, add_seconds
from tillbook.functions.money import amount, ratio
from tillbook.operators.facts import COMPLETED, LINE_REVENUE, with_returned
from tillbook.operators.inserts import assign_ids, last_id
from tillbook.shop import Shop
from tillbook.sources.workspace import materialize

# Rejection reasons and their conditions. The first matching rule is reported.
REJECTION_RULES = {
    "no_order": "has_order IS NULL",
    "not_completed": f"({COMPLETED}) IS NOT TRUE",
    "unpaid": "(paid_amount > 0) IS NOT TRUE",
    "already_returned": "returned",
    "no_lines": "selected_lines IS NULL",
}


def last_payments(payments: DataFrame) -> DataFrame:
    """Return the amount of each order's last payment (highest `payment_id`), regardless of status."""
    return payments.groupBy("order_id").agg(
        F.expr("max_by(paid_amount, payment_id) AS paid_amount")
    )


def eligible_orders(shop: Shop) -> DataFrame:
    """Return completed orders whose last payment amount is positive."""
    positive_payments = last_payments(shop.payments).where("paid_amount > 0")
    return (
        shop.orders.where(COMPLETED)
        .selectExpr("order_id", "order_date")
        .join(positive_payments, "order_id")
    )


def prefilter_for_requests(shop: Shop) -> Shop:
    """Prefilter orders, order items and payments by the requested order ids. See `joins.build_prefilter`."""
    prefilter = build_prefilter(shop.return_requests, "order_id")
    return shop.replace(
        **{
            name: prefilter(shop[name])
            for name in ("orders", "order_items", "payments")
        }
    )


def request_headers(return_requests: DataFrame) -> DataFrame:
    """Deduplicate the header fields to one row per request, keeping the row with the lowest `return_item_id`."""
    headers = return_requests.drop("order_item_id", "quantity")
    return select_one_per_group(
        headers, ["order_id"], "min", by=["return_item_id"]
    ).drop("return_item_id")


def assign_return_ids(shop: Shop) -> DataFrame:
    """Fill in missing return ids in `request_headers`, ordered by `order_id` and starting after the highest in use."""
    max_id = last_id("return_id", shop.returns, shop.return_requests)
    return assign_ids(
        request_headers(shop.return_requests),
        "return_id",
        after=max_id,
        order=["order_id"],
    )


def requested_lines(shop: Shop) -> DataFrame:
    """Return the deduplicated requested items that belong to the request's order, with their net value."""
    requested_items = shop.return_requests.groupBy("order_id", "order_item_id").agg(
        *exprs(
            "min(return_item_id) AS return_item_id",
            "min_by(quantity, return_item_id) AS quantity",
        )
    )
    line_net = f"greatest({amount(LINE_REVENUE)}, 0) AS line_net"
    return requested_items.join(
        shop.order_items.selectExpr("order_id", "order_item_id", line_net),
        ["order_id", "order_item_id"],
    )


def evaluate_requests(shop: Shop, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each request's rejection reason (`refusal`, null if approved) and its return date and refund on approval.

    The refund is the requested share of the last payment. It is capped at the net value of the selected lines, unless
    that value is 0, and clamped between 0 and the payment amount.
    """
    line_totals = lines.groupBy("order_id").agg(
        *exprs(
            "count(*) AS selected_lines",
            "sum(line_net) AS selected_net",
            "max(order_item_id) AS last_item_id",
        )
    )
    orders = shop.orders.selectExpr(
        "order_id", "order_date", "status", "true AS has_order"
    )
    rejection_cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_RULES.items()
    )
    return_date = add_seconds("order_date", f"delay_days * {SECONDS_PER_DAY}L")
    requested_refund = "round(paid_amount * coalesce(refund_share, 0), 2)"
    refund = f"if(paid_amount > 0, greatest(least({requested_refund}, nullif(selected_net, 0), paid_amount), 0), NULL)"
    return (
        with_returned(headers, shop.returns)
        .join(orders, "order_id", "left")
        .join(last_payments(shop.payments), "order_id", "left")
        .join(line_totals, "order_id", "left")
        .selectExpr(
            "return_id",
            "order_id",
            f"CASE {rejection_cases} END AS refusal",
            f"{return_date} AS return_date",
            "reason",
            "paid_amount",
            "selected_lines",
            "selected_net",
            "last_item_id",
            f"CAST({refund} AS DECIMAL(14, 2)) AS refund_amount",
        )
    )


def filter_approved_requests(requests: DataFrame) -> DataFrame:
    """Keep the approved requests from `evaluate_requests` and immediately mark them as refunded."""
    return requests.where("refusal IS NULL").selectExpr("*", "'refunded' AS status")


def allocate_refunds(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate each approved request's refund across its `requested_lines` in proportion to their net value.

    If all lines have zero net value, the refund is split equally. The line with the highest id absorbs the rounding
    remainder, with its amount floored at 0. Allocations exceed the refund only when that floor applies.
    """
    refunds = returns.selectExpr(
        "order_id",
        "return_id",
        "refund_amount AS return_refund",
        "selected_lines",
        "selected_net",
        "last_item_id",
    )
    weight = "if(selected_net > 0, line_net, 1)"
    total_weight = "if(selected_net > 0, selected_net, selected_lines)"
    share = ratio(f"return_refund * {weight}", total_weight)
    base_cols = (
        "return_id",
        "return_item_id",
        "order_id",
        "order_item_id",
        "quantity",
        "line_net",
        "return_refund",
    )
    allocations = materialize(
        skew_join(lines, refunds, "order_id").selectExpr(
            *base_cols, "order_item_id = last_item_id AS is_last", f"{share} AS share"
        )
    )
    other_lines = allocations.where("NOT is_last")
    last_lines = (
        allocations.where("is_last")
        .join(
            other_lines.groupBy("order_id").agg(F.expr("sum(share) AS handed_out")),
            "order_id",
            "left",
        )
        .selectExpr(
            *base_cols, "greatest(return_refund - coalesce(handed_out, 0), 0) AS share"
        )
    )
    return union_by_name([other_lines, last_lines]).selectExpr(
        *base_cols, "CAST(share AS DECIMAL(14, 2)) AS refund_amount"
    )
