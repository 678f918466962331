"""Loyalty points: one is earned per whole currency unit paid, and refunds deduct points down to a balance of 0."""

from pyspark.sql import DataFrame

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import skew_join
from tillbook.distributed.ordering import (
    RunningAggregate,
    range_partition,
    with_running_aggregates,
)
from tillbook.operators.facts import COMPLETED
from tillbook.schema import SETTLED_CONDITION
from tillbook.shop import Shop

# For equal timestamps, "earn" sorts before "refund".
ENTRY_ORDER = ("entry_at", "kind", "source_id")


def point_entries(shop: Shop) -> DataFrame:
    """Convert the settled payments and the returns of customers' completed orders to signed points (`worth`).

    Entries with a null timestamp or an amount below 1 are excluded.
    """
    payments = shop.payments.where(SETTLED_CONDITION).selectExpr(
        "order_id", "paid_at", "'earn'", "payment_id", "paid_amount"
    )
    returns = shop.returns.selectExpr(
        "order_id", "return_date", "'refund'", "return_id", "refund_amount"
    )
    events = union_by_name(
        df.toDF("order_id", *ENTRY_ORDER, "amount")
        for df in (payments.distinct(), returns)
    )
    order_customers = shop.orders.where(
        f"{COMPLETED} AND customer_id IS NOT NULL"
    ).selectExpr("order_id", "customer_id")
    return skew_join(
        events.where("entry_at IS NOT NULL AND amount >= 1"),
        order_customers,
        "order_id",
    ).selectExpr(
        "customer_id",
        *ENTRY_ORDER,
        "if(kind = 'earn', 1, -1) * bigint(floor(amount)) AS worth",
    )


def build_statements(entries: DataFrame) -> DataFrame:
    """Number each customer's `point_entries` and add the `points` applied and the running `balance`.

    Flooring the balance at 0 does not require sequential processing: the total deduction waived so far equals the
    largest deficit of the unclamped running sum. A running sum and a running minimum are therefore enough, and both
    run over range partitions, so they scale to hot keys such as the guest account.
    """
    group_cols = ["customer_id"]
    partitioned = range_partition(entries, group_cols, ENTRY_ORDER)
    running_sums = with_running_aggregates(
        partitioned,
        group_cols,
        ENTRY_ORDER,
        earlier=RunningAggregate("sum", "1"),
        plain=RunningAggregate("sum", "worth"),
    )
    running_mins = with_running_aggregates(
        running_sums,
        group_cols,
        ENTRY_ORDER,
        deepest=RunningAggregate("min", "plain + worth"),
    )
    opening_balance = "plain - least(deepest, 0)"
    return running_mins.selectExpr(
        "customer_id",
        "earlier + 1 AS entry_no",
        *ENTRY_ORDER,
        f"greatest(worth, -({opening_balance})) AS points",
        f"{opening_balance} + points AS balance",
    )
