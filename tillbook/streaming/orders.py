"""Order-level streaming jobs. Each job blocks like `runner.run` and returns its output table."""

from pyspark.sql import DataFrame

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import skew_join
from tillbook.functions import exprs
from tillbook.functions.dates import add_seconds
from tillbook.functions.money import CENT, amount
from tillbook.operators.changes import CHANGE_ORDER_COLUMNS, IS_DELETE, latest_changes
from tillbook.operators.facts import COMPLETED, paid_per_order
from tillbook.schema import ORDERS, SETTLED_CONDITION
from tillbook.shop import Shop
from tillbook.sources.releases import Target
from tillbook.streaming.keyed_table import KeyedTable, id_partition_expr
from tillbook.streaming.runner import cached, join_lookup_table, lookup_table, run


def latest_orders_table(target: Target) -> KeyedTable:
    """Return the table written by `maintain_latest_orders`. Safe to read while the stream is running."""
    return KeyedTable(
        target,
        key=["order_id"],
        part=id_partition_expr("order_id"),
        rank=CHANGE_ORDER_COLUMNS,
    )


def payment_outcomes_table(target: Target) -> KeyedTable:
    """Return the table written by `match_payments`. Safe to read while the stream is running."""
    return KeyedTable(
        target / "outcomes", key=["order_id"], part=id_partition_expr("order_id")
    )


def maintain_latest_orders(
    changes: DataFrame, target: Target, every: str | None = None
) -> DataFrame:
    """Upsert each order's latest change. Deletes are kept as tombstones so a stale change cannot restore the order."""
    orders_table = latest_orders_table(target)
    versions = changes.selectExpr(
        *ORDERS.columns, "change_id", f"{IS_DELETE} AS is_deleted"
    )
    run(
        versions,
        target,
        lambda df, batch_id: orders_table.upsert(latest_changes(df), batch_id),
        "append",
        every,
    )
    return orders_table.read()


def compute_payment_outcomes(
    orders: DataFrame, payments: DataFrame, within_hours: int
) -> DataFrame:
    """Aggregate each order's payments made up to `within_hours` after its order date. Orders with none are overdue."""
    deadline = add_seconds("order_date", str(within_hours * 3600))
    on_time_payments = (
        skew_join(payments, orders, "order_id")
        .where(f"paid_at >= order_date AND paid_at <= {deadline}")
        .groupBy("order_id")
        .agg(
            *exprs(
                "count(*) AS matches",
                "sum(paid_amount) AS paid",
                "min(paid_at) AS first_paid_at",
            )
        )
    )
    return orders.join(on_time_payments, "order_id", "left").selectExpr(
        "order_id",
        "order_date",
        "coalesce(matches, 0) AS matched_payments",
        f"{amount('coalesce(paid, 0)')} AS paid_amount",
        "first_paid_at",
        "matches IS NULL AS overdue",
    )


def match_payments(
    orders: DataFrame,
    payments: DataFrame,
    target: Target,
    within_hours: int = 24,
    every: str | None = None,
) -> DataFrame:
    """Maintain `compute_payment_outcomes` results for completed orders from two streams, either of which may lag.

    A stream-stream outer join would require a watermark and drop late data. Instead, both streams are stored as
    events, and each batch recomputes the affected orders from their full event history.
    """
    event_key = ["order_id", "order_date", "payment_id", "paid_at", "paid_amount"]
    events_table = KeyedTable(
        target / "events", key=event_key, part=id_partition_expr("order_id")
    )
    outcomes_table = payment_outcomes_table(target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = events_table.upsert(batch_df, batch_id)
        with cached(
            events_table.read(matching=new_events.selectExpr("order_id"))
        ) as history:
            order_events = history.where("payment_id IS NULL").selectExpr(
                "order_id", "order_date"
            )
            payment_events = history.where("payment_id IS NOT NULL").drop("order_date")
            outcomes_table.upsert(
                compute_payment_outcomes(order_events, payment_events, within_hours),
                batch_id,
            )

    completed_orders = orders.where(
        f"{COMPLETED} AND order_date IS NOT NULL"
    ).selectExpr("order_id", "order_date")
    settled_payments = payments.where(
        f"{SETTLED_CONDITION} AND order_id IS NOT NULL AND paid_at IS NOT NULL"
    )
    events = union_by_name(
        [
            completed_orders,
            settled_payments.selectExpr(
                "order_id", "payment_id", "paid_at", "paid_amount"
            ),
        ]
    )
    run(events, target, process_batch, "append", every)
    return outcomes_table.read()


def route_returns(
    returns: DataFrame, shop: Shop, target: Target, every: str | None = None
) -> DataFrame:
    """Append each incoming return and its `verdict` to the `accepted` or `rejected` table, and return their union.

    A return is accepted if its order is completed and the refund is at most a cent above the settled payments.
    """
    orders = shop.orders.selectExpr("order_id", f"({COMPLETED}) IS TRUE AS completed")
    paid_expr = amount("coalesce(paid_amount, 0)")
    verdict_expr = f"""CASE WHEN completed IS NULL THEN 'no_order'
                       WHEN NOT completed THEN 'not_completed'
                       WHEN refund_amount > {paid_expr} + {CENT} THEN 'overpaid'
                       ELSE 'accepted' END"""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified = join_lookup_table(
            batch_df, order_lookup, "order_id", "left"
        ).selectExpr(
            *batch_df.columns,
            f"{paid_expr} AS paid_amount",
            f"{verdict_expr} AS verdict",
        )
        with cached(classified) as df:
            tables = {
                "accepted": df.where("verdict = 'accepted'"),
                "rejected": df.where("verdict <> 'accepted'"),
            }
            target.publish(tables, batch_id)

    with lookup_table(
        orders.join(paid_per_order(shop.payments), "order_id", "full"), "order_id"
    ) as order_lookup:
        run(returns, target, process_batch, "append", every)
    return union_by_name(
        target.read_appended(name) for name in ("accepted", "rejected")
    )
