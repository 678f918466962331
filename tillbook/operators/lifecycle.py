"""The order lifecycle as a state machine.

    placed -- not completed --------------------------------------> not_completed
       +----- no settled payment by the payment deadline ---------> unpaid
       +----- paid --+-- a return by the return deadline ---------> returned
                     +-- none ------------------------------------> kept

Each transition uses the earliest qualifying event, so the outcome does not depend on arrival order.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import skew_join
from tillbook.functions import exprs
from tillbook.functions.dates import add_seconds
from tillbook.operators.facts import COMPLETED
from tillbook.schema import SETTLED_CONDITION

# Terminal states reached by a timeout rather than an event.
FINISHED_BY_DEADLINE = "state IN ('unpaid', 'kept')"


class Deadlines(NamedTuple):
    """Payment and return deadlines, in hours after the order date."""

    pay_hours: int = 24
    return_hours: int = 480


def order_events(
    orders: DataFrame, payments: DataFrame, returns: DataFrame
) -> DataFrame:
    """Union batch or streaming inputs into lifecycle events with a `kind`, event time `at` and record time `created_at`."""
    events = [
        orders.selectExpr(
            "*",
            "'order' AS kind",
            "order_date AS at",
            f"({COMPLETED}) IS TRUE AS completed",
        ),
        payments.where(SETTLED_CONDITION).selectExpr(
            "*", "'payment' AS kind", "paid_at AS at"
        ),
        returns.selectExpr("*", "'return' AS kind", "return_date AS at"),
    ]
    valid_events = union_by_name(events).where(
        "order_id IS NOT NULL AND at IS NOT NULL"
    )
    return valid_events.selectExpr(
        "order_id",
        "kind",
        "at",
        "completed",
        "return_id",
        "refund_amount",
        "created_at",
    )


def order_outcomes(events: DataFrame, deadlines: Deadlines = Deadlines()) -> DataFrame:
    """Compute each order's terminal `state` and `finished_at` from `order_events`, assuming no more events arrive.

    `paid_at` is the earliest settled payment from the order date to the payment deadline. `returned_at` is the earliest
    return of any status from `paid_at` to the return deadline, with ties broken by lowest id. All bounds are inclusive.
    """
    payment_deadline, return_deadline = (
        add_seconds("order_date", f"{hours * 3600:d}L") for hours in deadlines
    )
    orders = events.where("kind = 'order'").selectExpr(
        "order_id", "at AS order_date", "completed"
    )
    first_payments = (
        skew_join(
            events.where("kind = 'payment'").selectExpr("order_id", "at"),
            orders.where("completed"),
            "order_id",
        )
        .where(f"at >= order_date AND at <= {payment_deadline}")
        .groupBy("order_id")
        .agg(*exprs("min(at) AS paid_at", f"min({return_deadline}) AS return_by"))
    )
    first_returns = (
        skew_join(events.where("kind = 'return'"), first_payments, "order_id")
        .where("at >= paid_at AND at <= return_by")
        .groupBy("order_id")
        .agg(*exprs("min(struct(at, return_id, refund_amount)) AS refund"))
    )
    outcome = f"""CASE WHEN NOT completed THEN struct('not_completed' AS state, order_date AS at)
                       WHEN paid_at IS NULL THEN struct('unpaid' AS state, {payment_deadline} AS at)
                       WHEN refund IS NOT NULL THEN struct('returned' AS state, refund.at AS at)
                       ELSE struct('kept' AS state, return_by AS at) END"""
    enriched_orders = orders.join(first_payments, "order_id", "left").join(
        first_returns, "order_id", "left"
    )
    return enriched_orders.selectExpr("*", f"{outcome} AS outcome").selectExpr(
        "order_id",
        "outcome.state",
        "paid_at",
        "refund.at AS returned_at",
        "refund.refund_amount",
        "outcome.at AS finished_at",
    )
