"""Apply and replay the order change data capture (CDC) log.

Changes are ordered by `updated_at` and then `change_id`, so late or duplicate delivery does not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import build_prefilter, skew_join
from tillbook.distributed.ordering import (
    RunningAggregate,
    select_one_per_group,
    range_partition,
    with_running_aggregates,
)
from tillbook.shop import Shop
from tillbook.sources.workspace import materialize

CHANGE_ORDER_COLUMNS = ("updated_at", "change_id")
IS_DELETE = "op = 'delete'"

_STATE = f"if({IS_DELETE}, 'deleted', status)"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order."""
    return select_one_per_group(changes, ["order_id"], "max", by=CHANGE_ORDER_COLUMNS)


def deleted_order_ids(changes: DataFrame) -> DataFrame:
    """Return the ids of orders whose latest change is a delete."""
    return (
        latest_changes(changes.selectExpr("order_id", "op", *CHANGE_ORDER_COLUMNS))
        .where(IS_DELETE)
        .selectExpr("order_id")
    )


def merge_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge each order's latest change into `orders` and add `origin`: kept, updated or inserted.

    A change upserts or deletes the whole row, unless the stored row is newer than the change. The comparison uses
    only ids and timestamps, so the full stored rows are not shuffled when the change log is small.
    """
    prefilter_changed = build_prefilter(changes, "order_id")
    stored_versions = prefilter_changed(orders).selectExpr(
        "order_id", "updated_at AS edited_at", "'updated' AS origin"
    )
    applied_changes = materialize(
        latest_changes(changes.selectExpr(*orders.columns, "change_id", "op"))
        .join(stored_versions, "order_id", "left")
        .where("(edited_at > updated_at) IS NOT TRUE")
    )
    unchanged = orders.join(applied_changes, "order_id", "left_anti").selectExpr(
        *orders.columns, "'kept' AS origin"
    )
    upserts = applied_changes.where(f"NOT {IS_DELETE}").selectExpr(
        *orders.columns, "coalesce(origin, 'inserted') AS origin"
    )
    return unchanged.unionByName(upserts)


def status_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's state, which is its status or "deleted".

    Validity periods are contiguous and the last is open-ended. The stored row is treated as an event at its
    `updated_at`. When events share a timestamp, only the one with the highest `change_id` is used. Most orders never
    change; they get a single period and skip the sort.
    """
    dated_orders = orders.where("updated_at IS NOT NULL")
    stored_events = dated_orders.selectExpr(
        "order_id", "status AS state", "updated_at AS valid_from"
    )
    changed_ids = changes.selectExpr("order_id").distinct()
    change_events = changes.selectExpr(
        "order_id", f"{_STATE} AS state", "updated_at AS valid_from", "change_id"
    )
    # Wrap change_id in a struct so that the stored row's null id sorts lowest instead of being ignored.
    events = (
        union_by_name(
            [stored_events.join(changed_ids, "order_id", "left_semi"), change_events]
        )
        .groupBy("order_id", "valid_from")
        .agg(F.expr("max_by(state, struct(change_id)) AS state"))
    )

    group_cols = ["order_id"]
    sort_cols = ["valid_from"]
    transitions = with_running_aggregates(
        range_partition(events, group_cols, sort_cols),
        group_cols,
        sort_cols,
        previous=RunningAggregate("max", "struct(valid_from, state)"),
    ).where("previous IS NULL OR NOT previous.state <=> state")
    periods = with_running_aggregates(
        transitions,
        group_cols,
        sort_cols,
        earlier=RunningAggregate("sum", "1"),
        valid_to=RunningAggregate("min", "valid_from", over="after"),
    )
    return union_by_name(
        [periods, stored_events.join(changed_ids, "order_id", "left_anti")]
    ).selectExpr(
        "order_id",
        "int(coalesce(earlier, 0) + 1) AS version",
        "state",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def returns_gate_asof(shop: Shop) -> DataFrame:
    """Validate each return against its order's state as of the return date and its current state.

    The verdict is "valid" if the order was completed at both times, "revoked" if only on the return date, "premature"
    if only now, and "invalid" otherwise. Changes older than the stored order are ignored, and the stored status is
    used when no change applies. The as-of lookup unions and sorts returns and changes per order instead of joining them.
    """
    return_events = shop.returns.selectExpr(
        "order_id", "return_date AS moment", "true AS is_return", "return_id AS id"
    )
    changes = skew_join(
        shop.order_changes,
        return_events.selectExpr("order_id").distinct(),
        "order_id",
        "left_semi",
    )
    change_events = changes.selectExpr(
        "order_id",
        "updated_at AS moment",
        "false AS is_return",
        "change_id AS id",
        f"{_STATE} AS state",
    ).distinct()

    group_cols = ["order_id"]
    sort_cols = ["moment", "is_return", "id"]
    change_expr = "if(is_return, NULL, struct(moment, id, state))"
    timeline = with_running_aggregates(
        range_partition(
            union_by_name([return_events, change_events]), group_cols, sort_cols
        ),
        group_cols,
        sort_cols,
        earlier=RunningAggregate("max", change_expr),
        later=RunningAggregate("max", change_expr, over="after"),
    )

    def build_state_expr(last_change: str) -> str:
        return f"if({last_change} IS NULL OR {last_change}.moment < updated_at, status, {last_change}.state)"

    verdict = """CASE WHEN status_then = 'completed' AND status_now = 'completed' THEN 'valid'
                      WHEN status_then = 'completed' THEN 'revoked'
                      WHEN status_now = 'completed' THEN 'premature'
                      ELSE 'invalid' END"""
    return (
        timeline.where("is_return")
        .join(
            shop.orders.selectExpr("order_id", "status", "updated_at"),
            "order_id",
            "left",
        )
        .selectExpr(
            "id AS return_id",
            "order_id",
            f"{build_state_expr('earlier')} AS status_then",
            f"{build_state_expr('coalesce(later, earlier)')} AS status_now",
            f"{verdict} AS verdict",
        )
    )
