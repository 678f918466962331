"""Cascade order deletes to their items, payments, returns and return items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import skew_join
from tillbook.functions import exprs
from tillbook.shop import Shop

# Maps each child table of an order to the output column that counts its deleted rows.
CHILD_COUNT_COLUMNS = {
    "order_items": "items_removed",
    "payments": "payments_removed",
    "returns": "returns_removed",
    "return_items": "return_items_removed",
}


def evaluate_deletes(shop: Shop, order_ids: DataFrame) -> DataFrame:
    """Return the `outcome` of deleting each of the distinct `order_ids`, with counts of the child rows to delete.

    An unknown order is "missing". An order is "blocked" if one of its items is referenced by a return item that doesn't
    belong to the order and would be orphaned; this is checked before any deletes are applied. Any other order is
    "deleted".
    """
    items, payments, returns = (
        skew_join(shop[name], order_ids, "order_id", "left_semi")
        for name in ("order_items", "payments", "returns")
    )
    return_owners = returns.selectExpr("return_id", "order_id AS owner_id")
    return_items = shop.return_items.join(return_owners, "return_id", "left")
    item_references = return_items.join(
        items.selectExpr("order_item_id", "order_id"), "order_item_id"
    )
    rows_to_count = {
        "stored": skew_join(shop.orders, order_ids, "order_id", "left_semi"),
        "blockers": item_references.where("NOT owner_id <=> order_id"),
        "order_items": items,
        "payments": payments,
        "returns": returns,
        "return_items": return_items.where("owner_id IS NOT NULL").selectExpr(
            "owner_id AS order_id"
        ),
    }
    counts = (
        union_by_name(
            df.selectExpr("order_id", f"{tag} AS tag")
            for tag, df in enumerate(rows_to_count.values())
        )
        .groupBy("order_id")
        .agg(
            *exprs(
                *(
                    f"count_if(tag = {tag}) AS {name}"
                    for tag, name in enumerate(rows_to_count)
                )
            )
        )
    )
    outcome_expr = "CASE WHEN coalesce(stored, 0) = 0 THEN 'missing' WHEN blockers > 0 THEN 'blocked' ELSE 'deleted' END"
    deleted_counts = (
        f"if(outcome = 'deleted', {table}, 0) AS {column}"
        for table, column in CHILD_COUNT_COLUMNS.items()
    )
    outcomes = order_ids.join(counts, "order_id", "left").withColumn(
        "outcome", F.expr(outcome_expr)
    )
    return outcomes.selectExpr("order_id", "outcome", *deleted_counts)


def apply_cascade_deletes(shop: Shop, outcomes: DataFrame) -> dict[str, DataFrame]:
    """Return the orders and child tables with the deletes from `evaluate_deletes` applied, keeping existing orphans."""
    deleted_orders = outcomes.where("outcome = 'deleted'").selectExpr("order_id")
    deleted_returns = shop.returns.join(
        deleted_orders, "order_id", "left_semi"
    ).selectExpr("return_id")

    def drop_deleted_rows(name: str) -> DataFrame:
        deleted_keys = deleted_returns if name == "return_items" else deleted_orders
        return (
            shop[name]
            .join(deleted_keys, deleted_keys.columns, "left_anti")
            .selectExpr(*shop[name].columns)
        )

    return {name: drop_deleted_rows(name) for name in ("orders", *CHILD_COUNT_COLUMNS)}
