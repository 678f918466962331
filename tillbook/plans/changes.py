"""Change data capture (CDC) jobs for the order change log."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cascade, changes, incremental, revenue
from tillbook.operators.facts import order_balances
from tillbook.shop import Shop
from tillbook.sources.releases import Target
from tillbook.sources.workspace import frees_scratch


def orders_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the change log into `orders` and publish the result. Handles duplicate, stale and out-of-order changes."""
    shop = Shop.read(spark, source)
    merged = changes.merge_orders(shop.orders, shop.order_changes)
    return Target(spark, target).publish({"orders": merged}).read("orders")


@frees_scratch
def order_status_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish `status_history`: validity intervals of each order's statuses (SCD Type 2), for point-in-time queries."""
    shop = Shop.read(spark, source)
    history = changes.status_history(shop.orders, shop.order_changes)
    return (
        Target(spark, target)
        .publish({"status_history": history})
        .read("status_history")
    )


def returns_gate_asof(spark: SparkSession, source: str) -> DataFrame:
    """Validate each return against its order's status as of the return date, and against its current status.

    The result is "valid", "revoked" (allowed only on the return date), "premature" (allowed only now) or "invalid".
    """
    return changes.returns_gate_asof(Shop.read(spark, source))


@frees_scratch
def cascade_delete_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the change log's order deletes, cascade them to child rows and publish the order tables.

    Returns the outcome of each delete. A delete is rejected if it would orphan a return item of another order.
    """
    shop = Shop.read(spark, source)
    with Target(spark, target).new_release() as release:
        release.write(
            "deletes",
            cascade.evaluate_deletes(
                shop, changes.deleted_order_ids(shop.order_changes)
            ),
        )
        release.write_all(cascade.apply_cascade_deletes(shop, release.read("deletes")))
    return release.read("deletes")


@frees_scratch
def kpi_monthly_incremental(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored `kpi_monthly`, recomputing only the months affected by the change log.

    An empty target is first initialized with KPIs computed from the orders before any changes are applied.
    """
    shop = Shop.read(spark, source)
    store = Target(spark, target)
    base_release = store.latest() or store.publish(
        {"kpi_monthly": revenue.monthly_totals(order_balances(shop))}
    )
    updated_kpis = incremental.refresh_kpis(
        base_release.read("kpi_monthly"), shop, shop.order_changes
    )
    return store.publish({"kpi_monthly": updated_kpis}).read("kpi_monthly")
