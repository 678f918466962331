"""Tests for applying the change log: idempotency, cascading deletes and incremental updates."""

from datetime import date

import pytest

from tests.comparison import assert_same_rows, run_reference_sql, sorted_tuples
from tests.shops import rows
from tillbook import Shop, Target
from tillbook.operators.cascade import CHILD_COUNT_COLUMNS
from tillbook.operators.changes import merge_orders
from tillbook.plans import changes, jobs
from tillbook.plans.sql import load_statements


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name",
    [
        "order_status_history",
        "returns_gate_asof",
        "refund_overpaid",
        "product_abc_classes",
        "assign_ids",
    ],
)
def test_job_matches_reference_sql_when_groups_span_partitions(spark, messy, name):
    assert_same_rows(
        jobs()[name](spark, messy), run_reference_sql(load_statements()[name], messy)
    )


def test_merge_is_idempotent(spark, messy, target):
    merged_df = changes.orders_merge(spark, messy, target).drop("origin")
    replayed_df = merge_orders(merged_df, Shop.read(spark, messy).order_changes).drop(
        "origin"
    )
    assert sorted_tuples(replayed_df) == sorted_tuples(merged_df)


def test_delete_cascades_unless_item_is_referenced_by_return_of_another_order(
    spark, source_of, target
):
    source = source_of(
        order_changes=rows(
            "change_id op order_id updated_at",
            *((n, "delete", n, "2025-01-01") for n in (1, 2, 9))
        ),
        orders=rows("order_id", (1,), (2,), (3,)),
        order_items=rows(
            "order_item_id order_id", (10, 1), (20, 2), (30, 3), (90, 9), (99, None)
        ),
        payments=rows("payment_id order_id", (1, 1), (1, 1), (2, 2)),
        returns=rows("return_id order_id", (1, 1), (3, 3)),
        return_items=rows(
            "return_item_id return_id order_item_id",
            (1, 1, 10),
            (2, 1, 30),
            (3, 3, 20),
            (4, None, 30),
        ),
    )
    assert sorted_tuples(changes.cascade_delete_orders(spark, source, target)) == [
        (1, "deleted", 1, 2, 1, 2),
        (2, "blocked", 0, 0, 0, 0),
        (9, "missing", 0, 0, 0, 0),
    ]
    snapshot = Target(spark, target).current()
    assert {
        name: [row[0] for row in sorted_tuples(snapshot.read(name))]
        for name in ("orders", *CHILD_COUNT_COLUMNS)
    } == {
        "orders": [2, 3],
        "order_items": [20, 30, 90, 99],
        "payments": [2],
        "returns": [3],
        "return_items": [3, 4],
    }


def test_incremental_kpis_recompute_only_affected_months_when_order_date_changes(
    spark, source_of, target
):
    orders = rows(
        "order_id order_date status",
        (1, "2025-01-10", "completed"),
        (2, "2025-02-10", "completed"),
    )
    change_log = rows(
        "change_id op order_id order_date status updated_at",
        (1, "update", 2, "2025-03-10", "completed", "2025-05-01"),
        (2, "update", 2, None, "completed", "2025-05-02"),
    )

    def refresh_revenue(order_changes: list[dict], first_payment: int) -> list[tuple]:
        payment_values = [(1, 1, "captured", first_payment), (2, 2, "captured", 7)]
        payments = rows("payment_id order_id status paid_amount", *payment_values)
        source = source_of(
            orders=orders, payments=payments, order_changes=order_changes
        )
        return sorted_tuples(
            changes.kpi_monthly_incremental(spark, source, target).select(
                "month", "net_revenue"
            )
        )

    assert refresh_revenue(change_log[:1], first_payment=5) == [
        (date(2025, 1, 1), 5),
        (date(2025, 3, 1), 7),
    ]
    # The change log does not affect January, so its stored revenue must not change even if the source payment does.
    for _ in range(2):
        assert refresh_revenue(change_log, first_payment=6) == [
            (date(2025, 1, 1), 5),
            (None, 7),
        ]
