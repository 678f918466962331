"""Test data quality checks on small synthetic datasets with known violations and hand-computed expected values."""

from decimal import Decimal as D

import pytest

from tests.comparison import as_tuples, sorted_tuples
from tests.shops import rows, write_shop
from tillbook.plans import checks

PAYMENT_COLUMNS = "payment_id order_id status paid_amount"


def collect_violations(report_df) -> dict[str, int]:
    return {
        f"{table}.{rule}": count for table, rule, count in as_tuples(report_df) if count
    }


@pytest.fixture(scope="module")
def dangling(tmp_path_factory) -> str:
    orders = [
        (1, 1, "completed"),
        (2, 9, "cancelled"),
        (3, None, None),
        (4, 1, "Completed"),
    ]
    return write_shop(
        tmp_path_factory.mktemp("dangling"),
        customers=rows("customer_id", (1,)),
        products=rows("product_id category_id", (1, 9)),
        orders=rows("order_id customer_id status", *orders),
        order_items=rows(
            "order_item_id order_id product_id",
            (1, 1, 1),
            (2, 9, 1),
            (3, 1, 9),
            (4, 9, 9),
            (5, None, 1),
        ),
        payments=rows("payment_id order_id", (1, 9), (1, 9), (2, 1)),
        returns=rows(
            "return_id order_id", (1, 1), (2, 2), (3, 3), (4, 9), (5, 4), (6, None)
        ),
        return_items=rows(
            "return_item_id return_id order_item_id", (1, 9, 1), (2, 1, 9), (3, 9, None)
        ),
    )


@pytest.mark.parametrize(
    ("name", "count"), [("orphan_orders", 2), ("orphan_items", 4), ("bad_returns", 2)]
)
def test_counts_orphans_and_returns_of_uncompleted_orders(spark, dangling, name, count):
    assert as_tuples(getattr(checks, name)(spark, dangling)) == [(count,)]


def test_foreign_key_check_ignores_nulls_and_counts_duplicate_rows(spark, dangling):
    assert collect_violations(checks.check_foreign_keys(spark, dangling)) == {
        "products.category_id": 1,
        "orders.customer_id": 1,
        "order_items.order_id": 2,
        "order_items.product_id": 2,
        "payments.order_id": 2,
        "returns.order_id": 1,
        "return_items.return_id": 2,
        "return_items.order_item_id": 1,
    }


def test_return_validation_requires_exact_completed_status(spark, dangling):
    validated_df = checks.gate_returns(spark, dangling).select(
        "return_id", "order_status", "accepted"
    )
    statuses = ["completed", "cancelled", None, None, "Completed", None]
    assert sorted_tuples(validated_df) == [
        (n, status, n == 1) for n, status in enumerate(statuses, start=1)
    ]


def test_not_null_check_allows_empty_strings_and_null_transaction_ids(spark, source_of):
    day = "2025-01-01"
    source = source_of(
        categories=rows(
            "category_id category_name created_at",
            (1, "", None),
            (2, None, None),
            (3, " ", day),
        ),
        payments=rows(
            f"{PAYMENT_COLUMNS} paid_at created_at",
            *[(1, 1, "failed", 0, day, day)] * 2,
        ),
    )
    expected = {
        "categories.category_name": 1,
        "categories.created_at": 2,
        "payments.method": 2,
    }
    assert collect_violations(checks.check_not_null(spark, source)) == expected


def test_unique_check_counts_exact_duplicates_and_ignores_nulls(spark, source_of):
    source = source_of(
        customers=rows(
            "customer_id email",
            *enumerate(["a", "a", "a", "A", "a ", "", "", None, None]),
        ),
        payments=rows("payment_id", (1,), (1,), (2,)),
        returns=rows("return_id order_id", (1, 5), (2, 5), (3, None), (4, None)),
    )
    expected = {"customers.email": 3, "payments.payment_id": 1, "returns.order_id": 1}
    assert collect_violations(checks.check_unique(spark, source)) == expected


def test_range_check_treats_zero_amount_and_full_discount_as_inclusive_bounds(
    spark, source_of
):
    lines = [
        (1, 2, 5, 10),
        (2, 2, 5, "10.01"),
        (3, 0, 0, 0),
        (4, 1, "-0.01", 0),
        (5, None, 5, 99),
    ]
    source = source_of(
        order_items=rows("order_item_id quantity unit_price discount_amount", *lines)
    )
    expected = {
        "order_items.quantity": 1,
        "order_items.unit_price": 1,
        "order_items.discount_within_line": 2,
    }
    assert collect_violations(checks.check_ranges(spark, source)) == expected


def test_enum_check_requires_exact_match(spark, source_of):
    orders = [
        (1, "completed", "web"),
        (2, "Completed", "app "),
        (3, "", None),
        (4, None, "app"),
    ]
    source = source_of(
        orders=rows("order_id status channel", *orders),
        payments=rows("payment_id method", (1, "iou")),
    )
    expected = {"orders.status": 2, "orders.channel": 1, "payments.method": 1}
    assert collect_violations(checks.check_enums(spark, source)) == expected


def test_order_totals_must_reconcile_exactly(spark, source_of):
    orders = [
        (1, 2, 10, 1, 11),
        (2, 2, 10, 1, "11.01"),
        (3, 4, 0, 0, 4),
        (4, None, None, 0, 0),
    ]
    lines = [(1, 1, 2, 5, 1), (2, 2, 2, 5, 1)]
    source = source_of(
        orders=rows(
            "order_id shipping_fee items_subtotal discount_total order_total", *orders
        ),
        order_items=rows(
            "order_item_id order_id quantity unit_price discount_amount", *lines
        ),
    )
    expected = [(2, 1, 10, 1, D("11.01"), 10, 1, 11), (4, 0, None, 0, 0, 0, 0, 0)]
    assert sorted_tuples(checks.order_totals_reconcile(spark, source)) == expected


def test_payment_reconciliation_has_one_cent_tolerance(spark, source_of):
    paid = {1: "10.01", 2: "10.02", 3: "9.99", 4: "9.98", 6: 10, 7: 3}
    source = source_of(
        orders=rows(
            "order_id status order_total",
            *((n, "completed", 10) for n in range(1, 6)),
            (6, "cancelled", 10),
        ),
        payments=rows(
            PAYMENT_COLUMNS,
            *[(n, n, "captured", amount) for n, amount in paid.items()] * 2,
            (5, 5, "failed", 10),
        ),
    )
    assert sorted_tuples(checks.reconcile_payments(spark, source)) == [
        (2, 1, D("10.02"), 10, D("0.02"), "overpaid"),
        (4, 1, D("9.98"), 10, D("-0.02"), "underpaid"),
        (5, 0, 0, 10, -10, "unpaid"),
        (6, 1, 10, 0, 10, "not_completed"),
        (7, 1, 3, 0, 3, "no_order"),
    ]


def test_refund_reconciliation_flags_mismatched_or_missing_items(spark, source_of):
    items = [
        (1, 1, 1, 2, "9.99"),
        (2, 2, 1, 1, "9.98"),
        (3, 3, 2, 1, 10),
        (4, 4, 1, 2, 5),
        (5, 4, 1, 1, 5),
    ]
    source = source_of(
        order_items=rows("order_item_id order_id quantity", (1, 1, 2), (2, 2, 2)),
        returns=rows(
            "return_id order_id refund_amount",
            *((n, 1, 10) for n in range(1, 5)),
            (5, 1, 0),
        ),
        return_items=rows(
            "return_item_id return_id order_item_id quantity refund_amount", *items
        ),
    )
    assert sorted_tuples(checks.reconcile_refunds(spark, source)) == [
        (2, 1, 1, D("9.98"), D("0.02"), 0, 0),
        (3, 1, 1, 10, 0, 1, 0),
        (4, 1, 2, 10, 0, 0, 1),
        (5, 1, 0, 0, 0, 0, 0),
    ]


def test_equal_instalments_are_not_flagged_as_duplicate_charges(spark, source_of):
    charges = [
        (1, 1, 10),
        (2, 1, 10),
        (3, 2, 5),
        (4, 2, 5),
        (5, 3, 5),
        (6, 3, 5),
        (7, 3, 5),
        (8, 4, 10),
        (8, 4, 10),
    ]
    source = source_of(
        orders=rows(
            "order_id status order_total", *((n, "completed", 10) for n in range(1, 5))
        ),
        payments=rows(
            PAYMENT_COLUMNS,
            *(
                (payment, order, "captured", amount)
                for payment, order, amount in charges
            ),
        ),
    )
    assert sorted_tuples(checks.find_duplicate_charges(spark, source)) == [
        (1, 10, 2, 2, 1, 10),
        (3, 5, 3, 7, 1, 5),
    ]
