"""Boundary-value tests for reports on small synthetic datasets. Expected values are calculated by hand."""

from datetime import date
from decimal import Decimal as D

import pytest

from tests.comparison import as_tuples, sorted_tuples
from tests.shops import at, rows, write_shop
from tillbook.plans import changes, customers, products, reports

JAN, FEB, MAR, APR = (date(2025, month, 1) for month in range(1, 5))
ORDER_ITEM_COLUMNS = (
    "order_item_id order_id product_id quantity unit_price discount_amount"
)
CHANGE_COLUMNS = "change_id op order_id status updated_at"


def make_completed_orders(*orders: tuple[int, str]) -> list[dict]:
    return rows(
        "order_id customer_id order_date status",
        *((n, *order, "completed") for n, order in enumerate(orders)),
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_shop(
        tmp_path_factory.mktemp("shop"),
        categories=rows(
            "category_id category_name", (1, "Tea"), (2, "Tea"), (3, "Maps")
        ),
        products=rows(
            "product_id category_id unit_cost",
            (1, 1, 8),
            (2, 2, 4),
            (3, 3, 1),
            (4, 1, None),
        ),
        orders=rows(
            "order_id customer_id order_date status channel shipping_fee",
            (1, 1, "2025-01-31 23:59:59", "completed", "web", 2),
            (2, 2, "2025-02-01", "completed", "app", None),
            (3, 1, "2025-04-10", "completed", "web", 1),
            (4, 2, "2025-03-01", "cancelled", "web", 9),
        ),
        order_items=rows(
            ORDER_ITEM_COLUMNS,
            (1, 1, 1, 10, 10, 0),
            (2, 2, 1, 10, 10, 5),
            (3, 2, 2, 10, 10, "5.01"),
            (4, 3, 1, 10, 10, "0.01"),
            (5, 3, 3, 1, 5, 5),
            (6, 4, 1, 99, 10, 0),
            (7, 1, 4, 1, 7, 0),
        ),
        payments=rows(
            "payment_id order_id status paid_amount",
            *[(1, 1, "captured", 109)] * 2,
            (2, 2, "failed", 50),
            (3, 3, "captured", 60),
            (4, 3, "authorized", 40),
        ),
        returns=rows(
            "return_id order_id return_date reason refund_amount",
            (1, 1, "2025-02-01", " Stale ", 30),
            (2, 3, "2025-04-15", "STALE", 10),
            (3, 3, "2025-04-15 23:00", "", None),
        ),
        return_items=rows(
            "return_item_id return_id order_item_id quantity refund_amount",
            *[
                (1, 1, 1, 3, 30),
                (2, 2, 4, 1, 10),
                (3, 2, 5, 1, 0),
                (4, 3, 5, 1, None),
                (5, 3, 4, None, 2),
            ],
        ),
    )


def test_margin_alert_excludes_exactly_twenty_percent_and_change_is_null_after_gap(
    spark, shop
):
    assert sorted_tuples(reports.category_margin_monthly(spark, shop)) == [
        ("Maps", APR, 0, -1, None, None, False),
        ("Tea", JAN, 100, 20, 20, None, False),
        ("Tea", FEB, D("189.99"), D("69.99"), D("36.84"), D("16.84"), False),
        ("Tea", APR, D("99.99"), D("19.99"), D("19.99"), None, True),
    ]


def test_discount_band_upper_bound_is_inclusive(spark, shop):
    assert sorted_tuples(reports.discount_band_margin(spark, shop)) == [
        ("Maps", 100, 1, 5, 0, -1, None),
        ("Tea", 0, 1, 0, 100, 20, 20),
        ("Tea", 5, 2, D("5.01"), D("194.99"), D("34.99"), D("17.94")),
        ("Tea", 10, 1, D("5.01"), D("94.99"), D("54.99"), D("57.89")),
    ]


def test_margin_sensitivity_to_two_point_refund_rate_increase(spark, shop):
    assert sorted_tuples(reports.margin_sensitivity(spark, shop)) == [
        ("Maps", 0, 1, 0, -1, None, 0, -1, None),
        (
            "Tea",
            D("389.98"),
            280,
            42,
            D("67.98"),
            D("19.54"),
            D("7.80"),
            D("60.18"),
            D("17.69"),
        ),
    ]


def test_sales_cube_distinct_counts_are_non_additive(spark, shop):
    cube = sorted_tuples(reports.sales_cube(spark, shop))
    assert len(cube) == 4 + 3 + 4 + 3 + 3 + 2 + 2 + 1
    assert cube[-5:] == [
        (5, None, "app", None, 1, 1, 20, D("189.99"), D("69.99")),
        (5, None, "web", None, 2, 1, 21, D("199.99"), D("38.99")),
        (6, None, None, "Maps", 1, 1, 1, 0, -1),
        (6, None, None, "Tea", 3, 2, 40, D("389.98"), D("109.98")),
        (7, None, None, None, 3, 2, 41, D("389.98"), D("108.98")),
    ]


def test_revenue_bridge_reconciles_item_sales_to_net_revenue(spark, shop):
    assert sorted_tuples(reports.revenue_bridge_monthly(spark, shop)) == [
        (JAN, 107, 2, 0, 109, 30, 79),
        (FEB, D("189.99"), 0, D("189.99"), 0, 0, 0),
        (APR, D("99.99"), 1, D("0.99"), 100, 10, 90),
    ]


def test_rolling_windows_span_seven_and_thirty_days(spark, shop):
    by_day = {
        f"{day:%m-%d}": tuple(metrics)
        for day, *metrics in as_tuples(reports.daily_revenue_trend(spark, shop))
    }
    assert len(by_day) == 70
    assert [by_day[day] for day in ("01-31", "02-06", "02-07")] == [
        (1, 79, 79, 1),
        (0, 0, 79, 2),
        (0, 0, 0, 2),
    ]
    assert [by_day[day][-1] for day in ("03-01", "03-02", "03-03", "04-10")] == [
        2,
        1,
        0,
        1,
    ]


def test_multiple_returns_of_order_item_do_not_double_count_units_sold(spark, shop):
    assert sorted_tuples(products.sku_return_rate(spark, shop).drop("sku")) == [
        (1, 1, 30, 4, 40, D("13.33"), 1),
        (2, 2, 10, 0, 0, 0, 1),
        (3, 3, 1, 2, 0, 200, 1),
        (4, 1, 1, 0, 0, 0, 2),
    ]


def test_return_reasons_normalize_case_and_whitespace(spark, shop):
    assert sorted_tuples(reports.return_reasons_by_category(spark, shop)) == [
        ("Maps", "stale", 1, 1, 0, 50),
        ("Maps", "unknown", 1, 1, 0, 50),
        ("Tea", "stale", 2, 4, 40, D("66.67")),
        ("Tea", "unknown", 1, 0, 2, D("33.33")),
    ]


def test_return_lags_are_calendar_days(spark, shop):
    assert sorted_tuples(reports.return_lag_curve(spark, shop)) == [
        (1, 1, 30, D("33.33"), 75),
        (5, 2, 10, 100, 100),
    ]


def test_lifetime_value_carries_forward_through_inactive_months(spark, shop):
    jan_cohort = [
        (JAN, 0, 1, 79, 79, 79),
        (JAN, 1, 1, 0, 79, 79),
        (JAN, 2, 1, 0, 79, 79),
        (JAN, 3, 1, 90, 169, 169),
    ]
    feb_cohort = [(FEB, month_index, 1, 0, 0, 0) for month_index in range(3)]
    assert (
        sorted_tuples(customers.cohort_lifetime_value(spark, shop))
        == jan_cohort + feb_cohort
    )


def test_abc_class_b_starts_after_exactly_eighty_percent_cumulative_share(
    spark, source_of
):
    prices = [(1, 15), (2, 40), (3, 40), (4, 5), (5, 0)]
    source = source_of(
        categories=rows("category_id", (1,)),
        products=rows(
            "product_id category_id unit_cost",
            *((product, 1, 1) for product, _ in prices),
        ),
        orders=make_completed_orders((1, "2025-01-01")),
        order_items=rows(
            ORDER_ITEM_COLUMNS,
            *((product, 0, product, 1, price, 0) for product, price in prices),
        ),
    )
    expected = [
        (1, 15, 3, 95, "B"),
        (2, 40, 1, 40, "A"),
        (3, 40, 2, 80, "A"),
        (4, 5, 4, 100, "C"),
    ]
    assert sorted_tuples(products.product_abc_classes(spark, source)) == expected


def test_return_rate_alerts_only_beyond_three_standard_errors(spark, source_of):
    source = source_of(
        categories=rows("category_id category_name", (1, "Tea")),
        products=rows("product_id category_id", (1, 1)),
        orders=make_completed_orders(
            *((1, str(month)) for month in (JAN, FEB, MAR) for _ in range(20))
        ),
        order_items=rows(
            "order_item_id order_id product_id", *((n, n, 1) for n in range(60))
        ),
        returns=rows("return_id order_id", *((n, n) for n in range(30, 50))),
    )
    assert sorted_tuples(reports.category_return_rate_monthly(spark, source)) == [
        ("Tea", JAN, 0, 20, 0, None, False),
        ("Tea", FEB, 10, 20, 50, 0, True),
        ("Tea", MAR, 10, 20, 50, 25, False),
    ]


def test_thirty_day_window_includes_exactly_720_hours(spark, source_of):
    second_orders = [
        (1, "2025-01-31"),
        (2, "2025-01-31 00:00:00.000001"),
        (3, "2025-01-01"),
        (4, "2025-01-03 12:00"),
    ]
    source = source_of(
        orders=make_completed_orders(
            *second_orders, *((n, "2025-01-01") for n in range(1, 6))
        )
    )
    assert as_tuples(customers.second_purchase_30d(spark, source)) == [
        (JAN, 5, 4, 3, 60, 2)
    ]
    signups = rows("customer_id created_at", *((n, "2025-01-01") for n in range(1, 6)))
    source = source_of(customers=signups, orders=make_completed_orders(*second_orders))
    assert as_tuples(customers.signup_conversion(spark, source)) == [
        (JAN, 5, 4, 3, 80, 60)
    ]


def test_customer_growth_counts_new_retained_reactivated_and_lapsed(spark, source_of):
    orders = [
        (1, "2025-01-05"),
        (1, "2025-01-06"),
        (2, "2025-01-31"),
        (2, "2025-02-01"),
        (1, "2025-04-01"),
    ]
    assert sorted_tuples(
        customers.customer_growth_monthly(
            spark, source_of(orders=make_completed_orders(*orders))
        )
    ) == [
        (JAN, 2, 2, 0, 0, 0),
        (FEB, 1, 0, 1, 0, 1),
        (MAR, 0, 0, 0, 0, 1),
        (APR, 1, 0, 0, 1, 0),
    ]


def test_retention_counts_orders_from_duplicate_accounts(spark, source_of):
    source = source_of(
        customers=rows(
            "customer_id email",
            (1, "a@shop.example"),
            (2, " A@shop.example"),
            (3, "b@shop.example"),
        ),
        orders=make_completed_orders(
            (1, "2025-01-05"), (3, "2025-01-05"), (2, "2025-02-05")
        ),
    )
    expected = [(JAN, 0, 2, 2, 100), (JAN, 1, 2, 1, 50)]
    assert (
        sorted_tuples(customers.cohort_retention_by_person(spark, source)) == expected
    )


def test_rfm_segments_shift_when_lowest_ranked_customer_becomes_highest(
    spark, source_of
):
    june_orders = [
        (customer, f"2025-06-{20 - customer}")
        for customer in range(1, 6)
        for _ in range(6 - customer)
    ]
    orders = make_completed_orders(
        *june_orders, *[(5, "2025-12-31")] * 9, (6, "2025-07-01"), (7, "2026-01-01")
    )
    payments = rows(
        "payment_id order_id status paid_amount",
        *((n, n, "captured", 10) for n in range(len(orders))),
    )
    assert sorted_tuples(
        customers.rfm_segment_migration(
            spark, source_of(orders=orders, payments=payments)
        )
    ) == [
        ("Lost", "Lost", 1),
        ("Lost", "Potential", 1),
        ("None", "At Risk", 1),
        ("Potential", "Loyal", 1),
        ("VIP", "Lost", 1),
        ("VIP", "VIP", 1),
    ]


def test_order_status_history_and_asof_return_validation(spark, source_of):
    day1 = "2025-01-01"
    day2 = "2025-01-02"
    day3 = "2025-01-03"
    source = source_of(
        orders=rows(
            "order_id status updated_at", (1, "completed", day1), (2, "cancelled", day2)
        ),
        order_changes=rows(
            CHANGE_COLUMNS,
            (5, "delete", 1, None, day3),
            (4, "update", 1, "cancelled", day3),
            (3, "update", 1, "completed", day2),
            (2, "update", 2, "completed", day3),
            (1, "update", 2, "completed", day1),
        ),
        returns=rows(
            "return_id order_id return_date",
            (1, 1, day2),
            (2, 1, day3),
            (3, 2, day1),
            (4, 2, day3),
        ),
    )
    assert sorted_tuples(changes.order_status_history(spark, source)) == [
        (1, 1, "completed", at(day1), at(day3), False),
        (1, 2, "deleted", at(day3), None, True),
        (2, 1, "completed", at(day1), at(day2), False),
        (2, 2, "cancelled", at(day2), at(day3), False),
        (2, 3, "completed", at(day3), None, True),
    ]
    assert sorted_tuples(changes.returns_gate_asof(spark, source)) == [
        (1, 1, "completed", "deleted", "revoked"),
        (2, 1, "deleted", "deleted", "invalid"),
        (3, 2, "cancelled", "completed", "premature"),
        (4, 2, "completed", "completed", "valid"),
    ]
