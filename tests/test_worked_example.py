"""Tests that check reports against hand-calculated results for a shop with eleven orders."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparison import as_tuples, sorted_tuples
from tests.shops import rows, write_shop
from tillbook import Shop, Target
from tillbook.plans import checks, customers, products, reports

AS_OF = date(2025, 7, 1)
PRICES = {1: 100, 2: 10, 3: 20, 4: 9}

# Line items by order ID, as (product_id, quantity, discount).
BASKETS = {
    1: [(1, 1, 10), (2, 2, 0)],
    2: [(2, 1, 0), (3, 1, 2)],
    3: [(1, 2, 0)],
    4: [(3, 3, 0)],
    5: [(2, 1, 0)],
    6: [(4, 1, 0)],
    7: [(1, 1, 0), (2, 1, 0)],
    8: [(2, 1, 0)],
    9: [(3, 1, 0)],
    10: [(2, 1, 0)],
}

SHOP = {
    "customers": [{"customer_id": customer_id} for customer_id in range(1, 7)],
    "categories": rows(
        "category_id category_name", (1, "Radios"), (2, "Maps"), (3, "Kites")
    ),
    "products": rows(
        "product_id category_id unit_cost is_active",
        (1, 1, 60, True),
        (2, 2, 8, True),
        (3, 2, 15, False),
        (4, 3, 5, True),
    ),
    "orders": rows(
        "order_id customer_id order_date status channel",
        (1, 1, "2024-11-05", "completed", "web"),
        (2, 1, "2024-12-31 23:59:59", "completed", "app"),
        (3, 1, "2025-01-01", "completed", "app"),
        (4, 2, "2024-11-20", "completed", "web"),
        (5, 2, "2025-06-10", "completed", "web"),
        (6, 3, "2024-11-25", "cancelled", "app"),
        (7, 3, "2024-12-10", "completed", "app"),
        (8, 4, "2024-12-15", "completed", "web"),
        (9, 5, "2024-12-20", "completed", "app"),
        (10, 6, "2024-11-01", "completed", "web"),
        (11, 6, "2025-02-02", "cancelled", "web"),
    ),
    "order_items": rows(
        "order_item_id order_id product_id quantity unit_price discount_amount",
        *(
            (
                10 * order_id + product_id,
                order_id,
                product_id,
                quantity,
                PRICES[product_id],
                discount,
            )
            for order_id, line_items in BASKETS.items()
            for product_id, quantity, discount in line_items
        ),
    ),
    "payments": rows(
        "payment_id order_id status paid_amount",
        (1, 1, "captured", 115),
        (2, 2, "captured", 33),
        (3, 3, "captured", 205),
        (4, 4, "captured", 65),
        (5, 5, "captured", 15),
        (7, 7, "authorized", 115),
        (8, 8, "failed", 0),
        (9, 9, "captured", 25),
        (10, 10, "captured", 15),
    ),
    "returns": rows(
        "return_id order_id status refund_amount",
        (1, 1, "refunded", 55),
        (2, 7, "rejected", 20),
    ),
}


def collect_formatted_rows(df) -> list[str]:
    return [" ".join(map(str, row)) for row in as_tuples(df)]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("worked"), **SHOP)


def test_monthly_kpi_revenue_is_null_when_all_orders_are_cancelled(spark, source):
    assert collect_formatted_rows(reports.kpi_monthly(spark, source)) == [
        "2024-11-01 3 1 25.00 140.00 46.67",
        "2024-12-01 4 0 0.00 153.00 38.25",
        "2025-01-01 1 0 0.00 205.00 205.00",
        "2025-02-01 0 1 100.00 None None",
        "2025-06-01 1 0 0.00 15.00 15.00",
    ]


def test_unpaid_order_lowers_channel_average_order_value(spark, source):
    assert collect_formatted_rows(reports.channel_performance(spark, source)) == [
        "web 5 31.00 16.67",
        "app 4 89.50 20.00",
    ]


def test_profit_includes_unpaid_orders_and_inactive_products(spark, source):
    assert collect_formatted_rows(reports.category_profit(spark, source)) == [
        "Radios 390.00 240.00 150.00 38.46",
        "Maps 168.00 131.00 37.00 22.02",
    ]
    top_products_df = products.top_products(spark, source, limit=2).drop("product_name")
    assert collect_formatted_rows(top_products_df) == [
        "1 Radios 4 390.00 150.00",
        "3 Maps 5 98.00 23.00",
    ]


def test_return_is_attributed_to_every_category_in_order(spark, source):
    assert collect_formatted_rows(reports.category_return_rate(spark, source)) == [
        "Radios 2 3 66.67",
        "Maps 2 8 25.00",
    ]
    assert collect_formatted_rows(reports.overall_return_rate(spark, source)) == [
        "2 9 22.22"
    ]


def test_rfm_scoring_variants_assign_opposite_segments_to_top_customer(spark, source):
    def collect_segments(job) -> list[str]:
        return [row[-1] for row in sorted_tuples(job(spark, source, AS_OF))]

    assert collect_segments(customers.rfm_segments) == [
        "Lost",
        "Potential",
        "Loyal",
        "Potential",
        "VIP",
    ]
    assert collect_segments(customers.rfm_segments_conventional) == [
        "VIP",
        "Loyal",
        "At Risk",
        "Potential",
        "Lost",
    ]
    assert collect_formatted_rows(customers.rfm_summary(spark, source, AS_OF)) == [
        "Potential 2 107.0 1.50 52.50",
        "Lost 1 181.0 3.00 298.00",
        "Loyal 1 203.0 1.00 95.00",
        "VIP 1 242.0 1.00 15.00",
    ]


def test_retention_spans_year_boundary_and_defaults_to_six_months(spark, source):
    assert collect_formatted_rows(customers.cohort_retention(spark, source)) == [
        "2024-11-01 0 3 3 100.00",
        "2024-11-01 1 3 1 33.33",
        "2024-11-01 2 3 1 33.33",
        "2024-12-01 0 3 3 100.00",
    ]
    assert "2024-11-01 7 3 1 33.33" in collect_formatted_rows(
        customers.cohort_retention(spark, source, max_index=7)
    )
    assert collect_formatted_rows(customers.month1_retention(spark, source)) == [
        "33.33 16.67"
    ]


def test_summary_metrics(spark, source):
    assert collect_formatted_rows(reports.financial_totals(spark, source)) == [
        "513.00 558.00 187.00 33.51"
    ]
    assert collect_formatted_rows(reports.executive_summary(spark, source)) == [
        "513.00 187.00 22.22 Radios 38.46 69.89 33.33"
    ]
    assert collect_formatted_rows(checks.data_quality_checks(spark, source)) == [
        "0 0 0 0"
    ]


def test_split_payment_double_counts_refund_unless_aggregated_by_order(
    spark, source_of
):
    split_payments = rows(
        "payment_id order_id status paid_amount",
        (1, 1, "captured", 100),
        (11, 1, "captured", 15),
    )
    source = source_of(**SHOP | {"payments": split_payments + SHOP["payments"][1:]})

    def get_first_order_revenue(job) -> list[tuple]:
        return sorted_tuples(
            job(spark, source).where("order_id = 1").select("net_revenue")
        )

    assert get_first_order_revenue(reports.order_net_revenue) == [(-40,), (45,)]
    assert get_first_order_revenue(reports.order_net_revenue_collapsed) == [(60,)]
    assert collect_formatted_rows(checks.refund_overpaid(spark, source)) == ["1"]
    assert collect_formatted_rows(
        checks.refund_overpaid(spark, source, tolerance=Decimal(40))
    ) == ["0"]


def test_refresh_publishes_reports_and_view(spark, source, target):
    reports.report_refresh(spark, source, target, AS_OF)
    release = Target(spark, target).current()
    assert release.schemas.keys() == reports.CONTROL_TOTALS.keys()
    assert sorted_tuples(release.read("rfm_summary")) == sorted_tuples(
        customers.rfm_summary(spark, source, AS_OF)
    )
    net_revenue_df = spark.sql(
        "SELECT net_revenue FROM v_order_net_revenue ORDER BY order_id"
    )
    assert [revenue for (revenue,) in as_tuples(net_revenue_df)] == [
        60,
        33,
        205,
        65,
        15,
        0,
        95,
        0,
        25,
        15,
        0,
    ]


def test_tables_are_queryable_with_sql(spark, source):
    Shop.read(spark, source).create_views()
    assert as_tuples(
        spark.sql("SELECT count(*) FROM orders JOIN returns USING (order_id)")
    ) == [(2,)]
