"""Tests for the tables that the ledger jobs write, in addition to the rows they return."""

import hashlib
import shutil
from datetime import date
from decimal import Decimal

import pytest

from tests.comparison import as_tuples, sorted_tuples
from tests.shops import at, append_extract_files, rows
from tillbook import Shop, Target
from tillbook.operators import sampling
from tillbook.plans import ledger, reports
from tillbook.schema import TABLES
from tillbook.shop import get_extract_path

NOW = at("2026-02-03 04:05:06")


def test_order_ledger_build_is_idempotent(spark, typical, target):
    for _ in range(2):
        summary_df = ledger.order_ledger_build(spark, typical, target)
    release = Target(spark, target).current()
    for name in ("orders", "order_items", "payments"):
        assert release.read(name).columns == list(TABLES[name].columns)
    assert sorted_tuples(release.read("order_items")) == sorted_tuples(
        ledger.price_order_lines(spark, typical)
    )
    payments_df = release.read("payments")
    expected_df = ledger.derive_payments(spark, typical)
    assert sorted_tuples(payments_df.select(expected_df.columns)) == sorted_tuples(
        expected_df
    )
    assert payments_df.select("payment_id").distinct().count() == payments_df.count()
    assert (
        release.read("unpriced_lines").count()
        == summary_df.selectExpr("sum(rejected_lines)").first()[0]
        > 0
    )


def test_ledger_tables_can_be_read_as_shop_extracts(spark, source_of, tmp_path, target):
    line_defaults = dict(
        order_date="2025-03-01", quantity=2, price_factor=1, discount_rate=0
    )
    checkouts = [
        (1, 9, 1, "completed"),
        (2, 3, 1, "cancelled"),
        (3, 5, 1, "completed"),
        (4, 12, 2, "completed"),
    ]
    source = source_of(
        products=rows("product_id list_price", (1, 5), (2, 5 * 10**11)),
        payments=rows("payment_id", (40,)),
        checkout_lines=[
            line_defaults | row
            for row in rows("order_item_id order_id product_id status", *checkouts)
        ],
    )
    assert ledger.order_ledger_build(spark, source, target).count() == 4
    release = Target(spark, target).current()
    extracts_dir = append_extract_files(tmp_path / "extracts", returns=[])
    for name in ("orders", "order_items", "payments"):
        shutil.copytree(release.path_of(name), get_extract_path(extracts_dir, name))
    shop = Shop.read(spark, extracts_dir)
    assert sorted_tuples(
        shop.payments.select("payment_id", "order_id", "paid_amount")
    ) == [(41, 5, 10), (42, 9, 10)]
    assert len(as_tuples(shop.orders)) == len(as_tuples(shop.order_items)) == 3
    assert as_tuples(reports.kpi_monthly(spark, extracts_dir)) == [
        (date(2025, 3, 1), 2, 1, Decimal("33.33"), 20, 10)
    ]
    assert as_tuples(release.read("refused_orders").select("order_id", "rule")) == [
        (12, "overflow:items_subtotal")
    ]


def test_return_ledger_accounts_for_every_request(spark, typical, target):
    ledger.return_ledger_build(spark, typical, target)
    release = Target(spark, target).current()
    key_columns = ["order_id", "return_id"]
    processed_df = (
        release.read("returns")
        .select(key_columns)
        .union(release.read("refused_requests").select(key_columns))
    )
    assert sorted_tuples(processed_df) == sorted_tuples(
        ledger.assign_ids(spark, typical).select(key_columns)
    )
    items_df = release.read("return_items")
    expected_df = ledger.allocate_refunds(spark, typical).join(
        release.read("returns").select(key_columns), "order_id"
    )
    assert sorted_tuples(items_df) == sorted_tuples(
        expected_df.select(items_df.columns)
    )


@pytest.mark.parametrize(
    ("paid", "line_values", "shares"),
    [
        ("10.00", [7, 7, 7], ["3.33", "3.33", "3.34"]),
        ("10.00", [0, -1, None], ["3.33", "3.33", "3.34"]),
        ("10.00", [1, 2, 3], ["1.00", "2.00", "3.00"]),
        ("0.01", [1, 1, 0], ["0.01", "0.01", "0.00"]),
    ],
    ids=[
        "last line takes the remainder",
        "worthless lines share equally",
        "capped at the lines",
        "never negative",
    ],
)
def test_refund_allocation(spark, source_of, paid, line_values, shares):
    source = source_of(
        orders=rows("order_id status", (1, "completed")),
        payments=rows("payment_id order_id paid_amount", (1, 1, 99), (2, 1, paid)),
        order_items=rows(
            "order_item_id order_id quantity unit_price discount_amount",
            *((n, 1, 1, value, 0) for n, value in enumerate(line_values)),
        ),
        return_requests=rows(
            "return_item_id order_id order_item_id refund_share",
            *((n, 1, n, 1) for n in range(3)),
        ),
    )
    assert [
        str(row[-1]) for row in sorted_tuples(ledger.allocate_refunds(spark, source))
    ] == shares


@pytest.mark.parametrize("fraction", ["0", "0.0001", "0.29", "1"])
@pytest.mark.parametrize("rows_to_sort", [1, 10_000])
def test_sample_exact_selects_keys_with_lowest_hashes(
    spark, monkeypatch, fraction, rows_to_sort
):
    monkeypatch.setattr(sampling, "MAX_ROWS_TO_SORT", rows_to_sort)
    keys_by_hash = sorted(
        range(20_100), key=lambda key: hashlib.md5(f"7:{key}".encode()).hexdigest()
    )
    sample_df = sampling.sample_exact(
        spark.range(20_100), "id", Decimal(fraction), seed=7
    )
    assert [key for (key,) in sorted_tuples(sample_df)] == sorted(
        keys_by_hash[: int(20_100 * Decimal(fraction))]
    )
