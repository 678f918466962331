"""Tests for loading a directory of CSV files and publishing to a database. All shop and customer data is synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.comparison import as_tuples, sorted_tuples
from tests.shops import at, rows
from tillbook import Shop, Target
from tillbook.plans import reports, warehouse
from tillbook.schema import TABLES
from tillbook.sources import catalog

T = "2025-01-31 23:30:00-01:00"

EXPORT = {
    "customers": [
        f"1,Ann,a@shop.example,Northam,{T},{T}",
        f"2,Bo,b@shop.example,Southam,{T},{T}",
    ],
    "categories": [f"1,Tea,{T}"],
    "products": [f"1,1,T1,Green,2.0,5.0,True,{T},{T}"],
    "orders": [f"{n},{n},{T},completed,web,1,5,0,6,{T},{T}" for n in (1, 2)],
    "order_items": [f"{n},{n},1,1,5.0,0,{T}" for n in (1, 2)],
    "payments": [f"{10 * n},{n},cod,captured,6.0,{T},,{T}" for n in (1, 2)],
    "returns": [f"1,2,refunded,{T},Stale,5.0,{T}"],
    "return_items": ["1,1,2,1,5.0"],
}


def write_export(export_dir: Path, **overrides: list[str] | None) -> str:
    export_dir.mkdir(parents=True)
    for name, records in (EXPORT | overrides).items():
        if records is not None:
            (export_dir / f"{name}.csv").write_text(
                "\n".join([",".join(TABLES[name].columns), *records]) + "\n"
            )
    return str(export_dir)


def test_load_handles_valid_invalid_and_incomplete_exports(spark, tmp_path, target):
    write_export(tmp_path / "in" / "export_id=1", return_items=[])
    write_export(
        tmp_path / "in" / "export_id=2", payments=[f"1,1,cheque,captured,6.0,{T},,{T}"]
    )
    write_export(tmp_path / "in" / "export_id=3", returns=None)
    report_df = warehouse.load_warehouse(spark, str(tmp_path / "in"), target)

    results = {
        (export_id, name): values for export_id, name, *values in as_tuples(report_df)
    }
    assert [results[2, name][0] for name in TABLES] == [
        *["loaded"] * 5,
        "failed",
        "skipped",
        "skipped",
    ]
    assert [results[3, name][0] for name in TABLES] == [
        *["skipped"] * 6,
        "missing",
        "skipped",
    ]
    assert results[1, "payments"] == ["loaded", 2, 2, 20]
    assert results[1, "return_items"] == ["loaded", 0, 0, 1]
    assert results[2, "orders"] == ["loaded", 2, 2, None]

    release = Target(spark, target).current()
    assert sorted_tuples(
        release.read("payments").select("export_id", "payment_id")
    ) == [(1, 10), (1, 20)]
    assert (2, "payments", "listed:method", 1) in as_tuples(release.read("violations"))
    net_revenue_df = spark.sql(
        "SELECT export_id, order_id, net_revenue FROM v_order_net_revenue"
    )
    assert sorted_tuples(net_revenue_df) == [(1, 1, 6), (1, 2, 1)]

    assert (
        reports.financial_totals(spark, f"{target}/export_id=1").first().net_revenue
        == 7
    )
    with pytest.raises(ValueError, match="export_id=1, export_id=2"):
        reports.financial_totals(spark, target)
    with pytest.raises(FileNotFoundError, match="payments|returns"):
        reports.financial_totals(spark, f"{target}/export_id=2")


def test_reload_overwrites_previous_load(spark, tmp_path, target):
    warehouse.load_warehouse(
        spark,
        write_export(tmp_path / "first", categories=[f"1,Old,{T}", f"2,Gone,{T}"]),
        target,
    )
    warehouse.load_warehouse(spark, write_export(tmp_path / "second"), target)
    assert as_tuples(Shop.read(spark, target).categories.select("category_name")) == [
        ("Tea",)
    ]
    assert as_tuples(reports.kpi_monthly(spark, target)) == [
        (date(2025, 2, 1), 2, 0, 0, 7, 3.5)
    ]


def test_reload_overwrites_only_complete_exports(spark, tmp_path, target):
    for export_id in (1, 2):
        write_export(tmp_path / "first" / f"export_id={export_id}")
    write_export(
        tmp_path / "second" / "export_id=1",
        categories=["1,New,2025-01-01 00:00:00.123456500+00:00"],
    )
    write_export(tmp_path / "second" / "export_id=2", returns=None)
    for batch in ("first", "second", "second"):
        report_df = warehouse.load_warehouse(spark, str(tmp_path / batch), target)

    assert sorted_tuples(
        report_df.where("export_id = 2").groupBy("outcome").count()
    ) == [("missing", 1), ("skipped", 7)]
    reloaded_shop = Shop.read(spark, f"{target}/export_id=1")
    assert as_tuples(reloaded_shop.categories) == [
        (1, "New", at("2025-01-01 00:00:00.123457"))
    ]
    assert (
        reports.financial_totals(spark, f"{target}/export_id=2").first().net_revenue
        == 7
    )
    assert (2, "payments", 20) in as_tuples(Target(spark, target).read("kept_tables"))
    assert spark.table("v_order_net_revenue").count() == 4


def test_restore_counts_embedded_newlines_and_quarantines_malformed_records(
    spark, tmp_path, target
):
    categories = [f'5,"a\r\n6,b,{T}\nc",{T}', f'x,"d\ne",{T}', "3,,"]
    source = write_export(tmp_path / "in", categories=categories, returns=[])
    report_df = warehouse.warehouse_restore(spark, source, target)
    assert {("categories", 2, 1, 2, 1, 5), ("returns", 0, 0, 0, 0, 1)} < set(
        as_tuples(report_df)
    )
    assert as_tuples(
        Target(spark, target).read("malformed").select("line_no", "line_text")
    ) == [(5, categories[1])]


def test_persisted_view_reflects_replaced_table_in_new_session(
    spark, source_of, target
):
    source = source_of(
        orders=rows("order_id status", (1, "cancelled")),
        payments=rows(
            "payment_id order_id status paid_amount",
            (1, 1, "captured", 5),
            (2, 1, "captured", 2),
        ),
        order_changes=rows(
            "change_id op order_id status updated_at",
            (1, "update", 1, "completed", "2025-01-01"),
        ),
    )
    catalog_entries = set(
        as_tuples(warehouse.build_warehouse_catalog(spark, source, target))
    )
    assert {
        ("orders", "table", 1, None),
        ("v_order_net_revenue", "view", 2, 7),
    } < catalog_entries

    reopened_target = Target(spark.newSession(), target)
    payment_files = reopened_target.read("payments").inputFiles()
    catalog.replace_tables(
        reopened_target, orders=reopened_target.read("orders").limit(0)
    )
    assert len(catalog.open_catalog(reopened_target)) == 9
    assert reopened_target.spark.table("v_order_net_revenue").count() == 0
    assert reopened_target.spark.table("payments").inputFiles() == payment_files


def test_quarantine_cascades_from_rejected_customer_to_dependent_rows(
    spark, tmp_path, target
):
    duplicate_customer = f"2,Bo,a@shop.example,Southam,{T},{T}"
    source = write_export(
        tmp_path / "in", customers=[EXPORT["customers"][0], duplicate_customer]
    )
    warehouse.load_warehouse_with_quarantine(spark, source, target)
    quarantine_df = Target(spark, target).read("quarantine")
    assert sorted_tuples(
        quarantine_df.select("file_name", "line_no", "reason", "rule")
    ) == [
        ("customers.csv", 3, "duplicate", "unique:email"),
        ("order_items.csv", 3, "orphaned", "parent:order_id"),
        ("orders.csv", 3, "orphaned", "parent:customer_id"),
        ("payments.csv", 3, "orphaned", "parent:order_id"),
        ("return_items.csv", 2, "orphaned", "parent:order_item_id"),
        ("returns.csv", 2, "orphaned", "parent:order_id"),
    ]
    assert as_tuples(
        quarantine_df.where("table_name = 'customers'").select("line_text")
    ) == [(duplicate_customer,)]
    assert reports.financial_totals(spark, target).first().net_revenue == 6


def test_rejected_rows_match_row_by_row_insert_validation(spark, typical):
    shop = Shop.read(spark, typical)
    valid_rows: dict[str, dict[int, dict]] = {name: {} for name in TABLES}
    expected = []
    for name, table in TABLES.items():
        seen_keys = set()
        for row in sorted(
            shop[name].distinct().toArrow().to_pylist(), key=lambda row: row[table.key]
        ):
            unique_keys = {(column, row[column]) for column in table.unique}
            if (
                any(
                    value is None
                    for column, value in row.items()
                    if column != "provider_txn_id"
                )
                or any(
                    isinstance(value, Decimal) and value < 0 for value in row.values()
                )
                or any(
                    row[column] not in values
                    for column, values in table.value_lists.items()
                )
                or row.get("quantity", 1) < 1
                or (
                    name == "order_items"
                    and row["discount_amount"] > row["quantity"] * row["unit_price"]
                )
            ):
                expected.append((name, row[table.key], "invalid"))
                continue
            if unique_keys & seen_keys:
                expected.append((name, row[table.key], "duplicate"))
            elif any(
                row[column] not in valid_rows[parent]
                for column, parent in table.parents.items()
            ):
                expected.append((name, row[table.key], "orphaned"))
            elif (
                name == "returns"
                and valid_rows["orders"][row["order_id"]]["status"] != "completed"
            ):
                expected.append((name, row[table.key], "refused"))
            else:
                valid_rows[name][row[table.key]] = row
            seen_keys |= unique_keys
    assert sorted_tuples(
        warehouse.rejected_rows(spark, typical).drop("rule")
    ) == sorted(expected)


@pytest.fixture
def machine_in_utc(spark):
    """Set the JVM time zone to UTC so Derby preserves all timestamps. The Spark session keeps its zone with DST."""
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("UTC"))
    yield
    time_zone_cls.setDefault(original_zone)
