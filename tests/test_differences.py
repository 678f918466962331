"""Tests for the hash tree diff, checked against `exceptAll`, and for diffs between two warehouses."""

from decimal import Decimal

import pytest

from tests.comparison import sorted_tuples
from tests.shops import rows
from tests.traffic import count_scanned_rows, count_shuffled_rows
from tillbook import Shop, Target
from tillbook.distributed import differences
from tillbook.distributed.differences import diff_row_counts
from tillbook.operators.versions import diff_shops
from tillbook.plans import warehouse
from tillbook.schema import CATEGORIES, TABLES
from tillbook.sources import catalog
from tillbook.sources.workspace import materialize


@pytest.fixture
def levels(monkeypatch) -> list[int]:
    """Record the number of digests shuffled at each level of the hash tree."""
    counts = []

    def count_and_materialize(level_df):
        counts.append(count_shuffled_rows(level_df))
        return materialize(level_df)

    monkeypatch.setattr(differences, "materialize", count_and_materialize)
    return counts


def surplus(diff_df, side: str, other_side: str):
    explode_expr = (
        f"explode(array_repeat(0, int({side}_copies - {other_side}_copies))) AS copy"
    )
    return diff_df.selectExpr("*", explode_expr).drop(
        "old_copies", "new_copies", "copy"
    )


@pytest.mark.parametrize(
    "key",
    [
        "id div 2 - 5000",
        "xxhash64(id)",
        f"CASE id WHEN 1 THEN {2**63 - 1} WHEN 997 THEN NULL ELSE id END",
    ],
    ids=["dense and repeated ids", "scattered ids", "an outlier and a null"],
)
def test_diff_matches_except_all_in_both_directions(spark, monkeypatch, key):
    monkeypatch.setattr(differences, "RANGES_PER_LEVEL", 64)
    df = spark.range(20_000).selectExpr(
        "id", f"{key} AS key", "string(id % 7) AS a", "string(NULL) AS b"
    )
    swapped_df = df.selectExpr(
        "id", "key", "if(id % 997 = 0, b, a) AS a", "if(id % 997 = 0, a, b) AS b"
    )
    old_df = df.where("id <> 12345").union(df.where("id = 77")).drop("id")
    new_df = (
        swapped_df.where("id NOT IN (1, 5001)")
        .union(df.where("id = 78"))
        .drop("id")
        .repartition(5)
    )
    diff_df = materialize(diff_row_counts(old_df, new_df, "key"))
    assert sorted_tuples(surplus(diff_df, "old", "new")) == sorted_tuples(
        old_df.exceptAll(new_df)
    )
    assert sorted_tuples(surplus(diff_df, "new", "old")) == sorted_tuples(
        new_df.exceptAll(old_df)
    )
    assert diff_df.count() < 1000


def test_equal_ranges_are_not_shuffled(spark, monkeypatch, levels):
    monkeypatch.setattr(differences, "RANGES_PER_LEVEL", 512)
    old_df = materialize(spark.range(1_000_000).selectExpr("id", "id % 1000 AS value"))
    new_df = materialize(
        old_df.selectExpr("id", "value + int(id % 200000 = 7) AS value")
    )
    diff_df = diff_row_counts(old_df, new_df, "id").where("old_copies <> new_copies")
    assert (
        count_shuffled_rows(diff_df) < 200 and len(levels) >= 2 and sum(levels) < 5000
    )
    assert diff_df.count() == 10


def test_equal_tables_need_one_level_regardless_of_partitioning(spark, levels):
    df = spark.range(50_000).selectExpr("id", "string(id) AS value")
    assert (
        diff_row_counts(df, df.repartition(7).select("value", "id"), "id").isEmpty()
        and len(levels) == 1
    )


def test_common_rows_count_on_both_sides_for_changed_keys(spark):
    def make_df(*values: str):
        return spark.sql(
            f"SELECT bigint(key) AS key, value FROM VALUES {', '.join(values)} AS rows(key, value)"
        )

    old_df = make_df("(1, 'a')", "(2, 'b')")
    new_df = make_df("(2, 'c')", "(3, 'd')", "(NULL, 'e')")
    common_df = make_df("(1, 'a')", "(3, 'x')", "(3, 'x')", "(NULL, 'y')", "(4, 'z')")
    expected_df = diff_row_counts(
        old_df.union(common_df), new_df.union(common_df), "key"
    ).where("NOT key <=> 4")
    assert sorted_tuples(
        diff_row_counts(old_df, new_df, "key", common_df)
    ) == sorted_tuples(expected_df)


def test_diff_after_append_avoids_full_scan(spark, empty, target, levels):
    def make_categories_df(start: int, end: int):
        return (
            spark.range(start, end)
            .selectExpr("id", "'Tea'", "timestamp(NULL)")
            .toDF(*CATEGORIES.columns)
        )

    store = Target(spark, target)
    catalog.publish_shop(
        Shop.read(spark, empty).replace(categories=make_categories_df(0, 1_000_000)),
        store,
    )
    previous_release = store.current()
    with store.new_release() as release:
        release.write("categories", make_categories_df(999_999, 1_000_001))
        for name in TABLES:
            release.take_over(
                name, previous_release.schemas[name], previous_release.folders[name]
            )
    diff_df = diff_shops(
        Shop.read(spark, target, before=1), Shop.read(spark, f"file:{target}/")
    )
    assert count_scanned_rows(diff_df) < 25_000 and sum(levels) == 0
    assert sorted_tuples(diff_df) == [
        ("categories", 999_999, "changed", 1, 2, ""),
        ("categories", 1_000_000, "added", 0, 1, None),
    ]


def test_exports_of_same_warehouse_share_no_directory(spark, tmp_path, target):
    """Uses synthetic CSV records."""
    for export_id, category_name in ((1, "Tea"), (2, "Maps")):
        export_dir = tmp_path / "csv" / f"export_id={export_id}"
        export_dir.mkdir(parents=True)
        for table in TABLES:
            records = (
                f"1,{category_name},2025-01-01 00:00:00+00:00\n"
                if table == "categories"
                else ""
            )
            (export_dir / f"{table}.csv").write_text(f"header\n{records}")
    warehouse.load_warehouse(spark, str(tmp_path / "csv"), target)
    diff_df = warehouse.warehouse_diff(
        spark, f"{target}/export_id=2", f"{target}/export_id=1"
    )
    assert sorted_tuples(diff_df) == [
        ("categories", 1, "changed", 1, 1, "category_name")
    ]


def test_diff_detects_minimal_changes(spark, source_of):
    def write_snapshot(customers: list[tuple], payments: list[tuple]) -> str:
        payment_rows = rows("payment_id paid_amount paid_at", *payments)
        return source_of(
            customers=rows("customer_id full_name city", *customers),
            payments=payment_rows,
        )

    noon = "2025-01-01 12:00"
    old_path = write_snapshot(
        [(1, "Ann", None), (2, "Bo", "Ely"), (3, "Cé", None), (4, "Di", "Ely")],
        [
            (1, 5, noon),
            (1, 5, noon),
            (2, 5, noon),
            (3, 5, noon),
            (3, 5, noon),
            (4, 5, noon),
            (4, 6, noon),
        ],
    )
    new_path = write_snapshot(
        [(5, None, None), (3, "Cé", None), (2, "Bo", "Ely"), (1, "Ann ", "")],
        [
            (1, 5, noon),
            (2, Decimal("5.01"), f"{noon}:00.000001"),
            *[(3, 5, noon)] * 2,
            (4, 5, noon),
            (4, 6, None),
        ],
    )
    assert sorted_tuples(warehouse.warehouse_diff(spark, new_path, old_path)) == [
        ("customers", 1, "changed", 1, 1, "full_name,city"),
        ("customers", 3, "changed", 1, 1, "full_name"),
        ("customers", 4, "removed", 1, 0, None),
        ("customers", 5, "added", 0, 1, None),
        ("payments", 1, "changed", 2, 1, ""),
        ("payments", 2, "changed", 1, 1, "paid_amount,paid_at"),
        ("payments", 4, "changed", 2, 2, "paid_at"),
    ]


def test_diff_defaults_to_previous_release(spark, typical, target):
    store = Target(spark, target)
    catalog.publish_shop(Shop.read(spark, typical), store)
    removed_id = store.read("orders").first().order_id
    catalog.replace_tables(
        store,
        orders=store.read("orders").where(f"order_id <> {removed_id}").repartition(3),
    )
    assert sorted_tuples(warehouse.warehouse_diff(spark, target)) == [
        ("orders", removed_id, "removed", 1, 0, None)
    ]
    with pytest.raises(ValueError, match="target of their own"):
        warehouse.warehouse_diff(spark, target, target=f"{target}/")
    assert store.current().number == 1
