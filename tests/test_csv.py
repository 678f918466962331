"""Test CSV parsing, line numbering and export round trips. Records are synthetic and often deliberately malformed."""

import random
import re
from datetime import UTC, datetime
from decimal import Decimal
from itertools import accumulate, product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.comparison import as_tuples, sorted_tuples
from tests.shops import at, rows
from tests.traffic import count_shuffled_rows
from tillbook import Shop, Target
from tillbook.distributed import joins
from tillbook.distributed.frames import create_small_df, union_by_name
from tillbook.plans import streams, warehouse
from tillbook.schema import CATEGORIES, RETURN_ITEMS, TABLES
from tillbook.sources import csv_files, csv_records
from tillbook.sources.csv_multiline import assemble_multiline_records
from tillbook.sources.csv_records import (
    ROUND_TIMES_SETTING,
    Exports,
    MalformedCsvError,
    parse,
)
from tillbook.sources.csv_tables import read_csv, write_csv


def parse_lines(spark, table, lines) -> list[tuple]:
    lines_df = create_small_df(spark, [(line,) for line in lines], "line_text STRING")
    return as_tuples(parse(lines_df, table).drop("line_text"))


def read_staged_lines(exports: Exports, table_names=("categories",)) -> list[tuple]:
    with exports.staged(table_names, keep_text=True) as staged:
        return sorted_tuples(
            union_by_name(staged.values()).select(
                "export_id", "file_name", "line_no", "line_text"
            )
        )


def test_parses_well_formed_records(spark):
    expected = {
        '1,"Lamps, 12"" shades",2024-03-09 17:05:00+07:00': (
            1,
            'Lamps, 12" shades',
            at("2024-03-09 10:05"),
        ),
        '"-2", padded ,2024-02-29 23:00:00.5-03:30': (
            -2,
            " padded ",
            at("2024-03-01 02:30:00.5"),
        ),
        '007,"",': (7, "", None),
        ",,": (None, None, None),
        '3,"' + 'x""' * 50_000 + '",': (3, 'x"' * 50_000, None),
    }
    assert parse_lines(spark, CATEGORIES, expected) == [
        (*values, None, None) for values in expected.values()
    ]


def test_amounts_are_rounded_half_up_before_overflow_check(spark):
    amounts = [
        "2.005",
        "-2.005",
        "-0.004",
        "999999999999.994",
        "999999999999.995",
        "0." + "9" * 60,
    ]
    actual = [
        row[4]
        for row in parse_lines(
            spark, RETURN_ITEMS, [f"1,1,1,1,{amount}" for amount in amounts]
        )
    ]
    assert actual == [
        Decimal("2.01"),
        Decimal("-2.01"),
        0,
        Decimal("999999999999.99"),
        None,
        1,
    ]


def test_nanosecond_timestamps_are_malformed_unless_rounding_is_enabled(
    spark, configure
):
    lines = [
        f"1,Tea,2024-12-31 23:59:59{fraction}+00:00"
        for fraction in (".999999500", ".123456499", ".5", "")
    ]
    assert [row[-2] for row in parse_lines(spark, CATEGORIES, lines)] == [
        "type",
        "type",
        None,
        None,
    ]
    configure({ROUND_TIMES_SETTING: "true"})
    assert [row[2] for row in parse_lines(spark, CATEGORIES, lines)] == [
        at("2025-01-01"),
        at("2024-12-31 23:59:59.123456"),
        at("2024-12-31 23:59:59.5"),
        at("2024-12-31 23:59:59"),
    ]


def test_malformed_records_report_first_error(spark):
    expected = {
        "": ("shape", None),
        "1,Tea": ("shape", None),
        "x,Tea,,": ("shape", None),
        '1,"Tea,': ("shape", None),
        '1,Te"a,': ("shape", None),
        '1,"Tea"s,': ("shape", None),
        "category_id,category_name,created_at": ("type", "category_id"),
        '"",Tea,': ("type", "category_id"),
        " 1,Tea,": ("type", "category_id"),
        "+1,Tea,": ("type", "category_id"),
        "١,Tea,": ("type", "category_id"),
        "9223372036854775808,Tea,": ("type", "category_id"),
        "1,Tea,2025-02-29 00:00:00+00:00": ("type", "created_at"),
        "1,Tea,2025-01-01 24:00:00+00:00": ("type", "created_at"),
        "1,Tea,2025-01-01 00:00:00": ("type", "created_at"),
    }
    assert [row[-2:] for row in parse_lines(spark, CATEGORIES, expected)] == list(
        expected.values()
    )


def test_wide_records_report_first_invalid_column(spark):
    lines = ["x,,,,,x,,,,,x", "1,,,,,x,,,,,x", "1,,,,,2,,,,,x", "1,,,,,2,,,,,"]
    actual = [row[-1] for row in parse_lines(spark, TABLES["orders"], lines)]
    assert actual == ["order_id", "shipping_fee", "updated_at", None]


@pytest.mark.parametrize("round_times", [False, True])
def test_parser_codegen_stays_below_jit_method_size_limit(spark, capsys, round_times):
    for table in TABLES.values():
        parse(
            spark.range(1).selectExpr("string(id) AS line_text"), table, round_times
        ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert len(method_sizes) == len(TABLES) and max(map(int, method_sizes)) < 8000


def test_path_without_export_id_yields_null_without_cast_failure(spark):
    paths_df = create_small_df(
        spark,
        [("file:/shop/orders.csv",), ("file:/shop/export_id=7/orders.csv",)],
        "path STRING",
    )
    assert as_tuples(
        paths_df.selectExpr(csv_records._EXPORT_ID_EXPR.replace("try_cast", "cast"))
    ) == [(None,), (7,)]


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_line_numbers_are_preserved_across_input_splits(
    spark, configure, tmp_path, newline
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    lines = [
        "header",
        *(
            f"{n},{'x' * (700 if n == 40 else n % 9)}," if n % 50 else ""
            for n in range(2, 300)
        ),
    ]
    (tmp_path / "categories.csv").write_text(newline.join(lines) + newline, newline="")
    actual = read_staged_lines(Exports.from_files(spark, str(tmp_path)))
    assert actual == [
        (1, "categories.csv", n, line) for n, line in enumerate(lines, start=1) if n > 1
    ]


def test_records_are_unchanged_when_split_count_exceeds_broadcast_limit(
    spark, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(csv_records, "MAX_LISTED_HEADERS", 2)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    parts = [[f"{n},Tea," for n in range(size)] for size in (40, 0, 1, 25)]
    (tmp_path / "categories.csv").mkdir()
    for part_no, records in enumerate(parts):
        (tmp_path / "categories.csv" / f"part-{part_no}.csv").write_text(
            "\n".join(["header", *records, ""])
        )
    exports = Exports.from_files(spark, str(tmp_path))
    records = [record for part in parts for record in part]
    assert [row[2:] for row in read_staged_lines(exports)] == list(
        enumerate(records, start=2)
    )
    with exports.staged(["categories"], keep_text=True, numbered=False) as staged:
        lines_df = staged["categories"].select("line_text")
        assert count_shuffled_rows(lines_df) > 0 and sorted_tuples(lines_df) == sorted(
            zip(records)
        )


def test_unpacking_archive_into_part_files_preserves_lines(spark, messy, tmp_path):
    archive_df = Shop.read(spark, messy).csv_lines.where("export_id < 3")
    exports_dir = str(tmp_path / "exports")
    csv_files.unpack(archive_df, exports_dir, lines_per_part=25)
    expected_df = archive_df.where("line_no > 1 AND endswith(file_name, '.csv')")
    assert read_staged_lines(
        Exports.from_files(spark, exports_dir), TABLES
    ) == sorted_tuples(expected_df)


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_multiline_records_are_reassembled_across_input_splits(
    spark, configure, tmp_path, newline
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    rng = random.Random(7)
    fragments = ["a", ",", '""', "\n", "\r\n", "\r", "\n7,Tea,\n"]
    names = [
        '"' + "".join(rng.choices(fragments, k=rng.randrange(6))) + '"'
        for _ in range(300)
    ]
    names += ['12" stray', '"closed" early"', "plain", '"' + "line\n" * 400 + '"']
    rng.shuffle(names)
    records = [
        *(f"{n},{name}," for n, name in enumerate(names)),
        '9,"never closed',
        "10,Tea,",
    ]
    (tmp_path / "categories.csv").write_text(
        newline.join(["header", *records, ""]), newline=""
    )
    exports = Exports.from_files(spark, str(tmp_path), multiline=True)
    line_numbers = accumulate((record.count("\n") + 1 for record in records), initial=2)
    assert [row[2:] for row in read_staged_lines(exports)] == list(
        zip(line_numbers, records)
    )
    assert (
        warehouse.load_csv(
            spark, str(tmp_path), table="categories", multiline=True
        ).count()
        == len(records) - 4
    )


def test_only_part_files_with_multiline_records_are_shuffled(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    single_line_records = [f'{n},"Tea, ""{n}""",' for n in range(1000)]
    parts = [
        single_line_records,
        ["1,Tea,", '2,"two\nlines",', "3,Maps,"],
        single_line_records[:7],
    ]
    csv_dir = tmp_path / "categories.csv"
    csv_dir.mkdir()
    for part_no, records in enumerate(parts):
        (csv_dir / f"part-{part_no}.csv").write_text(
            "\n".join(["header", *records, ""])
        )
    records = [record for part in parts for record in part]
    line_numbers = accumulate((record.count("\n") + 1 for record in records), initial=2)
    exports = Exports.from_files(spark, str(tmp_path), multiline=True)
    assert [row[2:] for row in read_staged_lines(exports)] == list(
        zip(line_numbers, records)
    )

    lines_df = csv_files.read_text_lines(spark.read, str(csv_dir)).selectExpr(
        "*", "monotonically_increasing_id() AS serial"
    )
    assert 0 < count_shuffled_rows(assemble_multiline_records(lines_df)) < 30
    assert (
        count_shuffled_rows(
            assemble_multiline_records(
                lines_df.where("NOT endswith(path, 'part-1.csv')")
            )
        )
        == 0
    )


def test_all_readers_treat_archived_line_as_single_untrimmed_record(
    spark, source_of, tmp_path
):
    ts = "2025-01-01 00:00:00"
    edge_cases = [
        f"1,1,1,1,1,0,{ts}+19:00",
        f"2,1,1,1,1,0,{ts}+00:00\r",
        f'3,1,1,1,"1\n",0,{ts}+00:00',
        "\uffffn",
    ]
    files = dict.fromkeys(TABLES, []) | {
        "categories": [f'1,"two\r\nlines \uffffr",{ts}-99:59'],
        "order_items": edge_cases,
    }
    lines = [
        (1, f"{name}.csv", *line)
        for name, body in files.items()
        for line in enumerate(["header", *body], start=1)
    ]
    source = source_of(csv_lines=rows("export_id file_name line_no line_text", *lines))
    batch_target, stream_target, report_target = (
        Target(spark, str(tmp_path / name)) for name in "abc"
    )
    valid = [(1, 1, 1, 1, 1, 1, 0, at("2024-12-31 05:00"))]
    malformed = list(enumerate(edge_cases, start=2))[1:]

    assert (
        as_tuples(
            warehouse.load_csv(spark, source, batch_target.path, table="order_items")
        )
        == valid
    )
    assert (
        as_tuples(streams.stream_csv_ingest(spark, source, stream_target.path)) == valid
    )
    for rejected_df in (
        batch_target.read("malformed"),
        warehouse.csv_reject_report(spark, source),
    ):
        assert sorted_tuples(rejected_df.select("line_no", "line_text")) == malformed
    assert (
        sorted(
            row.line_text for row in stream_target.read_appended("quarantine").collect()
        )
        == edge_cases[1:]
    )
    category = (1, 1, "two\r\nlines \uffffr", at("2025-01-05 03:59"))
    assert as_tuples(warehouse.load_csv(spark, source, table="categories")) == [
        category
    ]

    strict_df = (
        warehouse.load_warehouse(spark, source)
        .where("records > 0")
        .select("records", "outcome")
    )
    assert sorted_tuples(strict_df) == [(1, "loaded"), (4, "failed")]
    permissive_df = (
        warehouse.load_warehouse_with_quarantine(spark, source)
        .where("records > 0")
        .select("records", "malformed")
    )
    assert sorted_tuples(permissive_df) == [(1, 0), (4, 3)]
    warehouse.csv_to_kpi_monthly(spark, source, report_target.path)
    assert as_tuples(
        (report_target / "report").read("left_out").select("table_name", "records")
    ) == [("order_items", 4)]


def test_customers_round_trip_through_export_and_load(spark, large, target):
    warehouse.export_csv(spark, large, target)
    loaded_df = warehouse.load_csv(spark, target, table="customers", strict=True).drop(
        "export_id"
    )
    assert sorted_tuples(loaded_df) == sorted_tuples(Shop.read(spark, large).customers)


def test_malformed_records_are_quarantined_or_fail_strict_load(spark, tmp_path, target):
    (tmp_path / "categories.csv").write_text("header\n1,Tea,\ntwo,Maps,\n")
    with pytest.raises(MalformedCsvError, match="categories.csv, line 3: category_id"):
        warehouse.load_csv(
            spark, str(tmp_path), target, table="categories", strict=True
        )
    assert Target(spark, target).latest() is None

    assert as_tuples(
        warehouse.load_csv(spark, str(tmp_path), target, table="categories")
    ) == [(1, 1, "Tea", None)]
    rejected_df = Target(spark, target).read("malformed")
    assert as_tuples(rejected_df) == [
        (1, "categories.csv", 3, "type", "category_id", "two,Maps,")
    ]


EDGE_CASE_TEXTS = [
    "",
    " ",
    '"',
    '""',
    ",",
    "\n",
    "\r",
    "\r\n",
    " a\r",
    "\\",
    '\\"',
    "null",
    "\\N",
    "#",
    "\0",
    "\ufeff",
]
TIMESTAMPS = st.datetimes(
    datetime(1, 1, 2), datetime(9999, 12, 30), timezones=st.just(UTC)
)
TEXTS = st.text() | st.lists(st.sampled_from(EDGE_CASE_TEXTS), max_size=4).map("".join)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.tuples(st.none() | TEXTS, st.none() | TIMESTAMPS), min_size=40))
@example([(text, None) for text in [*EDGE_CASE_TEXTS, None, "long " * 10_000]])
@example([("".join(chars), None) for chars in product('",\n\r\0 a\\', repeat=4)])
def test_export_round_trip_is_lossless(spark, tmp_path_factory, records):
    expected = [(category_id, *record) for category_id, record in enumerate(records)]
    csv_dir = str(tmp_path_factory.mktemp("export") / "categories.csv")
    write_csv(
        create_small_df(spark, expected, CATEGORIES.schema.toDDL()), CATEGORIES, csv_dir
    )
    assert sorted_tuples(read_csv(spark, CATEGORIES, csv_dir)) == expected


def test_new_export_replaces_previous_export(spark, source_of, target):
    for name in ("Old", "New"):
        source = source_of(categories=rows("category_id category_name", (1, name)))
        warehouse.export_csv(spark, source, target, table="categories")
    csv_dir = Target(spark, target).current().path_of("categories.csv")
    assert as_tuples(read_csv(spark, CATEGORIES, csv_dir)) == [(1, "New", None)]
