"""Tests for streaming job restarts, failure recovery, and incrementally maintained tables."""

import os
import threading
import time
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import (
    as_tuples,
    assert_same_rows,
    run_reference_sql,
    sorted_tuples,
)
from tests.shops import at, append_extract_files, rows
from tillbook import Target
from tillbook.distributed.frames import create_small_df
from tillbook.plans import jobs, streams
from tillbook.plans.sql import load_statements
from tillbook.schema import TABLES
from tillbook.sources import files
from tillbook.sources.releases import Release
from tillbook.streaming import runner
from tillbook.streaming.arrivals import read_source_stream
from tillbook.streaming.keyed_table import KeyedTable
from tillbook.streaming.reports import WEEKS_PER_PARTITION

STREAMING_JOBS = [
    name for name, job in jobs().items() if job.__module__ == streams.__name__
]


def assert_recovers_from_failure(
    spark, monkeypatch, job_name: str, source: str, target: str, after_publishing: bool
) -> None:
    """Fail the second batch just before or after it is published, then rerun the job and check its result."""
    create_text = files.create_text

    def fail_on_second_batch(session, path: str, text: str) -> None:
        is_second_batch = "/release-0000000001-" in path
        if after_publishing or not is_second_batch:
            create_text(session, path, text)
        if is_second_batch:
            raise OSError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(files, "create_text", fail_on_second_batch)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            jobs()[job_name](spark, source, target)
    assert_same_rows(
        jobs()[job_name](spark, source, target),
        run_reference_sql(load_statements()[job_name], source),
    )


def test_recovers_state_from_rocksdb_on_simulated_cluster(
    spark, monkeypatch, messy, target, tmp_path
):
    monkeypatch.setattr(runner, "runs_in_one_process", lambda session: False)
    assert_recovers_from_failure(
        spark, monkeypatch, "stream_rfm_base", messy, target, after_publishing=False
    )
    assert any(tmp_path.rglob("*.changelog"))
    assert all(
        spark.conf.get(key, None) is None for key in runner.ROCKSDB_STATE_SETTINGS
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_batch_replay_is_idempotent(spark, monkeypatch, messy, target, name):
    assert_recovers_from_failure(
        spark, monkeypatch, name, messy, target, after_publishing=True
    )


def test_recovers_partially_written_batch(spark, monkeypatch, messy, target):
    assert_recovers_from_failure(
        spark, monkeypatch, "stream_return_gate", messy, target, after_publishing=False
    )
    assert as_tuples(
        Target(spark, target).read_appended("accepted").select("verdict").distinct()
    ) == [("accepted",)]


def test_margin_alert_is_raised_then_withdrawn(spark, tmp_path, target):
    item_columns = (
        "order_item_id order_id product_id quantity unit_price discount_amount"
    )
    source = append_extract_files(
        tmp_path,
        categories=rows("category_id category_name", (1, None)),
        products=rows("product_id category_id unit_cost", (1, 1, 9)),
        orders=rows("order_id order_date status", (1, "2025-03-01", "completed")),
        order_items=rows(item_columns, (1, 1, 1, 1, 10, 0)),
    )
    assert as_tuples(streams.stream_margin_alerts(spark, source, target)) == [
        (None, date(2025, 3, 1), 10, 1, 10)
    ]
    append_extract_files(
        tmp_path, order_items=rows(item_columns, (2, 1, 1, 1, "12.50", 0))
    )
    assert as_tuples(streams.stream_margin_alerts(spark, source, target)) == []
    events_df = (
        Target(spark, target).read_appended("alert_events").select("batch_id", "event")
    )
    assert sorted_tuples(events_df) == [(0, "raised"), (1, "withdrawn")]


def test_payments_match_whether_they_arrive_before_or_after_their_order(
    spark, tmp_path, target
):
    order_columns = "order_id order_date status"
    payment_columns = "payment_id order_id status paid_amount paid_at"
    early = (1, 2, "captured", 5, "2025-03-09")
    source = append_extract_files(
        tmp_path,
        orders=rows(order_columns, (1, "2025-03-09", "completed")),
        payments=rows(payment_columns, early),
    )
    result_df = streams.stream_order_payment_match(spark, source, target)
    assert as_tuples(result_df) == [(1, at("2025-03-09"), 0, 0, None, True)]

    at_cutoff = (2, 1, "captured", 7, "2025-03-10")
    after_cutoff = (3, 1, "captured", 9, "2025-03-10 00:00:00.000001")
    append_extract_files(
        tmp_path, orders=rows(order_columns, (2, "2025-03-09", "completed"))
    )
    append_extract_files(
        tmp_path, payments=rows(payment_columns, early, at_cutoff, after_cutoff)
    )
    assert sorted_tuples(streams.stream_order_payment_match(spark, source, target)) == [
        (1, at("2025-03-09"), 1, 7, at("2025-03-10"), False),
        (2, at("2025-03-09"), 1, 5, at("2025-03-09"), False),
    ]


def test_file_arriving_a_year_late_is_processed_and_deduplicated(
    spark, tmp_path, target
):
    payment_columns = "payment_id status paid_amount paid_at"
    payment = (1, "captured", 5, "2025-03-09")
    source = append_extract_files(
        tmp_path, payments=rows(payment_columns, payment, payment)
    )
    streams.stream_payments_daily(spark, source, target)
    processed_files = set(tmp_path.glob("shop_payments.parquet/*"))
    append_extract_files(
        tmp_path,
        payments=rows(payment_columns, payment, (2, "failed", 0, "2025-03-09")),
    )
    (late_file,) = set(tmp_path.glob("shop_payments.parquet/*")) - processed_files
    os.utime(late_file, (0, time.time() - 365 * 86_400))
    assert as_tuples(streams.stream_payments_daily(spark, source, target)) == [
        (date(2025, 3, 9), None, 2, 1, 1, 5, 50)
    ]


def test_resuming_with_different_snapshot_raises(spark, empty, messy, target):
    streams.stream_orders_upsert(spark, empty, target)
    with pytest.raises(ValueError, match="different snapshot"):
        streams.stream_orders_upsert(spark, messy, target)


def test_snapshot_check_detects_same_size_changes_and_ignores_row_order(
    spark, source_of, target
):
    def make_payments_source(*amounts: int) -> str:
        payments = ((amount, "captured", amount, "2025-03-09") for amount in amounts)
        return source_of(
            payments=rows("payment_id status paid_amount paid_at", *payments)
        )

    for amounts in ((5, 7), (7, 5)):
        assert (
            streams.stream_payments_daily(spark, make_payments_source(*amounts), target)
            .first()
            .settled_amount
            == 12
        )
    with pytest.raises(ValueError, match="different snapshot"):
        streams.stream_payments_daily(spark, make_payments_source(500, 7), target)


def test_stream_started_with_one_file_applies_files_per_batch_to_later_files(
    spark, tmp_path, target
):
    source = append_extract_files(tmp_path, returns=rows("return_id", (0,)))
    batch_sizes = []
    stream = read_source_stream(
        source, "returns", Target(spark, target), files_per_batch=5
    )
    for return_id in range(1, 12):
        append_extract_files(tmp_path, returns=rows("return_id", (return_id,)))
    runner.run(
        stream,
        Target(spark, target),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        "append",
    )
    assert batch_sizes == [5, 5, 2]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_empty_landing_folder_returns_empty_table(spark, empty, tmp_path, name):
    for table in (*TABLES, "order_changes"):
        (tmp_path / f"shop_{table}.parquet").mkdir()
    assert_same_rows(
        jobs()[name](spark, str(tmp_path)),
        run_reference_sql(load_statements()[name], empty),
    )


def test_stream_processes_new_files_after_empty_run(spark, tmp_path, target):
    landing = tmp_path / "landing"
    landing.mkdir()
    assert (
        as_tuples(
            streams.stream_csv_ingest(spark, str(landing), target, table="return_items")
        )
        == []
    )
    (landing / "return_items.csv").write_text("header\n1,1,1,1,2.5\n")
    (landing / "categories.csv").write_text("header\n1,Tea,\n")
    assert (
        len(
            as_tuples(
                streams.stream_csv_ingest(
                    spark, str(landing), target, table="return_items"
                )
            )
        )
        == 1
    )
    assert Target(spark, target).read_appended("quarantine").count() == 0


def test_single_week_batch_prunes_unaffected_partitions(
    spark, tmp_path, target, monkeypatch
):
    item_columns = "order_item_id order_id product_id quantity"
    mondays = [date(2025, 1, 6) + timedelta(weeks=week) for week in range(60)]
    source = append_extract_files(
        tmp_path,
        orders=rows(
            "order_id order_date status",
            *((n, str(day), "completed") for n, day in enumerate(mondays)),
        ),
        order_items=rows(item_columns, *((n, n, 1, 1) for n in range(60))),
    )
    streams.stream_trending_products(spark, source, target)
    append_extract_files(tmp_path, order_items=rows(item_columns, (60, 30, 1, 100)))
    original_read, weeks_read = Release.read, set()

    def spy_read(release: Release, name: str, folders=None):
        df = original_read(release, name, folders)
        weeks_read.update(row.week for row in df.collect() if "week" in row)
        return df

    monkeypatch.setattr(Release, "read", spy_read)
    units = dict(
        as_tuples(
            streams.stream_trending_products(spark, source, target).select(
                "window_start", "units"
            )
        )
    )
    assert (
        set(mondays[27:34])
        <= weeks_read
        <= set(mondays[27 - WEEKS_PER_PARTITION : 34 + WEEKS_PER_PARTITION])
    )
    assert [units[day] for day in mondays[:57]] == [4] * 27 + [104] * 4 + [4] * 26


def test_files_are_ingested_on_arrival(spark, tmp_path, target):
    landing = tmp_path / "landing"
    landing.mkdir()
    store = Target(spark, target)
    job_args = (spark, str(landing), target, "100 milliseconds", "return_items")
    ingest_thread = threading.Thread(target=streams.stream_csv_ingest, args=job_args)
    ingest_thread.start()
    try:
        # The synthetic data includes one record with a quantity of 0 and one malformed record.
        for batch_id, records in enumerate(
            ["1,1,1,1,2.5\n2,1,1,0,2.5\n", "oops\n1,1,1,1,2.5\n"]
        ):
            (tmp_path / "upload").write_text(f"header\n{records}")
            (tmp_path / "upload").rename(landing / f"{batch_id}.csv")
            deadline = time.monotonic() + 120
            while len(list(store.history())) <= batch_id:
                assert time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        ingest_thread.join()
    assert [row[1] for row in as_tuples(store.read_appended("return_items"))] == [1, 1]
    assert sorted_tuples(
        store.read_appended("quarantine").select("line_no", "line_text", "rule")
    ) == [
        (2, "oops", "format:shape"),
        (3, "2,1,1,0,2.5", "range:quantity"),
    ]


def test_keyed_table_keeps_latest_versions_after_compaction(spark, target):
    table = KeyedTable(
        Target(spark, target), key=["key"], part="0", rank=["version"], fold_after=2
    )
    batches = [
        [(1, 5, "a"), (2, 1, "b")],
        [(1, 4, "stale")],
        [(3, 1, "c")],
        [(2, 1, "rewritten")],
        [(3, 2, "newer")],
    ]
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.upsert(
            create_small_df(
                spark, batches[batch_id], "key INT, version INT, value STRING"
            ),
            batch_id,
        )
    assert sorted_tuples(table.read()) == [
        (1, 5, "a"),
        (2, 1, "rewritten"),
        (3, 2, "newer"),
    ]
    assert all("release-0000000004" in path for path in table.read().inputFiles())


def test_keyed_table_compacts_and_reads_only_affected_partitions(spark, target):
    table = KeyedTable(
        Target(spark, target),
        key=["key"],
        part="key div 10",
        summed=["total"],
        fold_after=2,
    )
    for batch_id, keys in enumerate([(1, 11, 21), (21,), (21,)]):
        table.upsert(
            create_small_df(spark, [(key, 1) for key in keys], "key INT, total BIGINT"),
            batch_id,
        )
    assert sorted_tuples(table.read()) == [(1, 1), (11, 1), (21, 3)]
    assert sorted("/folded/" in path for path in table.read().inputFiles()) == [
        False,
        False,
        True,
    ]
    assert (
        len(
            table.read(
                matching=create_small_df(spark, [(1,), (21,)], "key INT")
            ).inputFiles()
        )
        == 2
    )
