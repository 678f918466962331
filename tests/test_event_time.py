"""Tests for event-time streaming state: daily close, order lifecycle timeouts and session merging."""

from datetime import date, timedelta

from tests.comparison import as_tuples, sorted_tuples
from tests.shops import at, append_extract_files, rows
from tests.traffic import count_shuffled_rows
from tillbook import Shop, Target
from tillbook.distributed.frames import union_by_name
from tillbook.operators.sessions import order_sessions
from tillbook.plans import streams
from tillbook.streaming import arrivals, closing, lifecycles

ORDER_COLUMNS = "order_id order_date created_at status order_total"


def test_state_stays_bounded_over_two_years_without_losing_orders(
    spark, source_of, target, monkeypatch
):
    monkeypatch.setattr(arrivals, "REPLAY_BATCHES", 8)
    dates = [at("2024-01-01") + timedelta(hours=6 * i) for i in range(4 * 731)]
    delays = [timedelta(days=30 * (i % 10 == 0)) for i in range(len(dates))]
    orders = [
        (-i, dates[i], dates[i] + delays[i], "completed", 1) for i in range(len(dates))
    ]
    result_df = streams.stream_daily_close(
        spark, source_of(orders=rows(ORDER_COLUMNS, *sorted(orders))), target
    )
    totals_df = result_df.selectExpr(
        "closed_orders + late_orders AS orders", "closed_sales + late_sales AS sales"
    )
    assert as_tuples(totals_df.groupBy("orders", "sales").count()) == [(4, 4, 731)]
    assert result_df.selectExpr("sum(late_orders)").first()[0] == sum(map(bool, delays))

    store = Target(spark, target)
    state_sizes = [
        release.read(closing.OPEN_DAYS).selectExpr("count(*) AS days")
        for release in store.history()
    ]
    assert (
        len(state_sizes) >= 8
        and union_by_name(state_sizes).selectExpr("max(days)").first()[0] == 3
    )
    assert store.read(closing.OPEN_DAYS).isEmpty()
    assert store.read_appended(closing.CLOSED_DAYS).selectExpr(
        "count(*)", "count(DISTINCT day)"
    ).first() == (731, 731)


def test_closed_days_are_immutable(spark, tmp_path, target):
    def run_batch(*orders: tuple, **options) -> list[tuple]:
        source = append_extract_files(
            tmp_path / "in",
            **{"orders": rows(ORDER_COLUMNS, *orders)} if orders else {},
        )
        streams.stream_daily_close(spark, source, target, **options)
        return sorted_tuples(Target(spark, target).read_appended(closing.CLOSED_DAYS))

    event_time = "2025-03-01 23:59"
    before_close = "2025-03-03 23:59:59.999999"
    close_time = "2025-03-04"
    assert (
        run_batch(
            (1, event_time, before_close, "completed", 1),
            (2, "2030-01-01", event_time, "completed", 2),
        )
        == []
    )
    closed_days = [(date(2025, 3, 1), 2, 1)]
    assert (
        run_batch(
            (3, event_time, close_time, "completed", 4),
            (4, event_time, before_close, "cancelled", 8),
        )
        == closed_days
    )
    assert (
        run_batch(
            (5, event_time, event_time, "completed", 16),
            (6, None, event_time, None, 32),
            (7, close_time, None, None, 64),
        )
        == closed_days
    )
    closed_days.append((date(2030, 1, 1), 1, 2))
    assert (
        run_batch(input_ended=True)
        == run_batch((8, "2030-01-01", close_time, "completed", None), input_ended=True)
        == closed_days
    )
    corrections_df = (
        Target(spark, target)
        .read_appended(closing.CORRECTIONS)
        .select("order_id", "sales", "reason")
    )
    assert sorted_tuples(corrections_df) == [
        (3, 4, "late"),
        (5, 16, "overtaken"),
        (6, 0, "no_date"),
        (7, 0, "not_recorded"),
        (8, 0, "overtaken"),
    ]


def test_far_future_timestamp_does_not_close_days_or_fire_timers(spark, tmp_path):
    daily_store, lifecycle_store = (
        Target(spark, str(tmp_path / name)) for name in ("days", "lives")
    )

    def run_batch(*orders: tuple) -> None:
        source = append_extract_files(
            tmp_path / "in",
            orders=rows(ORDER_COLUMNS, *orders),
            payments=[],
            returns=[],
        )
        streams.stream_daily_close(spark, source, daily_store.path)
        streams.stream_order_lifecycle(spark, source, lifecycle_store.path)

    today = "2025-03-01"
    run_batch(
        (1, today, today, "completed", 1), (2, today, "2205-03-01", "completed", 2)
    )
    run_batch((3, today, today, "completed", 4))
    assert as_tuples(daily_store.read(closing.OPEN_DAYS)) == [(date(2025, 3, 1), 2, 5)]
    assert as_tuples(
        daily_store.read_appended(closing.CORRECTIONS).select("order_id", "reason")
    ) == [(2, "late")]
    assert (
        lifecycles.finished_orders(lifecycle_store).isEmpty()
        and lifecycles.waiting_orders(lifecycle_store).count() == 3
    )


def test_timeouts_finalize_orders_and_late_events_correct_them(spark, tmp_path, target):
    def run_batch(
        now: str,
        orders: list[tuple] = (),
        payments: list[tuple] = (),
        returns: list[tuple] = (),
    ) -> list[dict]:
        captured_payments = [(*row, "captured", now) for row in payments]
        source = append_extract_files(
            tmp_path / "in",
            orders=rows(
                "order_id order_date status created_at",
                *((*row, now) for row in orders),
            ),
            payments=rows(
                "payment_id order_id paid_at status created_at", *captured_payments
            ),
            returns=rows(
                "return_id order_id return_date created_at",
                *((*row, now) for row in returns),
            ),
        )
        streams.stream_order_lifecycle(spark, source, target)
        dfs = (
            read(Target(spark, target))
            for read in (lifecycles.finished_orders, lifecycles.waiting_orders)
        )
        return [dict(as_tuples(df.select("order_id", "state"))) for df in dfs]

    day = "2025-03-01"
    initial_orders = [
        (1, day, "cancelled"),
        (2, day, "completed"),
        (3, day, "completed"),
        (4, day, "completed"),
    ]
    finished, waiting = run_batch(
        day, initial_orders, payments=[(1, 2, "2025-03-02"), (2, 5, "2025-03-03")]
    )
    assert (finished, waiting) == (
        {1: "not_completed"},
        {2: "kept", 3: "unpaid", 4: "unpaid"},
    )

    finished, waiting = run_batch(
        "2025-03-03", [(5, "2025-03-03", "completed")], returns=[(1, 4, "2025-03-02")]
    )
    assert (finished, waiting) == (
        {1: "not_completed", 3: "unpaid", 4: "unpaid"},
        {2: "kept", 5: "kept"},
    )

    finished, waiting = run_batch("2025-03-21", payments=[(3, 3, day), (4, 4, day)])
    assert (finished, waiting) == (
        {1: "not_completed", 4: "returned"},
        {2: "kept", 3: "kept", 5: "kept"},
    )

    finished, waiting = run_batch(
        "2025-06-01",
        returns=[(2, 2, "2025-03-21"), (3, 3, "2025-03-21 00:00:00.000001")],
    )
    assert (finished, waiting) == (
        {1: "not_completed", 2: "returned", 3: "kept", 4: "returned", 5: "kept"},
        {},
    )


def test_late_order_merges_two_stored_sessions(spark, tmp_path, target):
    def at_minute(offset: float):
        return at("1969-12-31 23:00") + timedelta(minutes=offset)

    def run_batch(*minute_offsets: float) -> list[tuple]:
        orders = [
            (int(1000 * offset), 7, at_minute(offset), "completed", 1)
            for offset in minute_offsets
        ]
        source = append_extract_files(
            tmp_path / "in",
            orders=rows("order_id customer_id order_date status order_total", *orders),
        )
        streamed_sessions = sorted_tuples(
            streams.stream_order_sessions(spark, source, target)
        )
        assert streamed_sessions == sorted_tuples(
            order_sessions(Shop.read(spark, source).orders)
        )
        return [(start, end, count) for _, start, end, count, *_ in streamed_sessions]

    isolated_session = (at_minute(150.001), at_minute(150.001), 1)
    assert run_batch(10, 40, 80, 110, 120, 150.001) == [
        (at_minute(10), at_minute(40), 2),
        (at_minute(80), at_minute(120), 3),
        isolated_session,
    ]
    assert run_batch(70) == [(at_minute(10), at_minute(120), 6), isolated_session]
    assert run_batch(11) == [(at_minute(10), at_minute(120), 7), isolated_session]


def test_guest_account_orders_are_aggregated_before_shuffle(spark):
    orders_df = spark.range(1_000_000).selectExpr(
        "1L AS customer_id",
        "timestamp_seconds(id) AS order_date",
        "'completed' AS status",
        "1.00 AS order_total",
    )
    sessions_df = order_sessions(orders_df)
    assert count_shuffled_rows(sessions_df) < 1500
    assert as_tuples(sessions_df.select("order_count", "completed_total")) == [
        (1_000_000, 1_000_000)
    ]
