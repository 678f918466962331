"""Tests for the interval join (against a brute-force nested loop) and payment failure burst detection."""

import random
import re

import pytest

from tests.comparison import sorted_tuples
from tests.shops import at, rows
from tests.traffic import count_shuffled_rows
from tillbook.distributed.frames import create_small_df
from tillbook.distributed.intervals import interval_join
from tillbook.plans import checks


def test_interval_join_matches_brute_force_across_interval_lengths(spark):
    rng = random.Random(1)
    edge_cases = [None, -(2**63), -1, 0, 15, 16, 2**63 - 1]
    points = edge_cases + [
        rng.randint(-(4**power), 4**power) for power in range(31) for _ in range(10)
    ]
    intervals = [(start, end) for start in edge_cases for end in edge_cases]
    intervals += [
        (start, start + rng.randint(-1, 3 ** rng.randrange(36)))
        for start in points[len(edge_cases) :]
    ]
    intervals += [tuple(rng.sample(points, 2)) for _ in range(100)]
    intervals_df = create_small_df(spark, intervals, "start BIGINT, stop BIGINT")
    joined_df = interval_join(
        create_small_df(spark, zip(points), "at BIGINT"),
        "at",
        intervals_df,
        "start",
        "stop",
    )
    expected = [
        (point, start, end)
        for point in points
        for start, end in intervals
        if None not in (point, start)
        and start <= point
        and (end is None or point < end)
    ]
    assert sorted_tuples(joined_df) == sorted(
        expected, key=lambda row: (*row[:2], row[2] is None, row[2])
    )


def test_interval_join_avoids_nested_loop_and_prunes_points_before_shuffle(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    intervals_df = spark.range(100).selectExpr(
        "id * 5000 AS start", "id * 5000 + 1 + id % 40 AS stop"
    )
    joined_df = interval_join(spark.range(500_000), "id", intervals_df, "start", "stop")
    assert not re.search(
        "NestedLoop|Cartesian",
        joined_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert (
        count_shuffled_rows(joined_df)
        < 3 * joined_df.count()
        == 3 * sum(1 + n % 40 for n in range(100))
    )


@pytest.mark.usefixtures("many_partitions")
def test_bursts_end_at_next_payment_with_same_method_and_may_overlap(spark, source_of):
    def at_minute(minute: int | None):
        return None if minute is None else at(f"2025-03-01 10:{minute:02}")

    card = [
        (1, "failed", 0),
        (2, "captured", 1),
        (4, "failed", 5),
        (3, "failed", 5),
        (3, "failed", 5),
        (5, None, 9),
    ]
    card += [
        (6, "failed", 20),
        (6, "failed", 20),
        (7, "failed", None),
        (8, "Failed", 21),
    ]
    card += [(9, "failed", 30), (10, "failed", 30), (11, "captured", 30)]
    wallet = [(20, "failed", 8), (21, "failed", 40), (22, "failed", 41)]
    by_method = {
        "card": card,
        "wallet": wallet,
        None: [(30, "failed", 1), (31, "failed", 2)],
    }
    payments = [
        (key, method, status, at_minute(m))
        for method, events in by_method.items()
        for key, status, m in events
    ]
    raw_orders = [
        (1, 4, "completed", 1),
        (2, 5, "cancelled", 2),
        (3, 8, None, None),
        (4, 9, "completed", 8),
    ]
    raw_orders += [(5, 59, "completed", 16), (6, None, "completed", 32)]
    orders = [(key, at_minute(m), *rest) for key, m, *rest in raw_orders]
    source = source_of(
        payments=rows("payment_id method status paid_at", *payments),
        orders=rows("order_id order_date status order_total", *orders),
    )
    assert sorted_tuples(checks.payment_failure_bursts(spark, source)) == [
        ("card", 3, at_minute(5), at_minute(9), 2, 2, 1, 2),
        ("card", 9, at_minute(30), at_minute(30), 2, 0, 0, 0),
        ("wallet", 20, at_minute(8), None, 3, 3, 0, 24),
    ]
