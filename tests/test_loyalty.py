"""Tests that loyalty statements match a sequentially computed running balance."""

import random

import pytest

from tests.comparison import sorted_tuples
from tests.shops import rows
from tillbook.distributed.frames import create_small_df
from tillbook.operators.loyalty import build_statements
from tillbook.plans import customers


@pytest.mark.usefixtures("many_partitions")
def test_running_balance_is_floored_at_zero_across_partitions(spark):
    rng = random.Random(1)
    entries = [
        (max(rng.randint(-20, 9), 1), time, "any", time, rng.randint(-11, 10))
        for time in range(3000)
    ]
    expected, state = [], {}
    for customer_id, *_, delta in entries:
        entry_no, opening_balance = state.get(customer_id, (0, 0))
        state[customer_id] = entry_no + 1, max(opening_balance + delta, 0)
        expected.append(
            (customer_id, *state[customer_id], state[customer_id][1] - opening_balance)
        )
    df = create_small_df(
        spark,
        entries,
        "customer_id BIGINT, entry_at INT, kind STRING, source_id INT, worth BIGINT",
    )
    assert sorted_tuples(
        build_statements(df).select("customer_id", "entry_no", "balance", "points")
    ) == sorted(expected)


def test_statement_matches_hand_computed_example(spark, source_of):
    day1, day2 = "2025-01-01", "2025-01-02"
    payments = [(9, 1, "captured", 10.99, day2)] * 2 + [
        (2, 1, "failed", 5, day1),
        (3, 1, "authorized", 0.99, day1),
    ]
    payments += [
        (4, 2, "captured", 7, day1),
        (5, 1, "captured", 7, None),
        (6, 1, "authorized", 3, "2025-02-01"),
    ]
    refunds = [(3, 1, 4, day1), (1, 1, 6, day2), (2, 1, 6, day2)]
    source = source_of(
        orders=rows(
            "order_id customer_id status", (1, 404, "completed"), (2, 404, "cancelled")
        ),
        payments=rows("payment_id order_id status paid_amount paid_at", *payments),
        returns=rows("return_id order_id refund_amount return_date", *refunds),
    )
    assert sorted_tuples(
        customers.loyalty_points_ledger(spark, source).drop("customer_id", "entry_at")
    ) == [
        (1, "refund", 3, 0, 0),
        (2, "earn", 9, 10, 10),
        (3, "refund", 1, -6, 4),
        (4, "refund", 2, -4, 0),
        (5, "earn", 6, 3, 3),
    ]
