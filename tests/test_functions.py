from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.comparison import as_tuples
from tests.shops import at
from tillbook.distributed.frames import create_small_df
from tillbook.functions.dates import (
    epoch_month_to_date,
    epoch_month,
    add_seconds,
    utc_day,
    utc_month,
)
from tillbook.functions.money import percent, ratio

AMOUNTS = st.decimals(-(10**22), 10**22, places=2) | st.decimals(-3, 3, places=2)


def reference_ratio(
    numerator: Fraction, denominator: Decimal, places: int
) -> Fraction | None:
    if denominator == 0:
        return None
    scaled = numerator / Fraction(denominator) * 10**places
    return Fraction(int(scaled + Fraction(1 if scaled > 0 else -1, 2)), 10**places)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=30))
@example(
    [
        (Decimal("100.00"), Decimal(20001)),
        (Decimal("2.01"), Decimal(2)),
        (Decimal("-2.01"), Decimal(2)),
    ]
)
def test_ratios_are_rounded_once_half_away_from_zero(spark, pairs):
    df = create_small_df(spark, pairs, "n DECIMAL(38, 2), d DECIMAL(38, 2)")
    assert as_tuples(
        df.selectExpr(ratio("n", "d"), ratio("n", "d", places=1), percent("n", "d"))
    ) == [
        (
            reference_ratio(Fraction(n), d, 2),
            reference_ratio(Fraction(n), d, 1),
            reference_ratio(100 * Fraction(n), d, 2),
        )
        for n, d in pairs
    ]


@pytest.mark.parametrize(
    "instant",
    ["2024-02-29 23:59:59.999999", "2025-01-01", "1969-12-31 23:59:59.999999"],
)
def test_days_and_months_use_utc(spark, instant):
    df = create_small_df(spark, [(at(instant),)], "t TIMESTAMP")
    day = date.fromisoformat(instant[:10])
    result_df = df.selectExpr(
        utc_day("t"), utc_month("t"), epoch_month_to_date(epoch_month(utc_day("t")))
    )
    assert as_tuples(result_df) == [(day, day.replace(day=1), day.replace(day=1))]


def test_add_seconds_ignores_dst_and_returns_null_on_overflow(spark):
    df = create_small_df(spark, [(at("2025-03-08 12:00"),)], "t TIMESTAMP")
    result_df = df.selectExpr(
        add_seconds("t", "2 * 86400"), add_seconds("t", "2147483647 * 86400L")
    )
    assert as_tuples(result_df) == [(at("2025-03-10 12:00"), None)]
