"""Incremental sessionization of orders, where a late order can extend or merge sessions of any age.

Sessions are stored in a counter table. Each batch adds its new sessions and retracts the ones they replace in a single
release. The table is partitioned by session end time, and a batch reads only the sessions that end no earlier than its
first order minus the session gap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.frames import union_by_name
from tillbook.functions import exprs
from tillbook.functions.dates import epoch_day, add_seconds
from tillbook.operators.sessions import (
    GAP_MINUTES,
    SESSION_COLUMNS,
    TOTALS,
    merge_sessions,
    order_sessions,
)
from tillbook.sources.releases import Target
from tillbook.sources.workspace import discard, materialize
from tillbook.streaming.keyed_table import KeyedTable
from tillbook.streaming.runner import run

DAYS_PER_PARTITION = 91

_SESSION_KEY = ("last_order_at", "customer_id", "first_order_at")


def read_sessions(target: Target, before: int | None = None) -> DataFrame:
    """Return the sessions, optionally as of the start of batch `before`. Safe to read while the stream is running."""
    return (
        _sessions_table(target)
        .read(before=before)
        .where("order_count > 0")
        .selectExpr(*SESSION_COLUMNS)
    )


def maintain_sessions(
    orders: DataFrame,
    target: Target,
    gap_minutes: int = GAP_MINUTES,
    every: str | None = None,
) -> DataFrame:
    """Maintain `order_sessions` from a possibly unordered stream. Blocks like `runner.run` and returns the table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_sessions = materialize(order_sessions(batch_df, gap_minutes))
        stored_sessions = (
            read_sessions(target, batch_id)
            if target.latest(before=batch_id)
            else new_sessions.limit(0)
        )
        merge_candidates = materialize(
            _find_sessions_within_gap(stored_sessions, new_sessions, gap_minutes)
        )
        retractions = merge_candidates.selectExpr(
            *_SESSION_KEY, *(f"-{name} AS {name}" for name in TOTALS)
        )
        deltas = union_by_name(
            [
                merge_sessions(
                    union_by_name([new_sessions, merge_candidates]), gap_minutes
                ),
                retractions,
            ]
        )
        net_deltas = deltas.groupBy(*_SESSION_KEY).agg(
            *exprs(*(f"sum({name}) AS {name}" for name in TOTALS))
        )
        _sessions_table(target).upsert(net_deltas.where("order_count <> 0"), batch_id)
        discard(new_sessions, merge_candidates)

    run(
        orders.selectExpr("customer_id", "order_date", "status", "order_total"),
        target,
        process_batch,
        "append",
        every,
    )
    return read_sessions(target)


def _sessions_table(target: Target) -> KeyedTable:
    return KeyedTable(
        target,
        _SESSION_KEY,
        part=f"{epoch_day('last_order_at')} div {DAYS_PER_PARTITION}",
        summed=TOTALS,
    )


def _find_sessions_within_gap(
    stored_sessions: DataFrame, new_sessions: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the stored sessions within `gap_minutes` of the time range spanned by the same customer's new sessions."""
    lower_bound = add_seconds("min(first_order_at)", f"{-60 * gap_minutes:d}L")
    upper_bound = add_seconds("max(last_order_at)", f"{60 * gap_minutes:d}L")
    earliest_micros = new_sessions.selectExpr(f"unix_micros({lower_bound})").first()[0]
    if earliest_micros is None:
        return stored_sessions.limit(0)
    time_ranges = new_sessions.groupBy(F.expr("customer_id AS buyer")).agg(
        *exprs(f"{lower_bound} AS since", f"{upper_bound} AS until")
    )
    join_condition = F.expr(
        "customer_id = buyer AND last_order_at >= since AND first_order_at <= until"
    )
    return stored_sessions.where(
        f"last_order_at >= timestamp_micros({earliest_micros}L)"
    ).join(time_ranges, join_condition, "left_semi")
