"""Track each order through `operators.lifecycle` as its events arrive, with a timeout for each deadline.

State is stored in the `waiting` table, with one row per pending order. The row holds the outcome that applies if no
more events arrive, and its `finished_at` is the timeout timestamp. Each batch re-evaluates the orders it has events for
and fires the timeouts the watermark has passed. Finished orders move from the state to the outcomes table.

Spark's built-in timeouts require its own watermark, which would drop the late events needed to correct an outcome.
Instead, events are partitioned by order id, and each batch re-reads only the history of the orders it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.frames import create_small_df, union_by_name
from tillbook.functions import exprs
from tillbook.operators.lifecycle import FINISHED_BY_DEADLINE, Deadlines, order_outcomes
from tillbook.sources.releases import Release, Target
from tillbook.sources.workspace import discard, materialize
from tillbook.streaming.keyed_table import KeyedTable, id_partition_expr
from tillbook.streaming.runner import null_if_future_expr, run

WAITING, CLOCK = "waiting", "clock"


def finished_orders(target: Target) -> DataFrame:
    """Return the stored outcome of each finished order. Safe to read while the stream is running."""
    return _outcomes_table(target).read().where("state IS NOT NULL")


def waiting_orders(target: Target) -> DataFrame:
    """Return the pending orders, each with the outcome that applies if no more events arrive."""
    return (target / "live").read(WAITING)


def track_order_lifecycles(
    events: DataFrame,
    target: Target,
    deadlines: Deadlines = Deadlines(),
    every: str | None = None,
) -> None:
    """Maintain finished and pending orders from a possibly unordered `order_events` stream. Blocks like `runner.run`.

    A late event overwrites the stored outcome. If it reopens the order, as a payment for an "unpaid" order can, the
    outcome is retracted until the order finishes again. An event with a future `created_at` is processed normally
    but does not advance the watermark.
    """
    events_table = KeyedTable(
        target / "events", key=events.columns, part=id_partition_expr("order_id")
    )
    state_target = target / "live"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = events_table.upsert(batch_df, batch_id)
        prev_release = state_target.latest(before=batch_id)
        history = materialize(
            events_table.read(matching=new_events.selectExpr("order_id"))
        )
        recomputed = materialize(order_outcomes(history, deadlines))
        unchanged = (
            [prev_release.read(WAITING).join(recomputed, "order_id", "left_anti")]
            if prev_release
            else []
        )
        orders = union_by_name([recomputed, *unchanged])
        watermark = _compute_watermark(new_events, prev_release)
        is_pending = (
            FINISHED_BY_DEADLINE
            if watermark is None
            else f"{FINISHED_BY_DEADLINE} AND unix_micros(finished_at) >= {watermark}L"
        )

        tombstones = recomputed.where(is_pending).selectExpr("order_id")
        _outcomes_table(target).upsert(
            union_by_name([orders.where(f"({is_pending}) IS NOT TRUE"), tombstones]),
            batch_id,
        )
        watermark_df = create_small_df(target.spark, [(watermark,)], "micros BIGINT")
        state_target.publish(
            {WAITING: orders.where(is_pending).hint("rebalance"), CLOCK: watermark_df},
            batch_id,
        )
        discard(history, recomputed)

    run(
        events.withColumn("created_at", F.expr(null_if_future_expr("created_at"))),
        target,
        process_batch,
        "append",
        every,
    )


def _outcomes_table(target: Target) -> KeyedTable:
    """Return the outcomes table. A row with a null `state` is a tombstone for the order's previous outcome."""
    return KeyedTable(
        target / "outcomes", key=["order_id"], part=id_partition_expr("order_id")
    )


def _compute_watermark(
    new_events: DataFrame, prev_release: Release | None
) -> int | None:
    """Return the minimum of each stream's latest `created_at` in this batch, or the previous watermark if later.

    A stream that is processing a backlog therefore delays timeouts, while an idle stream does not.
    """
    stream_watermarks = new_events.groupBy("kind").agg(
        *exprs("unix_micros(max(created_at)) AS micros")
    )
    candidates = [
        stream_watermarks.selectExpr("min(micros) AS micros"),
        *([prev_release.read(CLOCK)] if prev_release else []),
    ]
    return union_by_name(candidates).selectExpr("max(micros)").first()[0]
