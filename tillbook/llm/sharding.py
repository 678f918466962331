"""Sharding by balanced label propagation (Ugander and Backstrom, 2013).

Each group has one seed document, initially assigned to a shard with capacity for the whole group. A group that fits in
no shard is split into chunks with one seed each. All other documents start unassigned.

Each pass joins linked documents to their neighbours' shards and proposes moving each document to the shard with the
most neighbours. Quotas per shard pair accept the highest-gain moves, as far as swaps and spare capacity allow. Unlinked
documents do not affect the edge cut, so they fill the remaining capacity.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.frames import create_small_df, union_by_name
from tillbook.distributed.intervals import interval_join
from tillbook.distributed.joins import skew_join
from tillbook.distributed.ordering import (
    RunningAggregate,
    with_global_row_number,
    select_one_per_group,
    range_partition,
    with_running_aggregates,
)
from tillbook.functions import array_of, exprs
from tillbook.llm.packing import pack
from tillbook.llm.tasks import stored
from tillbook.sources.workspace import discard

# Quotas are computed on the driver, which needs a count for every pair of shards.
MAX_SHARDS = 1024

# Neighbours that move simultaneously can swap shards, so each pass moves only one of three sets: documents that are
# unassigned or attached to a single lower-numbered node, or one of two random halves of the rest.
NUM_PHASES = 3


def with_shards(
    docs: DataFrame, link_by: Sequence[str], shards: int = 8, max_passes: int = 20
) -> DataFrame:
    """Add a `shard` and a consecutive `slot` within it, both zero-based. Shard sizes differ by at most one row.

    Rows that share a non-null value in any `link_by` column form a group, linked as a star graph, and are co-located
    as far as shard capacity allows. Linked rows take a shard's first slots. Every row is assigned, including
    duplicates and regardless of `doc_id`, and ties are broken by hash. Empty input produces empty output.

    Existing `shard` and `slot` columns are replaced, and other columns are preserved. They go through two sorts,
    so pass hashes instead of long texts.
    """
    if not 1 <= shards <= MAX_SHARDS or not link_by:
        raise ValueError(
            f"there must be 1 to {MAX_SHARDS} shards and a column to link by"
        )
    link_keys = array_of(
        f"if(`{name}` IS NULL, NULL, xxhash64({index}, `{name}`))"
        for index, name in enumerate(link_by)
    )
    rows = docs.selectExpr(
        "struct(*) AS row",
        f"{link_keys} AS bonds",
        f"xxhash64(doc_id, {link_keys}) AS place",
    )
    numbered, num_rows = with_global_row_number(rows, ["place"])
    rows = numbered.selectExpr("row", "bonds", "position - 1 AS node")
    capacities = num_rows // shards + (np.arange(shards) < num_rows % shards)

    node_keys = rows.selectExpr("node", "explode(bonds) AS bond").dropna()
    hubs = (
        node_keys.groupBy("bond")
        .agg(*exprs("min(node) AS hub", "count(*) AS size"))
        .where("size > 1")
    )
    members = stored(skew_join(node_keys, hubs, "bond"))
    assignments = _initial_assignments(members, capacities)
    # In the group used for its initial assignment, a row links to its seed. Seeds and all other rows link to the hub.
    centre_expr = "if(seed <> node, seed, hub) AS centre"
    links = (
        members.join(assignments, ["node", "bond"], "left")
        .selectExpr("node", centre_expr)
        .where("node <> centre")
    )
    edges = stored(
        links.selectExpr("stack(2, node, centre, centre, node) AS (node, neighbour)")
    )
    initial_labels = assignments.selectExpr(
        "node", f"if(node = seed, shard, {shards}) AS shard"
    )
    labels, shard_sizes = propagate_labels(
        edges, initial_labels, capacities, max_passes
    )
    rows = rows.join(
        labels.where(f"shard < {shards}").select("node", "shard"), "node", "left"
    )
    result = _with_slots(rows, shard_sizes, capacities)
    discard(numbered, members, assignments, edges, labels)
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    return result.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        "shard",
        "slot",
    )


def propagate_labels(
    edges: DataFrame, labels: DataFrame, capacities: np.ndarray, max_passes: int
) -> tuple[DataFrame, np.ndarray]:
    """Run label propagation and return a materialized table of each `node` and its `shard`, plus the shard sizes.

    `edges` must include both directions, and the initial `labels` must respect the capacities. The label
    `len(capacities)` means unassigned and receives no votes. Stops when no move can be accepted, or after `max_passes`
    passes of moves.
    """
    shards, state = len(capacities), None
    shape = (NUM_PHASES, shards + 1, shards + 1)
    for iteration in range(max_passes + 1):
        previous_state = state
        state = stored(_propose_moves(edges, labels, shards, salt=iteration))
        if previous_state:
            discard(previous_state)
        summary = (
            state.groupBy("turn", "shard", "target")
            .agg(*exprs("count(*)", "sum(gain)"))
            .toArrow()
        )
        *indices, counts, gains = (column.to_numpy() for column in summary.columns)
        requests, mean_gains = np.zeros(shape, np.int64), np.zeros(shape)
        requests[*indices], mean_gains[*indices] = counts, gains / counts
        shard_sizes = requests.sum(axis=(0, 2))[:shards]
        requests[mean_gains == 0] = 0
        quotas = np.array(
            [
                compute_move_quotas(
                    phase_requests, np.append(capacities - shard_sizes, 0)
                )
                for phase_requests in requests
            ]
        )
        if iteration == max_passes or not quotas.any():
            break
        phase = (quotas * mean_gains).sum(axis=(1, 2)).argmax()
        labels = _apply_moves(state, phase, requests[phase], quotas[phase])
    return state, shard_sizes


def compute_move_quotas(requests: np.ndarray, spare_capacity: np.ndarray) -> np.ndarray:
    """Return how many nodes may move from shard `i` to shard `j`, using swaps first and then spare capacity."""
    quotas = np.minimum(requests, requests.T)
    while True:
        available = spare_capacity + quotas.sum(axis=1) - quotas.sum(axis=0)
        pending = requests - quotas
        extra = np.clip(available - (pending.cumsum(axis=0) - pending), 0, pending)
        if not extra.any():
            return quotas
        quotas += extra


def _initial_assignments(members: DataFrame, capacities: np.ndarray) -> DataFrame:
    """Return each linked `node` with its largest group's key (`bond`), its chunk's `seed`, and that seed's `shard`.

    Capacity is allocated from a histogram of group sizes. For n rows there are fewer than sqrt(2n) distinct sizes.
    """
    primary_groups = select_one_per_group(
        members.select("node", "bond", "size"), ["node"], "max", by=["size", "bond"]
    ).drop("size")
    group_sizes = primary_groups.groupBy("bond").agg(F.expr("count(*) AS size"))
    with_sizes = stored(skew_join(primary_groups, group_sizes, "bond"))
    numbered, _ = with_global_row_number(
        with_sizes.selectExpr("*", "-size AS by_size"), ["by_size", "bond", "node"]
    )
    runs = pack(
        {
            size: num_rows // size
            for size, num_rows in with_sizes.groupBy("size").count().collect()
        },
        capacities,
    ).runs
    starts = accumulate((num_rows for num_rows, _ in runs), initial=1)
    intervals = [
        (start, start + num_rows, shard)
        for start, (num_rows, shard) in zip(starts, runs)
    ]
    intervals = create_small_df(
        members.sparkSession, intervals, "start BIGINT, stop BIGINT, shard INT"
    )
    node_shards = interval_join(
        numbered, "position", intervals, "start", "stop"
    ).select("node", "bond", "shard")
    seeds = node_shards.groupBy("bond", "shard").agg(F.expr("min(node) AS seed"))
    assignments = stored(skew_join(node_shards, seeds, ["bond", "shard"]))
    discard(with_sizes, numbered)
    return assignments


def _propose_moves(
    edges: DataFrame, labels: DataFrame, shards: int, salt: int
) -> DataFrame:
    """Return each node's `shard`, the `target` with most neighbours, the `gain` in local edges, and its phase (`turn`)."""
    votes = (
        skew_join(edges, labels.toDF("neighbour", "target"), "neighbour")
        .groupBy("node", "target")
        .agg(*exprs(f"count_if(target < {shards}) AS votes", "min(neighbour) AS first"))
    )
    is_unassigned_or_leaf = f"shard = {shards} OR sum(votes) = 1 AND min(first) < node"
    return (
        votes.join(labels, "node")
        .groupBy("node", "shard")
        .agg(
            *exprs(
                f"max_by(target, struct(votes, target = shard, xxhash64({salt}, node, target))) AS target",
                "max(votes) - sum(if(target = shard, votes, 0)) AS gain",
                f"if({is_unassigned_or_leaf}, 0, 1 + pmod(xxhash64({salt}, node), 2)) AS turn",
            )
        )
    )


def _apply_moves(
    state: DataFrame, phase: int, requests: np.ndarray, quotas: np.ndarray
) -> DataFrame:
    """Apply the moves allowed by `quotas` and return the new labels. Ranking is skipped if every move is accepted."""
    is_candidate = f"turn = {phase} AND gain > 0"
    if np.array_equal(requests, quotas):
        return state.selectExpr("node", f"if({is_candidate}, target, shard) AS shard")
    partition_keys = ["shard", "target"]
    order_by = ["loss", "node"]
    candidates = range_partition(
        state.where(is_candidate).selectExpr("node", *partition_keys, "-gain AS loss"),
        partition_keys,
        order_by,
    )
    shard_pairs = dict(zip(partition_keys, np.nonzero(requests)))
    quotas_df = state.sparkSession.createDataFrame(
        pa.table(shard_pairs | {"quota": quotas[requests > 0]})
    )
    ranked = with_running_aggregates(
        candidates, partition_keys, order_by, ahead=RunningAggregate("sum", "1")
    ).join(F.broadcast(quotas_df), partition_keys)
    updated_labels = ranked.selectExpr(
        "node", "if(ahead < quota, target, shard) AS shard"
    )
    return union_by_name(
        [updated_labels, state.where(f"NOT ({is_candidate})").select("node", "shard")]
    )


def _with_slots(
    df: DataFrame, shard_sizes: np.ndarray, capacities: np.ndarray
) -> DataFrame:
    """Assign slots to rows that have a `shard`, then fill the remaining capacity with ranges of unassigned rows."""

    def to_bigint_array(values: np.ndarray) -> str:
        return array_of(f"{value}L" for value in values)

    numbered, _ = with_global_row_number(
        df.selectExpr("row", f"coalesce(shard, {len(shard_sizes)}) AS queue", "node"),
        ["queue", "node"],
    )
    is_assigned = f"queue < {len(shard_sizes)}"
    run_ends = shard_sizes.sum() + np.cumsum(capacities - shard_sizes)
    shard_expr = f"if({is_assigned}, queue, size(filter({to_bigint_array(run_ends)}, run_end -> run_end < position))) AS shard"
    offset_expr = f"if({is_assigned}, {to_bigint_array(np.cumsum(shard_sizes) - shard_sizes)}, {to_bigint_array(run_ends - capacities)})[shard]"
    return numbered.selectExpr("*", shard_expr).selectExpr(
        "row", "shard", f"position - 1 - {offset_expr} AS slot"
    )
