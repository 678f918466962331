"""Test that sharding co-locates linked documents while keeping shards balanced."""

import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, product

import numpy as np
import pytest

from tests.comparison import as_tuples, sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_last,
    make_edge_case_documents,
)
from tillbook.llm import jobs
from tillbook.llm.packing import pack
from tillbook.llm.sharding import propagate_labels, compute_move_quotas, with_shards


def assert_balanced_and_contiguous(sharded_df, num_shards: int) -> None:
    assignments = sorted_tuples(sharded_df.select("shard", "slot"))
    assert assignments == sorted(
        (index % num_shards, index // num_shards) for index in range(len(assignments))
    )


def count_shard_rows_by(sharded_df, column: str) -> dict[object, Counter]:
    counts = defaultdict(Counter)
    for value, shard in as_tuples(sharded_df.select(column, "shard")):
        counts[value][shard] += 1
    return counts


@pytest.mark.usefixtures("many_partitions")
def test_groups_are_colocated_regardless_of_input_partitioning(spark):
    docs_df = documents(
        spark,
        [(n, f"group {n % 40}" if n < 200 else f"single {n}") for n in range(603)],
    )
    sharded_df = with_shards(docs_df, ["text"], shards=5)
    assert_balanced_and_contiguous(sharded_df, 5)
    assert all(
        len(shards) == 1 for shards in count_shard_rows_by(sharded_df, "text").values()
    )
    assert sorted_tuples(sharded_df) == sorted_tuples(
        with_shards(docs_df.repartition(7), ["text"], shards=5)
    )


def test_oversized_group_fills_one_shard_and_overflows(spark):
    sharded_df = with_shards(
        documents(spark, [(n, "hot" if n % 3 == 0 else str(n)) for n in range(240)]),
        ["text"],
    )
    assert_balanced_and_contiguous(sharded_df, 8)
    assert max(count_shard_rows_by(sharded_df, "text")["hot"].values()) == 30


def test_hot_key_spans_few_shards_without_splitting_other_groups(spark):
    texts = (
        ["hot"] * 400
        + [f"group {n}" for n in range(40)] * 5
        + [f"single {n}" for n in range(600)]
    )
    sharded_df = with_shards(documents(spark, enumerate(texts)), ["text"])
    assert_balanced_and_contiguous(sharded_df, 8)
    split_groups = {
        text: len(shards)
        for text, shards in count_shard_rows_by(sharded_df, "text").items()
        if len(shards) > 1
    }
    assert split_groups in ({"hot": 3}, {"hot": 4})


def brute_force_min_overflow(sizes: tuple[int, ...], capacities: np.ndarray) -> int:
    """Return the optimal cut by trying every assignment of groups to primary shards.

    The cut is the number of rows that exceed a shard's capacity and must be separated from their group.
    """
    assignments = product(range(len(capacities)), repeat=len(sizes))
    return min(
        np.maximum(
            np.bincount(assignment, sizes, len(capacities)) - capacities, 0
        ).sum()
        for assignment in assignments
    )


def get_balanced_capacities(num_rows: int, num_shards: int) -> np.ndarray:
    return np.bincount(np.arange(num_rows) % num_shards, minlength=num_shards)


@pytest.mark.parametrize(
    ("sizes", "singles", "shards"),
    [
        ((80,) * 6, 320, 8),
        ((3, 3, 2, 2, 2), 0, 2),
        ((9, 4, 4), 1, 3),
        ((3, 3, 3, 3), 0, 3),
    ],
    ids=[
        "large groups that fit",
        "a tight fit",
        "a group beyond a shard",
        "one group too many",
    ],
)
def test_sharding_minimises_overflow(spark, sizes, singles, shards):
    texts = [
        f"group {group_id}"
        for group_id, size in enumerate(sizes + (1,) * singles)
        for _ in range(size)
    ]
    sharded_df = with_shards(documents(spark, enumerate(texts)), ["text"], shards)
    assert_balanced_and_contiguous(sharded_df, shards)
    overflow = sum(
        counts.total() - max(counts.values())
        for counts in count_shard_rows_by(sharded_df, "text").values()
    )
    assert overflow == brute_force_min_overflow(
        sizes, get_balanced_capacities(len(texts), shards)
    )


def test_initial_bin_packing_is_near_optimal_on_small_inputs():
    optimality_gaps = []
    for num_groups, num_singletons, num_shards in product(range(1, 6), (0, 3), (2, 3)):
        for sizes in combinations_with_replacement(range(2, 8), num_groups):
            capacities = get_balanced_capacities(
                sum(sizes) + num_singletons, num_shards
            )
            overflow, runs = pack(Counter(sizes), capacities)
            row_counts, target_shards = zip(*runs)
            assert (
                sum(row_counts) == sum(sizes)
                and (
                    np.bincount(target_shards, row_counts, num_shards) <= capacities
                ).all()
            )
            optimality_gaps.append(
                overflow - brute_force_min_overflow(sizes, capacities)
            )
    assert (
        min(optimality_gaps) == 0
        and max(optimality_gaps) <= 2
        and optimality_gaps.count(0) > 0.95 * len(optimality_gaps)
    )


def test_label_propagation_reduces_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(2)
    edges = [
        (node, node // 12 * 12 + rng.randrange(12))
        for node in range(240)
        for _ in range(3)
    ]
    edges = [(a, b) for a, b in edges if a != b]
    edges_df = documents(
        spark, edges + [(b, a) for a, b in edges], "node BIGINT, neighbour BIGINT"
    )
    round_robin_df = spark.range(240).selectExpr("id AS node", "int(id % 4) AS shard")
    labels_df, loads = propagate_labels(
        edges_df, round_robin_df, np.full(4, 60), max_passes=8
    )
    shard_by_node = dict(as_tuples(labels_df.select("node", "shard")))
    assert list(loads) == list(Counter(shard_by_node.values()).values()) == [60] * 4
    assert (
        sum(shard_by_node[a] != shard_by_node[b] for a, b in edges)
        < sum(a % 4 != b % 4 for a, b in edges) / 2
    )


def test_move_quotas_respect_capacity_and_deny_moves_only_to_full_shards():
    rng = np.random.default_rng(3)
    for _ in range(200):
        requests = rng.integers(0, 9, (5, 5)) * (1 - np.eye(5, dtype=int))
        spare_capacity = rng.integers(0, 4, 5)
        granted = compute_move_quotas(requests, spare_capacity)
        remaining_capacity = spare_capacity + granted.sum(axis=1) - granted.sum(axis=0)
        assert (
            (0 <= granted).all()
            and (granted <= requests).all()
            and (remaining_capacity >= 0).all()
        )
        assert not (remaining_capacity * (requests - granted).sum(axis=0)).any()


def test_handles_edge_case_rows(spark):
    sharded_df = with_shards(
        make_edge_case_documents(spark), ["text", "doc_id"], shards=2
    )
    assert_balanced_and_contiguous(sharded_df, 2)
    assert sorted_tuples(
        sharded_df.select("doc_id", "text", "`with.dot`")
    ) == sort_nulls_last((*row, "extra") for row in EDGE_CASE_ROWS)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sharded_df = with_shards(
        documents(spark, [(n, "same") for n in range(count)]), ["text"]
    )
    assert sorted_tuples(sharded_df.select("shard", "slot")) == [
        (n, 0) for n in range(count)
    ]


def test_shard_plan_colocates_duplicates_in_sample_corpus(spark, typical):
    plan_df = jobs.shard_plan(spark, typical).join(
        jobs.read_table(spark, typical, "documents"), "doc_id", "full"
    )
    assert_balanced_and_contiguous(plan_df, 8)
    assert all(
        len(shards) == 1 for shards in count_shard_rows_by(plan_df, "text").values()
    )
    assert all(
        size == len(text.encode()) + 1
        for size, text in as_tuples(plan_df.select("size", "text"))
    )
