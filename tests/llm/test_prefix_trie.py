"""Test the trie against a brute-force enumeration of conversation prefixes. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable

import pyarrow.parquet as pq
import pytest

from tests.comparison import as_tuples, sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    sort_nulls_last,
    with_conflicting_columns,
)
from tillbook.llm import jobs, turn_paths
from tillbook.llm import prefix_trie as tries
from tillbook.llm.prefix_trie import build_prefix_trie
from tillbook.llm.trie_shards import Skeleton

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def group_by_conversation(rows: Iterable[tuple]) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def brute_force_trie(conversations: dict[int, tuple]) -> list[tuple]:
    conv_ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in conv_ids_by_prefix if node)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for node, conv_ids in conv_ids_by_prefix.items():
        word_count = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_tokens[node[:depth]] += (len(conv_ids) - 1) * word_count

    def build_row(node: tuple, conv_ids: list[int]) -> tuple:
        terminal_ids = [
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == node
        ]
        parent_conv_id = conv_ids_by_prefix[node[:-1]][0] if node else None
        digest = hashlib.sha256(",".join(terminal_ids).encode()).hexdigest()
        return (
            conv_ids[0],
            len(node),
            parent_conv_id,
            len(conv_ids),
            child_counts[node],
            leaf_counts[node],
            saved_tokens[node],
            digest,
            len(terminal_ids),
        )

    return sort_nulls_last(build_row(*item) for item in conv_ids_by_prefix.items())


def make_conversation_rows(num_conversations: int, longest: int = 5) -> list[tuple]:
    """Generate conversations from a small set of turns. A third of the conversations are identical."""
    rng = random.Random(num_conversations)
    turns = [
        ("user", "hello there"),
        ("assistant", "hello there"),
        ("user", "one two three"),
        ("user", ""),
    ]
    conv_ids = rng.sample(range(-50, 5 * num_conversations), num_conversations)
    paths = (
        turns[:3] if index % 3 == 0 else rng.choices(turns, k=rng.randint(1, longest))
        for index in range(num_conversations)
    )
    return [
        (conv_id, 2 * position, *turn)
        for conv_id, path in zip(conv_ids, paths)
        for position, turn in enumerate(path)
    ]


@pytest.mark.parametrize(
    ("partitions", "skeleton_nodes"),
    [(1, 10**6), (8, 10**6), (60, 10**6), (12, 24)],
    ids=["one shard", "some shards", "a shard for every few", "splitters cut short"],
)
def test_sharded_trie_matches_brute_force(
    spark, configure, monkeypatch, partitions, skeleton_nodes
):
    configure(
        {
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    monkeypatch.setattr(tries, "MAX_SKELETON_NODES", skeleton_nodes)
    rows = make_conversation_rows(400)
    assert sorted_tuples(
        build_prefix_trie(documents(spark, rows, TURN_SCHEMA))
    ) == brute_force_trie(group_by_conversation(rows))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("band_turns", [2, 3])
def test_segments_of_long_conversations_merge_into_one_trie(
    spark, monkeypatch, band_turns
):
    monkeypatch.setattr(turn_paths, "BAND_TURNS", band_turns)
    rows = make_conversation_rows(900, longest=10)
    assert sorted_tuples(
        build_prefix_trie(documents(spark, rows, TURN_SCHEMA))
    ) == brute_force_trie(group_by_conversation(rows))


def test_heavily_duplicated_conversation_does_not_skew_shards(spark):
    segments_df = turn_paths.build_segments(
        documents(spark, make_conversation_rows(3000), TURN_SCHEMA), None
    )
    skeleton = Skeleton(tries._sample_splitters(segments_df))
    shard_sizes = Counter(
        skeleton.shard_of(*row)
        for row in as_tuples(segments_df.select("path", "conv_id"))
    )
    assert len(shard_sizes) == 8 and max(shard_sizes.values()) < 3000 / 5


def test_long_conversations_are_split_into_bounded_segments(spark):
    turns_df = spark.range(60_000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "string(id div 2) text"
    )
    trie_df = build_prefix_trie(turns_df.where("turn > 1"))
    assert trie_df.selectExpr(
        "count(*)", "max(saved_tokens)", "min(n_convs)"
    ).first() == (30_000, 29_999, 2)
    assert (
        turn_paths.build_segments(turns_df, None)
        .selectExpr("max(size(words))")
        .first()[0]
        == turn_paths.BAND_TURNS
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10MB"])
def test_conversations_ending_near_segment_boundary_share_nodes(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    lengths = [turn_paths.BAND_TURNS + offset for offset in (1, -1, 0, -2, 0, -1)]
    rows = [
        (conv_id, -turn, "user", f"say {n - turn}")
        for conv_id, n in enumerate(lengths)
        for turn in range(n)
    ]
    assert sorted_tuples(
        build_prefix_trie(documents(spark, rows, TURN_SCHEMA))
    ) == brute_force_trie(group_by_conversation(rows))


def test_handles_edge_case_rows(spark):
    rows = [
        *(
            (1, None, "user", "first"),
            (1, 0, None, None),
            (1, 0, "user", "b"),
            *[(1, 0, "user", "a")] * 2,
        ),
        *((2, -5, "user", "first"), (2, 7, "", ""), (2, 8, "user", "a b \x1c\tc")),
        *((3, 0, "ab", "c"), (4, 0, "a", "bc"), (None, 0, "user", "nobody's")),
        *(
            (2**63 - 1, 0, "user", LONG_TEXT),
            (-(2**63), 0, "user", LONG_TEXT),
            (10, 0, "user", f"{LONG_TEXT}!"),
        ),
    ]
    turns_df = with_conflicting_columns(documents(spark, rows, TURN_SCHEMA)).selectExpr(
        "*", "1 AS depth", "2 AS path", "3 AS words"
    )
    conv_ids_df = with_conflicting_columns(
        documents(spark, [(9,), (9,), (100,), (1,), (None,)], "conv_id INT")
    )
    assert sorted_tuples(build_prefix_trie(turns_df, conv_ids_df)) == brute_force_trie(
        group_by_conversation(rows) | {9: (), 100: ()}
    )


def test_empty_input_returns_no_rows_and_empty_conversations_return_root(spark):
    empty_df = documents(spark, [], TURN_SCHEMA)
    assert build_prefix_trie(empty_df).collect() == []
    assert as_tuples(
        build_prefix_trie(empty_df, spark.range(20).toDF("conv_id"))
    ) == brute_force_trie(dict.fromkeys(range(20), ()))


def test_sample_conversations_can_be_reconstructed_from_trie(spark, typical):
    table = pq.read_table(
        f"{typical}/conversations.parquet", columns=["conv_id", "turn", "role", "text"]
    )
    conversations = group_by_conversation(as_tuples(table))
    trie_df = jobs.conversation_trie(spark, typical)
    assert sorted_tuples(trie_df.drop("role", "text")) == brute_force_trie(
        conversations
    )
    nodes = {(node.conv_id, node.depth): node for node in trie_df.collect()}

    def reconstruct_turns(node) -> tuple:
        return (
            (
                *reconstruct_turns(nodes[node.parent_conv_id, node.depth - 1]),
                (node.role, node.text),
            )
            if node.depth
            else ()
        )

    assert {
        reconstruct_turns(node): node.n_ends for node in nodes.values() if node.n_ends
    } == Counter(conversations.values())
