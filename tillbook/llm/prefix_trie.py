"""Build a prefix trie of conversation turns and count the tokens saved by deduplicating shared prefixes.

Conversations are encoded as paths of turn digests and range-partitioned by sampled splitters. The trie of the
splitters, the *skeleton*, is broadcast. One pass over each sorted shard computes its non-skeleton nodes in full and
emits partial aggregates for skeleton nodes, which are then merged. This avoids a pass per depth and handles skew: a
prefix or whole conversation shared by a third of all rows is spread over a third of the shards.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.ordering import (
    SLICE_COLUMN,
    RunningAggregate,
    with_global_row_number,
    range_partition,
    with_running_aggregates,
)
from tillbook.functions import exprs
from tillbook.llm.tasks import Columns, make_batch_udf, map_batches, stored
from tillbook.llm.trie_shards import Node, Segment, Skeleton, Splitter, walk
from tillbook.llm.turn_paths import (
    SYMBOL_BYTES,
    number_turns,
    build_segments,
    with_bases,
    with_first_base,
)
from tillbook.sources.workspace import discard

SUBTREE_TOTALS = ("n_children", "n_leaves", "saved_tokens")
TOTALS = ("n_convs", *SUBTREE_TOTALS, "n_ends")

_NODE_TYPE_OVERRIDES = {"is_base": "boolean", "ends": "string", "ends_sha256": "string"}
NODE_COLUMNS = ", ".join(
    f"{name} {_NODE_TYPE_OVERRIDES.get(name, 'long')}" for name in Node._fields
)

# Approximate maximum turns per shard. Bounds the children and ids buffered until their node is finalized.
TURNS_PER_SHARD = 1_000_000
SAMPLES_PER_SHARD = 30
# Splitters are truncated to this many turns in total to bound the skeleton. This may skew shards but not the results.
MAX_SKELETON_NODES = 1_000_000
NODES_PER_BATCH = 10_000


def build_prefix_trie(turns: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """Return one trie node per distinct conversation prefix in a table of `conv_id`, `turn`, `role` and `text`.

    A node's members are the conversations that start with its prefix. Its key is the smallest member `conv_id` and its
    `depth` (0 for the root). Each row also has `parent_conv_id`, the member count `n_convs` and `n_children`.
    `n_leaves` and `saved_tokens` (words saved by deduplicating shared turns) cover the node's subtree. `n_ends` counts
    the members that end at the node, and `ends_sha256` is the digest of their comma-separated ids in ascending order.

    Turns are ordered by `number_turns` and compared on 128 bits of the SHA-256 of their role and full text. The
    `conv_id`s in `also` are members of the root even if they have no turns. Other columns are ignored, and the result
    is empty if there are no conversations. Conversation length is unbounded.
    """
    segments = build_segments(turns, also)
    is_long = "band > 0 OR is_full"
    trie_segments = with_first_base(segments.where(f"NOT ({is_long})"))
    if not segments.where(is_long).isEmpty():
        trie_segments = union_by_name(
            [
                trie_segments,
                _with_subtree_totals(stored(with_bases(segments.where(is_long)))),
            ]
        )
    nodes = _build_nodes(trie_segments).where("depth = 0 OR NOT is_base")
    discard(segments)
    return nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        *SUBTREE_TOTALS,
        "ends_sha256",
        "n_ends",
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn (null for the root), so each shared turn is stored once."""
    return nodes.join(
        number_turns(turns, "role", "text").drop("symbol"), ["conv_id", "depth"], "left"
    )


def _with_subtree_totals(segments: DataFrame) -> DataFrame:
    """Add the subtree totals contributed by deeper bands to the materialized segments of long conversations.

    A first pass computes each base node's totals within its own band. These are assigned to its smallest member, whose
    path includes all of the base's ancestors, so a reverse running sum per conversation counts them once per ancestor.
    """
    base_totals = (
        _build_nodes(segments.where("base_depth > 0"))
        .where("is_base")
        .select("conv_id", "depth", *SUBTREE_TOTALS)
    )
    segment_ends = segments.selectExpr(
        "*", "if(is_full, base_depth + size(words), NULL) AS depth"
    )
    partitioned = range_partition(
        segment_ends.join(base_totals, ["conv_id", "depth"], "left").fillna(
            0, SUBTREE_TOTALS
        ),
        ["conv_id"],
        ["base_depth"],
    )
    suffix_sums = {
        f"deeper_{name}": RunningAggregate("sum", name, over="after")
        for name in ("n_leaves", "saved_tokens")
    }
    aggregated = with_running_aggregates(
        partitioned, ["conv_id"], ["base_depth"], **suffix_sums
    )
    totals = aggregated.withColumns(
        {agg.value: F.col(agg.value) + F.col(name) for name, agg in suffix_sums.items()}
    )
    result = stored(totals.drop("depth", SLICE_COLUMN, *suffix_sums))
    discard(segments, partitioned)
    return result


def _build_nodes(segments: DataFrame) -> DataFrame:
    """Build all trie nodes along the segments' paths, including base nodes."""
    spark = segments.sparkSession
    skeleton = Skeleton(_sample_splitters(segments))
    skeleton_broadcast = spark.sparkContext.broadcast(skeleton)

    def assign_shards(rows: pa.Array) -> list[int]:
        return [
            skeleton_broadcast.value.shard_of(row["path"], row["conv_id"])
            for row in rows.to_pylist()
        ]

    def walk_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, rows in groupby(_rows(batches), itemgetter(0)):
            nodes = walk(
                (Segment(*row[1:]) for row in rows), skeleton_broadcast.value, shard
            )
            while node_batch := list(islice(nodes, NODES_PER_BATCH)):
                yield dict(zip(Node._fields, zip(*node_batch))) | {
                    "shard": [shard] * len(node_batch)
                }

    shard_col = make_batch_udf(spark, assign_shards, "int")(
        F.struct("path", "conv_id")
    ).alias("shard")
    fields = (
        name if name in segments.columns else f"0L AS {name}"
        for name in Segment._fields
    )
    shards = (
        segments.select(shard_col, *exprs(*fields))
        .fillna(0)
        .repartitionById(len(skeleton.splitters) + 1, "shard")
    )
    sorted_shards = shards.sortWithinPartitions("shard", "path", "conv_id")
    shard_nodes = stored(
        map_batches(sorted_shards, walk_shards, f"{NODE_COLUMNS}, shard int")
    )
    skeleton_broadcast.unpersist()

    skeleton_nodes = stored(
        _merge_partial_nodes(shard_nodes.where("skeleton IS NOT NULL"))
    )
    parents = F.broadcast(
        skeleton_nodes.selectExpr(
            "skeleton AS skeleton_parent", "conv_id AS first_member"
        )
    )
    nodes = union_by_name([shard_nodes.where("skeleton IS NULL"), skeleton_nodes]).join(
        parents, "skeleton_parent", "left"
    )
    return nodes.withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "first_member")
    )


def _sample_splitters(segments: DataFrame) -> list[Splitter]:
    """Select evenly spaced splitters from a sorted sample of segments, weighted by turn count."""
    weight_expr = "size(words) + 1"
    total_weight = segments.selectExpr(f"sum({weight_expr})").first()[0] or 1
    num_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = min(
        max(num_partitions, math.ceil(total_weight / TURNS_PER_SHARD)),
        MAX_SKELETON_NODES,
    )
    sample = segments.where(
        f"pmod(xxhash64(conv_id), {total_weight}L) < ({weight_expr}) * {num_shards * SAMPLES_PER_SHARD}L"
    )
    truncated = sample.selectExpr(
        f"left(path, {MAX_SKELETON_NODES // num_shards * SYMBOL_BYTES}) AS path",
        "conv_id",
    )
    ranked, sample_size = with_global_row_number(truncated, ["path", "conv_id"])
    splitter_rows = (
        ranked.where(f"position % {sample_size // num_shards + 1} = 0")
        .select("path", "conv_id")
        .collect()
    )
    discard(ranked)
    return [Splitter(bytes(path), conv_id) for path, conv_id in splitter_rows]


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge partial skeleton nodes. Digests cannot be combined, so each shard's ids are streamed through one hash."""

    def hash_end_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        digests = {}
        for node_id, rows in groupby(_rows(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for index, (_, end_ids) in enumerate(rows):
                digest.update(f"{',' if index else ''}{end_ids}".encode())
            digests[node_id] = digest.hexdigest()
        yield {"skeleton": list(digests), "ends_sha256": list(digests.values())}

    terminal_nodes = (
        partial_nodes.where("n_ends > 0")
        .repartition("skeleton")
        .sortWithinPartitions("skeleton", "shard")
    )
    digests = map_batches(
        terminal_nodes.select("skeleton", "ends"),
        hash_end_ids,
        "skeleton long, ends_sha256 string",
    )
    aggregations = exprs(
        "min(conv_id) AS conv_id", *(f"sum({name}) AS {name}" for name in TOTALS)
    )
    nodes = partial_nodes.groupBy(
        "skeleton", "skeleton_parent", "depth", "is_base"
    ).agg(*aggregations)
    return nodes.join(digests, "skeleton", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
