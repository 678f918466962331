"""Near-duplicate candidate generation with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

In each tree a text has a label whose digits come from its MinHashes. Two texts of Jaccard similarity s share the first
d digits with probability s^d. A tree is a prefix trie stored as sorted labels, so each subtree is a contiguous range.
The common prefix lengths of adjacent labels therefore describe the whole trie, at every depth, with one link per text,
and no subtree is ever expanded into all its pairs.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.functions import exprs
from tillbook.llm.graphs import find_connected_components
from tillbook.llm.shingles import hashed_shingles
from tillbook.llm.tasks import (
    Columns,
    make_batch_udf,
    map_batches,
    stored,
    arrow_to_strings,
)
from tillbook.llm.words import mix64
from tillbook.sources.workspace import discard

# A label packs eight one-byte digits into a 64-bit integer. A sketch holds one extra bit from each of 64 MinHashes.
LABEL_DIGITS = 8
SKETCH_BITS = 64

LEAF_COLUMNS = ("tree", "label", "node", "sketch")
LINK_SCHEMA = "a long, b long, depth long, promising boolean"


@dataclass(frozen=True)
class LshForest:
    """An LSH forest with a target `recall` for pairs whose similarity is at least `threshold`."""

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    recall: float = 0.9999

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.trees * LABEL_DIGITS < SKETCH_BITS
            or self.recall_at(1) < self.recall
        ):
            raise ValueError(
                "the threshold must be in (0, 1], with eight or more trees and enough for the recall"
            )

    def recall_at(self, depth: int) -> float:
        """Return the probability that a pair exactly at the threshold shares a prefix of length `depth` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The prefix length that meets the target recall on any corpus, so shorter prefixes can be skipped."""
        return next(
            depth
            for depth in range(LABEL_DIGITS, 0, -1)
            if self.recall_at(depth) >= self.recall
        )

    def sufficient_prefix(self, counts_by_depth: Mapping[int, int]) -> int:
        """Return the longest prefix length, common to all trees, that meets the target recall on this corpus.

        `counts_by_depth` counts the likely matches by their longest common prefix in any tree. If the duplicates are
        highly similar, the search stops at a longer prefix and leaves fewer false positives to verify.
        """
        total = sum(counts_by_depth.values())
        cumulative = 0
        for depth in range(LABEL_DIGITS, self.shortest_prefix, -1):
            cumulative += counts_by_depth.get(depth, 0)
            if (
                cumulative
                and self.recall_at(self.shortest_prefix) * cumulative / total
                >= self.recall
            ):
                return depth
        return self.shortest_prefix

    def sign(self, texts: Sequence[str]) -> list[tuple[np.ndarray, int] | None]:
        """Compute each text's MinHash signature as (labels, sketch), or None if it has no words."""
        hashes, text_indices = hashed_shingles(texts, self.shingle_words)
        starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
        values = hashes.astype(np.uint32) | 1
        multipliers = (
            mix64(np.arange(1, self.trees * LABEL_DIGITS + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        permuted = np.empty_like(values)
        minima = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in multipliers
        ]
        minhashes = mix64(np.stack(minima, axis=1).astype(np.uint64))
        labels = minhashes.astype(np.uint8).view(np.int64)
        sketches = (
            np.packbits(minhashes[:, :SKETCH_BITS] >> 63 == 1, axis=1)
            .view(np.int64)
            .ravel()
        )
        signatures = dict(zip(text_indices[starts].tolist(), zip(labels, sketches)))
        return [signatures.get(index) for index in range(len(texts))]

    def link_neighbours(self, leaves: np.ndarray) -> Columns:
        """Link adjacent leaves with a long enough common prefix. `leaves` holds sorted rows of `LEAF_COLUMNS`."""
        trees, labels, nodes, sketches = leaves.T
        differences = (labels[:-1] ^ labels[1:]).view(np.uint64)
        depths = sum(differences >> shift == 0 for shift in range(0, 64, 8))
        is_linked = (
            (depths >= self.shortest_prefix)
            & (trees[:-1] == trees[1:])
            & (nodes[:-1] != nodes[1:])
        )
        # Each sketch bit differs with probability (1 - s) / 2. Allow four standard deviations above the mean distance.
        mismatch_prob = (1 - self.threshold) / 2
        max_hamming = SKETCH_BITS * mismatch_prob + 4 * np.sqrt(
            SKETCH_BITS * mismatch_prob * (1 - mismatch_prob)
        )
        is_likely_match = (
            np.bitwise_count((sketches[:-1] ^ sketches[1:]).view(np.uint64))
            <= max_hamming
        )
        a, b = np.sort([nodes[:-1][is_linked], nodes[1:][is_linked]], axis=0)
        return {
            "a": a,
            "b": b,
            "depth": depths[is_linked],
            "promising": is_likely_match[is_linked],
        }


def signature(spark: SparkSession, forest: LshForest) -> Column:
    """Return a struct column with the MinHash `labels` and `sketch` of the `text` column."""

    def minhash(texts: pa.Array) -> list:
        return forest.sign(arrow_to_strings(texts))

    return make_batch_udf(spark, minhash, "struct<labels: array<long>, sketch: long>")(
        "text"
    )


def find_candidate_groups(signatures: DataFrame, forest: LshForest) -> DataFrame:
    """Return the `component` of each `node` sharing a subtree with another, given a materialized `signature` column."""
    neighbours = _walk_tries(signatures, forest)
    boundaries = sorted(
        row.leaf
        for row in neighbours.where("leaf IS NOT NULL").select("leaf").collect()
    )
    boundary_links = forest.link_neighbours(
        np.array(boundaries, np.int64).reshape(-1, len(LEAF_COLUMNS) + 1)[:, 1:]
    )
    links = stored(
        neighbours.where("leaf IS NULL")
        .drop("leaf")
        .union(signatures.sparkSession.createDataFrame(pa.table(boundary_links)))
        .groupBy("a", "b", "promising")
        .agg(*exprs("max(depth) AS depth"))
    )
    min_depth = forest.sufficient_prefix(
        dict(links.where("promising").groupBy("depth").count().collect())
    )
    groups = find_connected_components(links.where(f"depth >= {min_depth}"))
    discard(neighbours, links)
    return groups


def _walk_tries(signatures: DataFrame, forest: LshForest) -> DataFrame:
    """Sort the leaves into balanced range partitions, even if subtrees are skewed, and link adjacent leaves in each.

    Each partition also emits its first and last `leaf`, prefixed with a sort index, for linking across partitions.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first = last = np.empty((0, len(LEAF_COLUMNS)), np.int64)
        for batch in batches:
            leaves = np.vstack(
                [last, np.stack([batch[name] for name in LEAF_COLUMNS], axis=1)]
            )
            first = first if len(first) else leaves[:1]
            last = leaves[-1:]
            links = forest.link_neighbours(leaves)
            yield links | {"leaf": [None] * len(links["a"])}
        for sort_index, leaf in enumerate(
            [*first, *last], start=2 * TaskContext.get().partitionId()
        ):
            yield dict.fromkeys(("a", "b", "depth", "promising"), [None]) | {
                "leaf": [[sort_index, *leaf]]
            }

    leaves = signatures.selectExpr(
        "node", "signature.sketch", "posexplode(signature.labels) AS (tree, label)"
    )
    # Break label ties differently in each tree, so that large groups are well connected rather than one long chain.
    salted = leaves.selectExpr(
        "*", "hash(node, tree) AS tie", "spark_partition_id() AS origin"
    )
    ordered = salted.repartitionByRange(
        "tree", "label", "tie", "origin"
    ).sortWithinPartitions("tree", "label", "tie")
    return stored(
        map_batches(
            ordered.select(*LEAF_COLUMNS),
            link_partition,
            f"{LINK_SCHEMA}, leaf array<long>",
        )
    )
