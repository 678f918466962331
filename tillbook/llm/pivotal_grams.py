"""Find word pairs at edit distance 1 using pivotal prefix filtering (Deng, Li and Feng, 2014).

Bigrams are ranked by ascending frequency. A word's *prefix* is its three rarest bigrams, and its *pivots* are two
non-overlapping prefix bigrams, so a single edit leaves one pivot intact. In a matching pair, the word whose prefix ends
with the rarer bigram has an intact pivot in the other word's prefix, so joining pivots to prefixes misses no pair.

A position filter narrows the join. An edit after the first pivot preserves that pivot's offset from the start, and any
other edit preserves the second pivot's offset from the end. The posting list for one bigram and position still holds a
fixed fraction of the vocabulary, so it is partitioned, without losing matches, by characters the edit cannot have
changed: those between that end of the word and the bigram, plus one half of the rest.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.functions.text import edit_distance, may_be_within_edits
from tillbook.llm.tasks import Columns, map_batches, stored, arrow_to_strings
from tillbook.llm.words import code_points, mix64, concat_ranges
from tillbook.sources.workspace import discard, transfer_ownership

GRAM_SIZE = 2
NUM_PIVOTS = 2
PREFIX_SIZE = GRAM_SIZE + 1
MIN_LENGTH = PREFIX_SIZE + GRAM_SIZE - 1
# Repeats of a bigram are ranked left to right, and an edit can add two. The prefix is therefore extended by up to
# four more repeats of its last bigram, enough to include the fifth occurrence.
MAX_PREFIX_LENGTH = PREFIX_SIZE + PREFIX_SIZE - 1 + GRAM_SIZE

# Bigrams are counted in hash buckets to bound the broadcast table's size. Colliding bigrams are ranked as repeats.
NUM_BUCKETS = 2**18


class BigramBatch(NamedTuple):
    """Flattened bigrams for a batch of words. The bigrams of word `i` start at offset `firsts[i]`."""

    cells: np.ndarray
    positions: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray


def find_one_edit_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return one row (`word`, `n`, `other`, `other_n`) per word pair at Levenshtein distance 1, in code points.

    `vocabulary` must be materialized, with distinct `word` values of at least `MIN_LENGTH` code points and a numeric
    column `n` that is passed through. The result is materialized and can be released with `discard`.
    """
    signatures = _with_prefixes(vocabulary)
    pivots = signatures.selectExpr(
        "*",
        "stack(2, true, first_pivot, false, second_pivot) AS (from_start, position)",
    )
    pivots = pivots.selectExpr(
        "*", "explode(sequence(length(word) - 1, length(word) + 1)) AS size"
    )
    prefixes = signatures.selectExpr(
        "*", "explode(prefix) AS position", "length(word) AS size"
    )
    prefixes = prefixes.selectExpr("*", "explode(array(true, false)) AS from_start")

    candidates = _listed(pivots).join(
        _listed(prefixes).toDF("list", "other", "other_n", "other_last"), "list"
    )
    order_condition = "last < other_last OR last = other_last AND word < other"
    filtered = candidates.where(
        f"({order_condition}) AND {may_be_within_edits('word', 'other', 1)}"
    )
    pairs = stored(filtered.select("word", "n", "other", "other_n").distinct())
    discard(signatures)
    return transfer_ownership(
        pairs, pairs.where(f"{edit_distance('word', 'other', 1)} = 1")
    )


def extract_bigrams(words: Sequence[str]) -> BigramBatch:
    counts = np.fromiter(map(len, words), np.int64, len(words)) - 1
    offsets = np.cumsum(counts) - counts
    word_indices = np.repeat(np.arange(len(words)), counts)
    codes = code_points("".join(words)).astype(np.uint64)
    char_indices = np.arange(len(word_indices)) + word_indices
    buckets = mix64(codes[char_indices] << 21 | codes[char_indices + 1]) % NUM_BUCKETS
    return BigramBatch(
        buckets.astype(np.int64),
        concat_ranges(np.zeros_like(counts), counts),
        word_indices,
        offsets,
    )


def choose_pivots(
    positions: np.ndarray, weights: np.ndarray, num_pivots: int = NUM_PIVOTS
) -> np.ndarray:
    """For each row, return the ascending positions of `num_pivots` non-overlapping bigrams with minimum total weight.

    Uses dynamic programming: the best selection ending at a bigram extends the best shorter one that ends before it.
    """
    may_follow = positions[:, :, None] - positions[:, None, :] >= GRAM_SIZE
    min_costs, predecessors = weights, []
    for _ in range(num_pivots - 1):
        predecessor_costs = np.where(may_follow, min_costs[:, None, :], np.inf)
        predecessors.append(predecessor_costs.argmin(axis=2))
        min_costs = weights + predecessor_costs.min(axis=2)
    pivot_indices = [min_costs.argmin(axis=1, keepdims=True)]
    for predecessor in reversed(predecessors):
        pivot_indices.insert(
            0, np.take_along_axis(predecessor, pivot_indices[0], axis=1)
        )
    return np.take_along_axis(positions, np.hstack(pivot_indices), axis=1)


def _with_prefixes(vocabulary: DataFrame) -> DataFrame:
    """Add each word's `prefix` positions, its two pivot positions and the rank of its `last` prefix bigram."""
    counts = _count_bigrams(vocabulary)
    stats_broadcast = vocabulary.sparkSession.sparkContext.broadcast(
        (counts, np.argsort(np.argsort(counts, kind="stable")))
    )

    def select_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {"word": batch["word"], "n": batch["n"]} | _compute_prefixes(
                extract_bigrams(arrow_to_strings(batch["word"])), *stats_broadcast.value
            )

    schema = "word string, n long, last int, prefix array<int>, first_pivot int, second_pivot int"
    signatures = stored(map_batches(vocabulary, select_pivots, schema))
    stats_broadcast.unpersist()
    return signatures


def _count_bigrams(vocabulary: DataFrame) -> np.ndarray:
    def count_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(NUM_BUCKETS, np.int64)
        for batch in batches:
            np.add.at(counts, extract_bigrams(arrow_to_strings(batch["word"])).cells, 1)
        yield {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_batches(
        vocabulary.select("word"), count_by_bucket, "cell long, n long"
    )
    buckets, totals = partial_counts.groupBy("cell").sum("n").toArrow().columns
    counts = np.zeros(NUM_BUCKETS, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts


def _compute_prefixes(
    grams: BigramBatch, counts: np.ndarray, ranks: np.ndarray
) -> Columns:
    order = np.argsort(grams.owners * NUM_BUCKETS + ranks[grams.cells], kind="stable")
    buckets = grams.cells[order]
    positions = grams.positions[order]
    rank_in_word = grams.positions
    rarest = grams.firsts[:, None] + np.arange(PREFIX_SIZE)
    last_rank = ranks[buckets[rarest[:, -1]]]
    in_prefix = (rank_in_word < MAX_PREFIX_LENGTH) & (
        ranks[buckets] <= last_rank[grams.owners]
    )
    offsets = np.cumulative_sum(
        np.bincount(grams.owners[in_prefix]), include_initial=True
    )
    first_pivot, second_pivot = choose_pivots(
        positions[rarest], counts[buckets[rarest]]
    ).T
    prefix = pa.ListArray.from_arrays(offsets, positions[in_prefix].astype(np.int32))
    return {
        "last": last_rank,
        "prefix": prefix,
        "first_pivot": first_pivot,
        "second_pivot": second_pivot,
    }


def _listed(grams: DataFrame) -> DataFrame:
    """Emit two join keys (`list`) per bigram, scoped by `position`, direction (`from_start`) and word length (`size`)."""
    anchored = grams.selectExpr(
        "*",
        "if(from_start, word, reverse(word)) AS letters",
        f"if(from_start, position + {GRAM_SIZE}, length(word) - position) AS reach",
        "int((size - reach) div 2) AS near_half",
    )
    gram = f"substr(letters, reach - {GRAM_SIZE - 1}, {GRAM_SIZE})"
    leading_chars = f"left(letters, reach - {GRAM_SIZE})"
    halves = (
        "substr(letters, reach + 1, near_half)",
        "right(letters, size - reach - near_half)",
    )
    join_keys = (
        f"xxhash64({gram}, from_start, reach, size, {leading_chars}, {side}, {half})"
        for side, half in enumerate(halves)
    )
    return anchored.selectExpr(
        f"explode(array({', '.join(join_keys)})) AS list", "word", "n", "last"
    )
