"""Seed n-grams used to find candidate matches between passages and benchmark items.

There are two kinds of seed: contiguous n-grams, and skip-grams with the same word count and a gap before the last word.
Skip-grams catch copies edited so heavily that no contiguous seed remains. An item too short for either is its own seed.

A frequent seed is not selective on its own. Two nearby seeds form a *pair*, a longer n-gram that is rare by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.words import WordBatch, ngrams

# Allowed distances, in words, between the start positions of the two seeds in a pair.
PAIR_DISTANCES = range(2, 9)
PAIR_KEY = "seed ^ shiftleft(next_seed, 1)"

# A filter has one 64-bit cell per two keys. The cell count is clamped to these powers of two, capping it at 64 MB.
MIN_CELL_BITS, MAX_CELL_BITS = 16, 23
BITS_PER_KEY = 3


@dataclass(frozen=True)
class SeedFilter:
    """A Bloom filter over pre-hashed keys. False positives are possible, but false negatives are not."""

    cells: np.ndarray
    shift: int

    @classmethod
    def of(cls, stored: DataFrame, key: str) -> SeedFilter:
        cell_bits = min(
            max((stored.count() // 2).bit_length(), MIN_CELL_BITS), MAX_CELL_BITS
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {6 * bit}) & 63))"
            for bit in range(BITS_PER_KEY)
        )
        cell_masks = stored.groupBy(
            F.expr(f"shiftrightunsigned({key}, {64 - cell_bits})")
        ).agg(F.expr(f"bit_or({mask_expr})"))
        indices, values = (column.to_numpy() for column in cell_masks.toArrow().columns)
        cells = np.zeros(2**cell_bits, np.uint64)
        cells[indices] = values.view(np.uint64)
        return cls(cells, 64 - cell_bits)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        cells = self.cells.take((keys >> self.shift).view(np.int64))
        candidates = np.flatnonzero((cells >> (keys & 63)).astype(np.uint8) & 1 == 1)
        for bit in range(1, BITS_PER_KEY):
            candidates = candidates[
                cells[candidates] >> (keys[candidates] >> 6 * bit & 63) & 1 == 1
            ]
        return candidates


@dataclass(frozen=True)
class SeedExtractor:
    """Finds a benchmark's seeds in text. `short_lengths` lists the word counts of items shorter than a seed."""

    seed_words: int
    short_lengths: list[int]
    known: SeedFilter

    def hits(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and starting word position of each candidate seed, sorted by position."""
        matches = []
        for hashes, starts in (
            *_ngram_variants(words, self.seed_words),
            *(ngrams(words, length) for length in self.short_lengths),
        ):
            candidates = self.known.passing(hashes)
            matches.append((hashes[candidates], starts[candidates]))
        seeds, positions = map(np.concatenate, zip(*matches))
        order = np.argsort(positions, kind="stable")
        return seeds[order], positions[order]

    def keys(
        self, words: WordBatch, key_filter: SeedFilter
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signed key and start position of each seed or pair that passes `key_filter`, unsorted."""
        seeds, positions = self.hits(words)
        matches = []
        for keys, starts in (
            (seeds, positions),
            *_iter_pair_keys(seeds, positions, words.owners[positions]),
        ):
            candidates = key_filter.passing(keys)
            matches.append((keys[candidates].view(np.int64), starts[candidates]))
        return tuple(map(np.concatenate, zip(*matches)))


def extract_item_seeds(
    words: WordBatch, seed_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word position of every seed in every text."""
    seeds = list(_ngram_variants(words, seed_words))
    lengths = np.diff(words.bounds)
    for length in range(1, seed_words):
        hashes, starts = ngrams(words, length)
        is_full_text = lengths[words.owners[starts]] == length
        seeds.append((hashes[is_full_text], starts[is_full_text]))
    return tuple(map(np.concatenate, zip(*seeds)))


def _ngram_variants(
    words: WordBatch, seed_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (ngrams(words, seed_words, skip) for skip in (0, 1))


def _iter_pair_keys(
    seeds: np.ndarray, positions: np.ndarray, text_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the `PAIR_KEY` and position of hit i paired with hit i + 1, then i + 2, until no pair is in range."""
    indices, offset = np.arange(len(seeds)), 1
    while len(indices := indices[indices + offset < len(seeds)]):
        distances = positions[indices + offset] - positions[indices]
        in_range = (distances < PAIR_DISTANCES.stop) & (
            text_indices[indices + offset] == text_indices[indices]
        )
        paired = indices[in_range & (distances >= PAIR_DISTANCES.start)]
        yield seeds[paired] ^ (seeds[paired + offset] << 1), positions[paired]
        indices, offset = indices[in_range], offset + 1
