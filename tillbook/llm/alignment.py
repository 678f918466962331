"""Fuzzy text matching with word-level Smith-Waterman alignment, ignoring case, accents and punctuation.

Scoring tolerates word substitutions, insertions and deletions, as well as reordered sentences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillbook.llm.words import (
    UNSPACED_SCRIPTS,
    WordBatch,
    code_points,
    loose_folding,
    members,
    split_words,
)

MATCH, MISMATCH, GAP, MOVE = 2, -1, -1, -2
# A reordered segment counts only if it scores at least as much as five matching words.
MIN_SEGMENT_SCORE = 5 * MATCH
# Scripts without spaces are aligned by character, with this many characters weighted as one word.
CHARACTERS_PER_WORD = 3
# Sentinel hashes that mask already aligned words so they cannot match again.
USED_IN_ITEM, USED_IN_PASSAGE = 2**62, 2**62 + 1


@dataclass(frozen=True)
class LeakCriteria:
    """Leak detection thresholds. An alignment must reach `min_similarity` times the item's exact-match score.

    `sufficient_words` matching words in one segment always qualify, and fewer than `necessary_words` qualify only if
    they are the entire item. Items with fewer than `shortest_item` words are skipped; increase it if items may be as
    trivial as "yes".
    """

    seed_words: int = 3
    rare_share: float = 0.001
    min_similarity: float = 0.5
    necessary_words: int = 8
    sufficient_words: int = 13
    shortest_item: int = 1

    def scores_needed(self, word_count: int, unspaced_count: int) -> tuple[int, int]:
        """Return an item's single- and multi-segment thresholds. `unspaced_count` of its words are single characters."""
        scale = 1 + (CHARACTERS_PER_WORD - 1) * min(
            unspaced_count / max(word_count, 1), 1
        )
        min_words = min(
            max(self.min_similarity * word_count, scale * self.necessary_words),
            word_count,
        )
        return math.ceil(
            MATCH * min(min_words, scale * self.sufficient_words)
        ), math.ceil(MATCH * min_words)


class Alignment(NamedTuple):
    """A local alignment between part of an item and the passage words from `start` to `end` (exclusive)."""

    score: int
    start: int
    end: int


class TextMatch(NamedTuple):
    """The best match of query index `wanted` in document index `text`. `start` and `end` are code point offsets."""

    text: int
    wanted: int
    score: int
    similarity: float
    start: int
    end: int


@dataclass(frozen=True)
class QueryTexts:
    """The texts to search for, split into words, with their score thresholds."""

    words: WordBatch
    scores_needed: list[tuple[int, int]]

    @classmethod
    def of(cls, texts: Sequence[str], criteria: LeakCriteria) -> QueryTexts:
        words = split_words(texts, loose_folding())
        unspaced_counts = (
            members(UNSPACED_SCRIPTS).take(code_points(text)).sum() for text in texts
        )
        return cls(
            words,
            list(map(criteria.scores_needed, np.diff(words.bounds), unspaced_counts)),
        )

    def copies(
        self, words: WordBatch, positions: np.ndarray, query_indices: np.ndarray
    ) -> list[TextMatch]:
        """Align the passage around each position with its query, and return the best match per document and query."""
        best_matches: dict[tuple[int, int], TextMatch] = {}
        for doc_idx, query_idx, start, end in self._passages(
            words, positions, query_indices
        ):
            query = self.words.hashes[
                self.words.bounds[query_idx] : self.words.bounds[query_idx + 1]
            ]
            best_score = (
                best_matches[doc_idx, query_idx].score
                if (doc_idx, query_idx) in best_matches
                else 0
            )
            thresholds = (
                max(score, best_score + 1) for score in self.scores_needed[query_idx]
            )
            if match := find_match(query, words.hashes[start:end], *thresholds):
                score, match_start, match_end = match
                span = (
                    words.starts[start + match_start],
                    words.ends[start + match_end - 1],
                )
                best_matches[doc_idx, query_idx] = TextMatch(
                    doc_idx, query_idx, score, score / (MATCH * len(query)), *span
                )
        return list(best_matches.values())

    def _passages(
        self, words: WordBatch, positions: np.ndarray, query_indices: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield the document index, query index and padded start and end word offsets of each cluster of positions."""
        if not len(positions):
            return
        order = np.lexsort((positions, query_indices))
        positions = positions[order]
        query_indices = query_indices[order]
        doc_indices = words.owners[positions]
        padding = 2 * np.diff(self.words.bounds)[query_indices]
        is_boundary = (
            (np.diff(query_indices) != 0)
            | (np.diff(doc_indices) != 0)
            | (np.diff(positions) > padding[1:])
        )
        first_hits = np.flatnonzero(np.append(True, is_boundary))
        last_hits = np.flatnonzero(np.append(is_boundary, True))
        starts = np.maximum(
            positions[first_hits] - padding[first_hits],
            words.bounds[doc_indices[first_hits]],
        )
        ends = np.minimum(
            positions[last_hits] + padding[last_hits],
            words.bounds[doc_indices[last_hits] + 1],
        )
        yield from zip(
            doc_indices[first_hits].tolist(),
            query_indices[first_hits].tolist(),
            starts.tolist(),
            ends.tolist(),
        )


def find_match(
    item: np.ndarray, passage: np.ndarray, min_single_score: int, min_total_score: int
) -> tuple[int, int, int] | None:
    """Return (score, start, end) if the best segment reaches `min_single_score` or the total reaches `min_total_score`."""
    if (
        MATCH * sum(map(set(passage.tolist()).__contains__, item.tolist()))
        < min_single_score
    ):
        return None
    if not (
        segments := list(
            iter_local_alignments(
                item, passage, min(min_single_score, MIN_SEGMENT_SCORE)
            )
        )
    ):
        return None
    score = sum(segment.score for segment in segments) + MOVE * (len(segments) - 1)
    if segments[0].score < min_single_score and score < min_total_score:
        return None
    return (
        score,
        min(segment.start for segment in segments),
        max(segment.end for segment in segments),
    )


def iter_local_alignments(
    item: np.ndarray, passage: np.ndarray, min_score: int
) -> Iterator[Alignment]:
    """Yield Smith-Waterman alignments of two word hash sequences, best first, masking the aligned words after each."""
    item, passage = item.copy(), passage.copy()
    while (best_cell := _find_best_cell(item, passage))[0] >= max(min_score, 1):
        score, item_end, end = best_cell
        _, item_length, length = _find_best_cell(
            item[:item_end][::-1], passage[:end][::-1]
        )
        yield Alignment(score, end - length, end)
        item[item_end - item_length : item_end], passage[end - length : end] = (
            USED_IN_ITEM,
            USED_IN_PASSAGE,
        )


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Find the scoring matrix's best cell, row by row. With a linear gap penalty, in-row gaps are a running maximum."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best_cell = (0, 0, 0)
    for index, word in enumerate(item, start=1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
            ),
            0,
        )
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        column = row.argmax()
        if row[column] > best_cell[0]:
            best_cell = int(row[column]), index, int(column)
    return best_cell
