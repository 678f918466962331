"""Apply BPE merges using segment trees.

The ranks of a word's adjacent pairs are the leaves of a min segment tree. Its root is the leftmost pair of lowest rank,
and a merge updates three leaves, so a word of n bytes always takes O(n log n) steps. The trees of short words are
batched into one array and updated with vectorized operations.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillbook.llm.words import concat_ranges

# A node holds `rank << 32 | position`, so that the minimum breaks ties by leftmost position.
POSITION_BITS = 32
NO_MERGE = 1 << 59
# Sentinel for a position that was merged into its predecessor.
EMPTY_SLOT = -1
TREE_WIDTHS = (16, 32)


@dataclass
class MergeTable:
    """BPE merge rules: `ranks` maps each mergeable pair of ids to its rank, and `results[rank]` is the merged id."""

    ranks: dict[tuple[int, int], int]
    results: list[int]

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge each word's leftmost lowest-rank pair until none remain. `offsets` delimits the concatenated words."""
        symbols = symbols.astype(np.int64)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        pending = lengths > 1
        for width in TREE_WIDTHS:
            in_batch = pending & (lengths < width)
            indices = concat_ranges(starts[in_batch], lengths[in_batch])
            mask = np.arange(width) < lengths[in_batch, None]
            rows = np.full(mask.shape, EMPTY_SLOT)
            rows[mask] = symbols[indices]
            self._merge_rows(rows)
            symbols[indices] = rows[mask]
            pending &= ~in_batch
        for start, length in zip(starts[pending], lengths[pending]):
            symbols[start : start + length] = self._merge_word(
                symbols[start : start + length].tolist()
            )
        return symbols[symbols != EMPTY_SLOT]

    def _merge_word(self, symbols: list[int]) -> list[int]:
        """Apply merges to one word of any length. An extra empty slot serves as the sentinel for both ends."""
        size = len(symbols)
        symbols = [*symbols, EMPTY_SLOT]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        tree = [NO_MERGE] * (2 * size + 2)

        def update(position: int) -> None:
            rank = self.ranks.get((symbols[position], symbols[next_pos[position]]))
            node = size + position
            min_value = NO_MERGE if rank is None else rank << POSITION_BITS | position
            while node and tree[node] != min_value:
                tree[node] = min_value
                if tree[node ^ 1] < min_value:
                    min_value = tree[node ^ 1]
                node >>= 1

        for position in range(size - 1):
            update(position)
        while tree[1] != NO_MERGE:
            rank, left = divmod(tree[1], 1 << POSITION_BITS)
            right = next_pos[left]
            symbols[left], symbols[right] = self.results[rank], EMPTY_SLOT
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            update(right)
            if left:
                update(prev_pos[left])
            update(left)
        return symbols[:size]

    def _merge_rows(self, rows: np.ndarray) -> None:
        """Apply merges in place, one word per row. The width must be a power of two and the last column empty."""
        symbols, width = rows.ravel(), rows.shape[1]
        pairs, ranks, results = self._as_arrays
        next_pos, prev_pos = (np.roll(np.arange(rows.size), shift) for shift in (-1, 1))
        trees = np.full((len(rows), 2 * width), NO_MERGE)
        nodes = trees.ravel()

        def set_leaves(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            keys = symbols[positions] << 32 | symbols[next_pos[positions]]
            indices = np.searchsorted(pairs, keys)
            tree = positions // width * 2 * width
            leaf = width + positions % width
            nodes[tree + leaf] = np.where(
                pairs[indices] == keys,
                ranks[indices] << POSITION_BITS | positions,
                NO_MERGE,
            )
            return tree, leaf

        set_leaves(np.flatnonzero(symbols != EMPTY_SLOT))
        level_starts = [width >> height for height in range(1, width.bit_length())]
        for start in level_starts:
            children = trees[:, 2 * start : 4 * start]
            trees[:, start : 2 * start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        while len(roots := trees[trees[:, 1] != NO_MERGE, 1]):
            rank, left = np.divmod(roots, 1 << POSITION_BITS)
            right = next_pos[left]
            symbols[left], symbols[right] = results[rank], EMPTY_SLOT
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            tree, node = set_leaves(np.concatenate([prev_pos[left], left, right]))
            for _ in level_starts:
                node >>= 1
                child = tree + 2 * node
                nodes[tree + node] = np.minimum(nodes[child], nodes[child + 1])

    @cached_property
    def _as_arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lookup arrays: the sorted, packed pairs ending in a max-value sentinel, their ranks, and the merged ids."""
        packed_pairs = sorted(
            (left << 32 | right, rank) for (left, right), rank in self.ranks.items()
        )
        pairs, ranks = np.array([*packed_pairs, (2**63 - 1, 0)]).T.copy()
        return pairs, ranks, np.array(self.results)
