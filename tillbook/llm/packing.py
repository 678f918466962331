"""Bin packing of row groups into shards, using only a histogram of group sizes."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np


class Packing(NamedTuple):
    """A shard assignment, encoded as `runs` of (row count, shard) over the groups in descending size order.

    `strays` is the number of rows separated from the largest fragment of their group.
    """

    strays: int
    runs: list[tuple[int, int]]


def pack(groups: Mapping[int, int], capacities: np.ndarray) -> Packing:
    """Assign groups to shards, largest first. Split a group only if it fits in no shard, into the fewest fragments.

    Prefer even allocation, which mixes the data best, unless filling shards one at a time separates fewer rows.
    """
    return min(
        (
            _pack_groups(groups, capacities, allocate)
            for allocate in (_allocate_evenly, _allocate_tightly)
        ),
        key=lambda packing: packing.strays,
    )


def _pack_groups(
    groups: Mapping[int, int],
    capacities: np.ndarray,
    allocate: Callable[..., np.ndarray],
) -> Packing:
    room = capacities.copy()
    runs = []
    separated_rows = 0

    def assign_rows(num_rows: int, shard: int) -> None:
        runs.append((int(num_rows), int(shard)))
        room[shard] -= num_rows

    for size, count in sorted(groups.items(), reverse=True):
        num_unsplit = min(count, (room // size).sum())
        allocation = allocate(room, size, num_unsplit)
        for shard in np.flatnonzero(allocation):
            assign_rows(allocation[shard] * size, shard)
        for remaining in [size] * (count - num_unsplit):
            separated_rows += size - room.max()
            while remaining > room.max():
                remaining -= room.max()
                assign_rows(room.max(), room.argmax())
            assign_rows(remaining, np.where(room >= remaining, room, np.inf).argmin())
    return Packing(separated_rows, runs)


def _allocate_evenly(room: np.ndarray, size: int, count: int) -> np.ndarray:
    max_groups = room // size
    allocation = (max_groups * (count / max(max_groups.sum(), 1))).astype(np.int64)
    allocation[
        np.argsort(allocation * size - room, kind="stable")[: count - allocation.sum()]
    ] += 1
    return allocation


def _allocate_tightly(room: np.ndarray, size: int, count: int) -> np.ndarray:
    fullest_first = np.argsort(room, kind="stable")
    allocation = np.zeros_like(room)
    allocation[fullest_first] = np.diff(
        np.minimum(np.cumsum(room[fullest_first] // size), count), prepend=0
    )
    return allocation
