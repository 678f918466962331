"""Splitters (shard boundaries) for a sorted table of paths, their trie, and the traversal that builds a shard's nodes.

When sorted by path and id, the members of any node are contiguous. A node can therefore span two shards only if it lies
on the path of a splitter between them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from tillbook.llm.turn_paths import SYMBOL_BYTES

# Virtual root above all base nodes. It is not included in the output.
SKELETON_ROOT = 0


class Splitter(NamedTuple):
    """The lower bound of a shard: a segment's path, or a prefix of it, and its id."""

    path: bytes
    conv_id: int


class Skeleton:
    """A trie of the splitter paths, with integer node ids."""

    def __init__(self, splitters: Iterable[Splitter]):
        self.splitters = sorted(splitters)
        self._children: dict[tuple[int, bytes], int] = {}
        for path, _ in self.splitters:
            node_id = SKELETON_ROOT
            for symbol in split_path(path):
                node_id = self._children.setdefault(
                    (node_id, symbol), len(self._children) + 1
                )

    def shard_of(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))

    def child(self, node_id: int | None, symbol: bytes) -> int | None:
        """Return the id of the child for `symbol`, or None if the path is outside the skeleton."""
        return self._children.get((node_id, symbol))

    def going_on_after(self, shard: int) -> set[int]:
        """Return the ids of the nodes that continue into later shards, i.e. those on the next splitter's path."""
        if shard == len(self.splitters):
            return set()
        node_ids = [SKELETON_ROOT]
        for symbol in split_path(self.splitters[shard].path):
            node_ids.append(self._children[node_ids[-1], symbol])
        return set(node_ids)


class Segment(NamedTuple):
    """A row of a shard. The last three fields are its partial aggregates for the subtree below it, in deeper bands."""

    conv_id: int
    base_depth: int
    path: bytes
    words: Sequence[int]
    is_full: bool
    is_last: bool
    n_children: int
    n_leaves: int
    saved_tokens: int


class Node(NamedTuple):
    """A complete node, or one shard's partial aggregate for the skeleton node with id `skeleton`.

    Partial aggregates sum to the full node, and their `ends`, concatenated in shard order, list the members that end
    there. Children reference a skeleton node by `skeleton_parent`, because no single shard knows its minimum `conv_id`.
    """

    conv_id: int
    depth: int
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    n_ends: int
    is_base: bool
    skeleton: int | None
    ends: str | None
    ends_sha256: str | None
    skeleton_parent: int | None
    parent_conv_id: int | None = None


@dataclass(slots=True)
class _OpenNode:
    """A node on the traversal stack, with running totals for the part of its subtree visited so far."""

    symbol: bytes
    words: int
    depth: int
    skeleton: int | None
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    is_leaf: bool = True
    ends: list[int] = field(default_factory=list)
    waiting_children: list[Node] = field(default_factory=list)

    def add_end(self, segment: Segment) -> None:
        self.n_convs += 1
        self.n_children += segment.n_children
        self.n_leaves += segment.n_leaves
        self.saved_tokens += segment.saved_tokens
        # The last node of a band is a base in the next band, which determines whether it is a leaf.
        self.is_leaf = not segment.is_full
        if segment.is_last:
            self.ends.append(segment.conv_id)


def split_path(path: bytes) -> list[bytes]:
    return [
        path[start : start + SYMBOL_BYTES]
        for start in range(0, len(path), SYMBOL_BYTES)
    ]


def walk(segments: Iterable[Segment], skeleton: Skeleton, shard: int) -> Iterator[Node]:
    """Yield the trie nodes of a shard. `segments` must be sorted."""
    continuing_ids = skeleton.going_on_after(shard)
    stack = [_OpenNode(b"", 0, -1, SKELETON_ROOT, 0)]
    for segment in segments:
        symbols = split_path(segment.path)
        word_counts = [0, *segment.words]
        prefix_len = 0
        while (
            prefix_len < min(len(symbols), len(stack) - 1)
            and symbols[prefix_len] == stack[prefix_len + 1].symbol
        ):
            prefix_len += 1
        while len(stack) > prefix_len + 1:
            yield from _close_node(stack, continuing_ids)
        for i in range(prefix_len, len(symbols)):
            stack[-1].is_leaf = False
            skeleton_id = skeleton.child(stack[-1].skeleton, symbols[i])
            stack.append(
                _OpenNode(
                    symbols[i],
                    word_counts[i],
                    segment.base_depth + i,
                    skeleton_id,
                    segment.conv_id,
                )
            )
        stack[-1].add_end(segment)
    while len(stack) > 1:
        yield from _close_node(stack, continuing_ids)


def _close_node(stack: list[_OpenNode], continuing_ids: set[int]) -> Iterator[Node]:
    """Pop the deepest node off the stack and add its totals to its parent's.

    To avoid double counting, only the shard with the node's last member counts it as a child or leaf, and excludes the
    one retained copy of its turn from the savings. If the node has children, that shard sees at least one.
    """
    current = stack.pop()
    parent = stack[-1]
    is_last_shard = current.skeleton not in continuing_ids
    ends = ",".join(map(str, current.ends))
    node = Node(
        conv_id=current.conv_id,
        depth=current.depth,
        n_convs=current.n_convs,
        n_children=current.n_children,
        n_leaves=current.n_leaves + (is_last_shard and current.is_leaf),
        saved_tokens=current.saved_tokens
        + (current.n_convs - is_last_shard) * current.words,
        n_ends=len(current.ends),
        is_base=len(stack) == 1,
        skeleton=current.skeleton,
        ends=None if current.skeleton is None else ends,
        ends_sha256=(
            hashlib.sha256(ends.encode()).hexdigest()
            if current.skeleton is None
            else None
        ),
        skeleton_parent=parent.skeleton,
    )
    for child in current.waiting_children:
        yield child._replace(parent_conv_id=node.conv_id)
    parent.conv_id = min(parent.conv_id, node.conv_id)
    parent.n_convs += node.n_convs
    parent.n_children += is_last_shard
    parent.n_leaves += node.n_leaves
    parent.saved_tokens += node.saved_tokens
    if parent.skeleton is None:
        parent.waiting_children.append(node)
    else:
        yield node
