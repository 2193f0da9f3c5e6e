"""Exact Jaccard self-join over a bounded number of sets, using dual traversal of a signature tree.

Each token that occurs in at least two sets is assigned one bit. A leaf stores a set's bitmap; an
internal node stores the OR of its children's bitmaps and their range of set sizes. This gives an
upper bound on the overlap of any two sets under a pair of nodes, so subtree pairs that cannot reach
the threshold are pruned.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(slots=True)
class Node:
    """A subtree of sets, each with `smallest` to `largest` tokens, at least `private` of them unshared."""

    bits: int
    smallest: int
    largest: int
    private: int
    member: int
    children: tuple["Node", ...] = ()
    leaves: int = 1
    united: bool = True


def find_similar_pairs(
    sets: Sequence[np.ndarray], threshold_percent: int
) -> Iterator[tuple[int, int, float]]:
    """Yield `(i, j, similarity)` for each pair of non-empty sets that meets the Jaccard threshold."""
    for first, second in _dual_traversal(
        build_tree(sets), threshold_percent, lambda *nodes: False
    ):
        overlap = (first.bits & second.bits).bit_count()
        yield first.member, second.member, overlap / (
            first.largest + second.largest - overlap
        )


def cluster_similar_sets(
    sets: Sequence[np.ndarray], threshold_percent: int
) -> list[int]:
    """Return, for each non-empty set, the lowest index in its connected component.

    Two sets are linked if their Jaccard similarity is at least `threshold_percent`. Nodes already
    in the same component are not compared, so n near-duplicates take about n steps.
    """
    components = _UnionFind(len(sets))
    for first, second in _dual_traversal(
        build_tree(sets), threshold_percent, components.together
    ):
        components.unite(first.member, second.member)
    return [components.first_of(member) for member in range(len(sets))]


def build_tree(sets: Sequence[np.ndarray]) -> Node:
    """Build a balanced tree over sets of distinct tokens, placing similar sets next to each other."""
    _, token_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Give the most frequent tokens the highest bits so that sorting by bitmap clusters similar sets.
    token_to_bit = np.argsort(np.argsort(counts, kind="stable")) - np.count_nonzero(
        counts == 1
    )
    bits_per_set = np.split(
        token_to_bit[token_ids], np.cumsum([len(tokens) for tokens in sets[:-1]])
    )
    level = sorted(
        map(_make_leaf, range(len(sets)), bits_per_set), key=lambda leaf: leaf.bits
    )
    while len(level) > 1:
        level = [_make_parent(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0]


def can_meet_threshold(first: Node, second: Node, threshold_percent: int) -> bool:
    """Return whether the similarity upper bound of two nodes meets the threshold. Exact for leaves."""
    max_overlap = min(
        (first.bits & second.bits).bit_count(),
        first.largest - first.private,
        second.largest - second.private,
    )
    first_size = max(first.smallest, max_overlap + first.private)
    second_size = max(second.smallest, max_overlap + second.private)
    return 100 * max_overlap >= threshold_percent * (
        first_size + second_size - max_overlap
    )


def _make_leaf(member: int, places: np.ndarray) -> Node:
    shared_positions = places[places >= 0]
    flags = np.zeros(shared_positions.max(initial=0) + 1, bool)
    flags[shared_positions] = True
    bits = int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
    return Node(
        bits, len(places), len(places), len(places) - len(shared_positions), member
    )


def _make_parent(left: Node, right: Node | None = None) -> Node:
    if right is None:
        return left
    return Node(
        bits=left.bits | right.bits,
        smallest=min(left.smallest, right.smallest),
        largest=max(left.largest, right.largest),
        private=min(left.private, right.private),
        member=left.member,
        children=(left, right),
        leaves=left.leaves + right.leaves,
        united=False,
    )


def _dual_traversal(
    root: Node, threshold_percent: int, should_skip: Callable[[Node, Node], bool]
) -> Iterator[tuple[Node, Node]]:
    """Yield the leaf pairs that meet the threshold, pruning node pairs for which `should_skip` is true.

    Each subtree is fully traversed before it is compared with its sibling.
    """
    stack = [(root, root)]
    while stack:
        first, second = stack.pop()
        if not can_meet_threshold(first, second, threshold_percent) or should_skip(
            first, second
        ):
            continue
        larger, smaller = (
            (first, second) if first.leaves >= second.leaves else (second, first)
        )
        if first is second and first.children:
            left, right = first.children
            stack += [(left, right), (right, right), (left, left)]
        elif larger.children:
            stack += [(child, smaller) for child in larger.children]
        elif first is not second:
            yield first, second


class _UnionFind:
    """A union-find structure that also tracks whether all leaves of a node are in one component."""

    def __init__(self, size: int) -> None:
        self._above = list(range(size))

    def first_of(self, member: int) -> int:
        while self._above[member] != member:
            self._above[member] = self._above[self._above[member]]
            member = self._above[member]
        return member

    def unite(self, *members: int) -> None:
        low_root, high_root = sorted(map(self.first_of, members))
        self._above[high_root] = low_root

    def together(self, first: Node, second: Node) -> bool:
        same_root = self.first_of(first.member) == self.first_of(second.member)
        return same_root and self._is_united(first) and self._is_united(second)

    def _is_united(self, node: Node) -> bool:
        node.united = node.united or self.together(*node.children)
        return node.united
