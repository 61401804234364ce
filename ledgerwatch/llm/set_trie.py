"""A prefix tree of sorted sets for Jaccard similarity search within a single task."""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

import numpy as np


class OrderedSet(NamedTuple):
    """A set of ``size`` elements. ``shared`` holds those that may also occur in other sets, sorted ascending."""

    label: int
    size: int
    shared: np.ndarray


class UnionFind:
    """Union-find over labels. The root of each component is its smallest label."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def find(self, label: int) -> int:
        while (parent := self._parents.get(label, label)) != label:
            self._parents[label] = grandparent = self._parents.get(parent, parent)
            label = grandparent
        return label

    def unite(self, left: int, right: int) -> None:
        min_root, max_root = sorted((self.find(left), self.find(right)))
        if min_root != max_root:
            self._parents[max_root] = min_root

    def stars(self) -> tuple[list[int], list[int]]:
        """Return all non-root labels and their roots as parallel lists."""
        labels = list(self._parents)
        return labels, [self.find(label) for label in labels]


@dataclass(slots=True)
class _Node:
    """A trie node. ``edge`` is the path from its parent; the next three fields summarise all sets in its subtree."""

    edge: np.ndarray
    smallest: int
    longest: int
    labels: set[int]
    children: dict[int, _Node] = field(default_factory=dict)
    ends: list[OrderedSet] = field(default_factory=list)

    def split(self, length: int) -> None:
        child = _Node(
            self.edge[length:],
            self.smallest,
            self.longest,
            set(self.labels),
            self.children,
            self.ends,
        )
        self.edge, self.children, self.ends = (
            self.edge[:length],
            {int(child.edge[0]): child},
            [],
        )


class SetTrie:
    """A compressed trie of sets. The overlap of a common prefix with a query is computed once for all its sets."""

    def __init__(self, threshold: Fraction) -> None:
        self.groups = UnionFind()
        self._part, self._whole = threshold.as_integer_ratio()
        self._roots: dict[int, _Node] = {}

    def insert(self, entry: OrderedSet) -> None:
        children, suffix = self._roots, entry.shared
        while len(suffix):
            node = children.setdefault(
                int(suffix[0]), _Node(suffix, entry.size, len(entry.shared), set())
            )
            prefix_len = min(len(suffix), len(node.edge))
            mismatches = np.flatnonzero(suffix[:prefix_len] != node.edge[:prefix_len])
            prefix_len = mismatches[0] if len(mismatches) else prefix_len
            if prefix_len < len(node.edge):
                node.split(prefix_len)
            node.smallest, node.longest = min(node.smallest, entry.size), max(
                node.longest, len(entry.shared)
            )
            node.labels.add(entry.label)
            children = node.children
            suffix = suffix[prefix_len:]
            if not len(suffix):
                node.ends.append(entry)

    def link(self, query: OrderedSet) -> None:
        """Merge the query's component with that of every stored set whose Jaccard similarity meets the threshold."""
        elements, find = query.shared, self.groups.find
        stack = [(node, 0, 0, 0) for node in reversed(self._roots.values())]
        while stack:
            node, depth, query_pos, overlap = stack.pop()
            node.labels = {find(label) for label in node.labels}
            if node.labels == {find(query.label)} or not self._within_reach(
                query, node, depth, query_pos, overlap
            ):
                continue
            positions = elements.searchsorted(node.edge, "right")
            overlap += int(np.count_nonzero(elements[positions - 1] == node.edge))
            depth, query_pos = depth + len(node.edge), int(positions[-1])
            if self._within_reach(query, node, depth, query_pos, overlap):
                for entry in node.ends:
                    if self._similar(overlap, query.size + entry.size - overlap):
                        self.groups.unite(query.label, entry.label)
                stack += [
                    (child, depth, query_pos, overlap)
                    for child in reversed(node.children.values())
                ]

    def _similar(self, intersection: int, union: int) -> bool:
        return intersection * self._whole >= union * self._part

    def _within_reach(
        self, query: OrderedSet, node: _Node, depth: int, query_pos: int, overlap: int
    ) -> bool:
        """Return whether a set in the subtree could meet the threshold, assuming maximal remaining overlap."""
        max_overlap = overlap + min(len(query.shared) - query_pos, node.longest - depth)
        return self._similar(
            max_overlap, query.size + max(node.smallest - max_overlap, depth - overlap)
        )
