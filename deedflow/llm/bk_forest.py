"""Vectorized construction and search of multiple BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A child is keyed by its Hamming distance to its parent, and its whole subtree lies at that distance from the parent.
A query at distance ``d`` from a node therefore follows only the edges from ``d - radius`` to ``d + radius``.
"""

from collections.abc import Iterator

import numpy as np

from deedflow.llm.batches import expand_ranges

_DISTANCES = 65
_VISITS_PER_STEP = 2**16


def build_trees(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a tree per segment ``offsets[i]:offsets[i + 1]``, inserting in order, level by level across all trees.

    Returns each node's parent index relative to its segment. The root is the first node of a segment and has parent -1.
    """
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    parents = roots.copy()
    parents[offsets[:-1]] -= 1
    pending = np.flatnonzero(np.arange(len(roots)) != roots)
    while len(pending):
        _, first_idx, edge_idx = np.unique(
            _edges(fingerprints, pending, parents[pending]), True, True
        )
        child = pending[first_idx][edge_idx]
        should_descend = pending != child
        pending = pending[should_descend]
        parents[pending] = child[should_descend]
    return (parents - roots).astype(np.int32)


class BKForest:
    """A searchable index over the trees produced by ``build_trees``."""

    def __init__(
        self, fingerprints: np.ndarray, offsets: np.ndarray, parents: np.ndarray
    ) -> None:
        self._fingerprints = fingerprints
        self._roots = offsets[:-1]
        children = np.flatnonzero(parents >= 0)
        edges = _edges(
            fingerprints,
            children,
            (parents + np.repeat(self._roots, np.diff(offsets)))[children],
        )
        order = np.argsort(edges)
        self._edges = edges[order]
        self._children = children[order]

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search tree ``tree_ids[i]`` for ``queries[i]``. Yield query and node indices of matches within ``radius``."""
        stack = [(np.arange(len(queries)), self._roots[tree_ids])]
        while stack:
            query_idx, node_idx = stack.pop()
            if len(query_idx) > _VISITS_PER_STEP:
                stack += zip(
                    np.array_split(query_idx, 2),
                    np.array_split(node_idx, 2),
                    strict=True,
                )
                continue
            distance = np.bitwise_count(
                queries[query_idx] ^ self._fingerprints[node_idx]
            ).astype(np.int64)
            yield query_idx[distance <= radius], node_idx[distance <= radius]
            low = node_idx * _DISTANCES + np.maximum(distance - radius, 0)
            high = node_idx * _DISTANCES + np.minimum(distance + radius, _DISTANCES - 1)
            visit_idx, edge_idx = expand_ranges(
                self._edges.searchsorted(low), self._edges.searchsorted(high, "right")
            )
            if len(visit_idx):
                stack.append((query_idx[visit_idx], self._children[edge_idx]))


def _edges(
    fingerprints: np.ndarray, children: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Encode each (parent, Hamming distance) pair as a sortable integer key."""
    return parents.astype(np.int64) * _DISTANCES + np.bitwise_count(
        fingerprints[children] ^ fingerprints[parents]
    )
