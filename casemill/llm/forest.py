"""A union-find structure with batched union operations."""

from __future__ import annotations

import numpy as np


class UnionFind:
    """Disjoint sets of 64-bit values, each rooted at its minimum. Singletons are not stored."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def __len__(self) -> int:
        return len(self._parents)

    def roots(self, values: np.ndarray) -> np.ndarray:
        roots = np.fromiter(
            map(self._root, values.ravel().tolist()), np.int64, values.size
        )
        return roots.reshape(values.shape)

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the sets of each pair ``(a[i], b[i])``. Both values must be roots."""
        nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
        parent = np.arange(len(nodes))
        a, b = endpoints.reshape(2, -1)
        while (is_disjoint := parent[a] != parent[b]).any():
            a = parent[a[is_disjoint]]
            b = parent[b[is_disjoint]]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
        is_child = parent != np.arange(len(nodes))
        self._parents.update(
            zip(nodes[is_child].tolist(), nodes[parent[is_child]].tolist())
        )

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root values and their roots."""
        values = np.fromiter(self._parents, np.int64, len(self))
        return values, self.roots(values)

    def _root(self, value: int) -> int:
        parents = self._parents
        while (parent := parents.get(value)) is not None:
            parents[value] = parents.get(parent, parent)
            value = parents[value]
        return value
