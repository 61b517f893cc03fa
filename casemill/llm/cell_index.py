"""An inverted file (IVF) index for approximate inner product search over unit vectors.

Each vector is assigned to the cell with the nearest centroid, and a query is compared only with
the centroids and with the vectors in its nearest few cells. The number of cells balances these two
costs, so comparisons per query grow with the square root of the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from casemill.llm.batches import iter_slices

# Up to this many vectors per probe, brute-force search of a single cell is faster than probing.
_VECTORS_PER_PROBE = 16

# Number of queries whose inner products with all centroids are held in memory at once.
_QUERY_BATCH_SIZE = 512


class CellIndex(NamedTuple):
    """An IVF index in which cell ``c`` holds ``vectors[bounds[c] : bounds[c + 1]]``.

    ``centres`` holds the cell centroids and ``numbers`` each vector's position in the original
    input. ``probes`` is the number of cells searched per query.
    """

    centres: np.ndarray
    bounds: np.ndarray
    numbers: np.ndarray
    vectors: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls,
        vectors: np.ndarray,
        num_probes: int,
        assign_func: Callable[[np.ndarray], np.ndarray],
        rounds: int = 2,
    ) -> CellIndex:
        """Build the index by clustering the vectors with spherical k-means.

        ``assign_func`` runs the expensive assignment step: given the centroids, it returns the
        index of the nearest one for each vector.
        """
        assignments = np.zeros(len(vectors), int)
        if len(vectors) > _VECTORS_PER_PROBE * num_probes:
            num_cells = math.isqrt(len(vectors) * num_probes)
            assignments = assign_func(
                np.random.default_rng(0).choice(vectors, num_cells, replace=False)
            )
            for _ in range(rounds - 1):
                assignments = assign_func(
                    cls._of(vectors, assignments, num_probes).centres
                )
        return cls._of(vectors, assignments, num_probes)

    @classmethod
    def _of(
        cls, vectors: np.ndarray, assignments: np.ndarray, num_probes: int
    ) -> CellIndex:
        sort_order = np.argsort(assignments, kind="stable")
        starts = np.unique(assignments[sort_order], return_index=True)[1]
        vectors = vectors[sort_order]
        centroids = normalize_rows(np.add.reduceat(vectors, starts))
        return cls(
            centroids, np.append(starts, len(vectors)), sort_order, vectors, num_probes
        )

    def search(
        self,
        queries: np.ndarray,
        query_thresholds: np.ndarray,
        vector_thresholds: np.ndarray,
    ) -> np.ndarray:
        """Return matching pairs as a two-row array of query indices and original vector indices.

        A pair matches if its inner product reaches either the query's or the vector's threshold.
        """
        probed_cells = find_nearest_cells(self.centres, queries, self.probes)
        sorted_query_ids = np.argsort(probed_cells, axis=None, kind="stable") // max(
            probed_cells.shape[1], 1
        )
        query_ids_by_cell = np.split(
            sorted_query_ids, np.cumsum(np.bincount(probed_cells.ravel()))
        )
        vector_thresholds = vector_thresholds[self.numbers]
        pairs = [np.zeros((2, 0), int)]
        for (start, end), query_ids in zip(
            pairwise(self.bounds.tolist()), query_ids_by_cell
        ):
            scores = queries[query_ids] @ self.vectors[start:end].T
            is_match = (scores >= query_thresholds[query_ids, None]) | (
                scores >= vector_thresholds[start:end]
            )
            if len(matches := np.flatnonzero(is_match)):
                rows, cols = np.divmod(matches, end - start)
                pairs.append((query_ids[rows], self.numbers[start + cols]))
        return np.hstack(pairs)

    def comparisons(self, queries: np.ndarray) -> np.ndarray:
        """Return the number of inner products that ``search`` computes for each query."""
        probed_cells = find_nearest_cells(self.centres, queries, self.probes)
        return len(self.centres) + np.diff(self.bounds)[probed_cells].sum(axis=1)


def find_nearest_cells(
    centroids: np.ndarray, queries: np.ndarray, k: int
) -> np.ndarray:
    """Return the ``k`` nearest cells per query (all if there are fewer), in no particular order."""
    k = min(k, len(centroids))
    nearest = np.zeros((len(queries), k), np.min_scalar_type(len(centroids)))
    for batch_slice in iter_slices(
        len(queries) if len(centroids) > 1 else 0, _QUERY_BATCH_SIZE
    ):
        nearest[batch_slice] = np.argpartition(queries[batch_slice] @ centroids.T, -k)[
            :, -k:
        ]
    return nearest


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
