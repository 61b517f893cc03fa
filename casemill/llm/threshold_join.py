"""Inner-product threshold joins between two bounded sets of integer vectors.

Pruning uses the L2AP bounds (Anastasiu and Karypis, ICDE 2014). By the Cauchy-Schwarz inequality,
a suffix of the dimensions contributes at most the product of the two vectors' suffix norms to a
score. A query suffix that cannot reach the threshold even against the row with the largest norm is
omitted from the inverted index. Partial scores are accumulated over the postings, and a pair is
fully scored only if the suffix bound still allows a score in the requested range.

Only pruning uses floating point, with a margin for rounding error. Scores are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Tolerance relative to the largest score; far exceeds the rounding error of partial scores and bounds.
_MARGIN = 1e-9


class Vectors(NamedTuple):
    """Integer ``values`` with one row per vector, plus two arrays with one row per dimension.

    ``columns`` holds the transposed values as floats. ``suffix_norms[d]`` is the L2 norm of each
    vector from dimension ``d`` onward, so the first row has the full norms and the last is zero.
    """

    values: np.ndarray
    columns: np.ndarray
    suffix_norms: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Vectors:
        columns = np.ascontiguousarray(values.T, float)
        squares = np.vstack([columns * columns, np.zeros(len(values))])
        return cls(values, columns, np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1]))

    def reach(self, others: Vectors) -> np.ndarray:
        """Return an upper bound on each vector's absolute score against any of ``others``."""
        return (
            self.suffix_norms[0] * others.suffix_norms[0].max(initial=0) * (1 + _MARGIN)
        )


class InvertedIndex(NamedTuple):
    """Inverted index over query prefixes, with each query's prefix length stored in ``cuts``.

    ``order`` sorts the queries by descending prefix length, so a dimension's postings always
    belong to the leading queries and need no explicit ids. Adjacent dimensions that cover the same
    queries are grouped: ``postings`` holds their slice and a weight matrix with one row per query.
    """

    order: np.ndarray
    cuts: np.ndarray
    postings: list[tuple[slice, np.ndarray]]

    @classmethod
    def build(
        cls, queries: Vectors, thresholds: np.ndarray, rows: Vectors
    ) -> InvertedIndex:
        bounds = queries.suffix_norms * rows.suffix_norms[0].max(initial=0)
        prefix_lens = ((bounds >= thresholds) & (bounds > 0)).sum(axis=0)
        order = np.argsort(-prefix_lens, kind="stable")
        postings = [
            (
                slice(start, end),
                queries.columns[start:end, order[: (prefix_lens >= end).sum()]].T,
            )
            for start, end in pairwise(np.union1d(prefix_lens, 0))
        ]
        return cls(order, prefix_lens[order], postings)

    def partial_scores(self, rows: Vectors) -> np.ndarray:
        """Compute scores over the indexed dimensions only, with one row per query in ``order``."""
        scores = np.zeros((len(self.order), len(rows.values)))
        for dimensions, weights in self.postings:
            scores[: len(weights)] += weights @ rows.columns[dimensions]
        return scores


def sort_dimensions_by_energy(values: np.ndarray) -> np.ndarray:
    """Reorder dimensions by descending energy (sum of squares) to reduce the suffix norms."""
    energy = np.square(values, dtype=float).sum(axis=0)
    return np.ascontiguousarray(values[:, np.argsort(-energy, kind="stable")])


def candidates(
    queries: Vectors, rows: Vectors, thresholds: np.ndarray, max_scores: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query index with a mask of rows that may score in ``[threshold, max_score]``."""
    index = InvertedIndex.build(queries, thresholds, rows)
    margins = _MARGIN * queries.reach(rows)
    for query, prefix_len, partial in zip(
        index.order, index.cuts, index.partial_scores(rows)
    ):
        suffix_bound = (
            queries.suffix_norms[prefix_len, query] * rows.suffix_norms[prefix_len]
            + margins[query]
        )
        yield query, (partial + suffix_bound >= thresholds[query]) & (
            partial - suffix_bound <= max_scores[query]
        )


def threshold_join(
    queries: Vectors,
    rows: Vectors,
    thresholds: np.ndarray,
    max_scores: np.ndarray,
    is_eligible: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query index with the rows scoring in ``[threshold, max_score]`` and their scores.

    ``is_eligible`` holds one mask per query, marking the rows it may match. Matches are sorted by
    descending score, with ties broken by row order.
    """
    for query, is_candidate in candidates(queries, rows, thresholds, max_scores):
        candidate_rows = np.flatnonzero(is_candidate & is_eligible[query])
        scores = rows.values[candidate_rows] @ queries.values[query]
        in_range = np.flatnonzero(
            (scores >= thresholds[query]) & (scores <= max_scores[query])
        )
        ranked = in_range[np.argsort(-scores[in_range], kind="stable")]
        yield query, candidate_rows[ranked], scores[ranked]
