"""TF-IDF vectors of passages, and short dense vectors whose inner products estimate theirs.

The leading coordinates come from a randomised singular value decomposition. However many passages
there are, these hold what they have in common, but ever less of the rare words that tell them
apart. What the decomposition leaves over is therefore kept as well, along random directions. The
estimate is then unbiased, and its noise stems from that remainder alone.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casemill.llm.batches import iter_slices, sum_over_tasks
from casemill.llm.passages import Passages, cut_passages

# Beyond this many, terms share the columns of the TF-IDF matrix.
MAX_COLUMNS = 1 << 14

# Extra random directions that make the range found by the decomposition reliable.
_OVERSAMPLING = 16

# Passages that are multiplied at once, and rows of cells whose vectors are gathered at once.
_MULTIPLIED_ROWS, _GATHERED_ROWS = 4096, 64

# Cells of one column that are summed by one small product.
_RUN_CELLS = 8

# Every task hands in a whole thin matrix, so there are no more than this many for each core.
_TASKS_PER_CORE = 3

# Eigenvalues below this share of the largest are rounding noise.
_NOISE_FLOOR = 1e-6


class Vocabulary(NamedTuple):
    """Per term its ``idf``, and its column in the TF-IDF matrix or 0 if it has none."""

    idf: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, wanted: Passages, idf: np.ndarray) -> Vocabulary:
        """Give columns to the terms of the ``wanted`` passages, as no other adds to a cosine."""
        terms = np.setdiff1d(wanted.strides, 0)
        columns = np.zeros(len(idf), np.int16)
        columns[terms] = np.arange(len(terms)) % MAX_COLUMNS + 1
        return cls(idf, columns)

    def norms(self, terms: np.ndarray) -> np.ndarray:
        """The length of each row's TF-IDF vector over all terms, with a column or without."""
        terms = np.sort(terms, axis=1)
        starts = np.flatnonzero(np.diff(terms, axis=1, prepend=terms[:, :1] - 1) > 0)
        weights = np.diff(starts, append=terms.size) * self.idf.take(
            terms.ravel()[starts]
        )
        squares = np.bincount(starts // terms.shape[1], weights * weights)
        return np.sqrt(np.maximum(squares, 1e-12))

    def products(self, terms: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The exact inner product of each row's TF-IDF vector with that of the same other row."""
        together = self.norms(np.hstack([terms, others]))
        return (together**2 - self.norms(terms) ** 2 - self.norms(others) ** 2) / 2


class LatentSpace(NamedTuple):
    """A ``vocabulary``, and the latent image of each of its columns in ``vectors``."""

    vocabulary: Vocabulary
    vectors: np.ndarray

    @classmethod
    def around(
        cls, vocabulary: Vocabulary, directions: np.ndarray, extra: int
    ) -> LatentSpace:
        """The orthonormal ``directions``, then ``extra`` random ones for what they leave over."""
        signs = np.random.default_rng(1).choice(
            np.float32([-1, 1]), (len(directions), extra)
        )
        left_over = signs - directions @ (directions.T @ signs)
        vectors = np.hstack([directions, left_over / extra**0.5])
        vectors[0] = 0
        return cls(vocabulary, vectors)

    def project(self, passages: Passages) -> np.ndarray:
        """The latent image of each passage's TF-IDF vector."""
        rows, halves = np.unique(
            [passages.firsts, passages.firsts + 1], return_inverse=True
        )
        idf, columns = (values.take(passages.bags[rows]) for values in self.vocabulary)
        sums = np.empty((len(rows), 1, self.vectors.shape[1]), np.float32)
        for part in iter_slices(len(rows), _GATHERED_ROWS):
            np.matmul(
                idf[part, None],
                self.vectors.take(columns[part], axis=0),
                out=sums[part],
            )
        first, second = halves.reshape(2, -1)
        return sums[first, 0] + sums[second, 0]


def latent_directions(
    texts: DataFrame, vocabulary: Vocabulary, rank: int, power_iterations: int = 0
) -> np.ndarray:
    """The leading right singular vectors of the passages' unit TF-IDF rows, one row per column.

    This is the randomised decomposition of Halko, Martinsson and Tropp (2011) in its Nyström form,
    which reads the texts once, and once more per power iteration. ``texts`` has a ``text`` and the
    ``weight`` of its passages. Their matrix ``A`` never exists in one place: tasks apply
    ``A.T @ A`` to a thin matrix, and only thin matrices are factorised.
    """
    width = int(vocabulary.columns.max()) + 1
    texts = texts.coalesce(
        _TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism
    )

    def times_gram(thin: np.ndarray) -> np.ndarray:
        space = LatentSpace(vocabulary, thin.astype(np.float32, order="C"))
        space.vectors[0] = 0
        return sum_over_tasks(
            texts, partial(_add_gram_product, space), thin.shape, np.float64
        )

    image = np.random.default_rng(0).standard_normal(
        (width, min(rank + _OVERSAMPLING, width))
    )
    for _ in range(1 + power_iterations):
        basis = np.linalg.qr(image).Q
        image = times_gram(basis)
    values, rotation = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
    roots = np.sqrt(np.where(values > _NOISE_FLOOR * abs(values).max(), values, np.inf))
    directions = np.linalg.svd(image @ (rotation / roots), full_matrices=False).U
    return directions[:, :rank].astype(np.float32)


def _add_gram_product(
    space: LatentSpace, total: np.ndarray, rows: pa.RecordBatch
) -> None:
    """Add ``A.T @ A @ space.vectors``, touching only the cells of ``A`` that are not zero."""
    vocabulary = space.vocabulary
    weights = rows["weight"].to_numpy()
    for passages in cut_passages(rows["text"]).batches(_MULTIPLIED_ROWS):
        scales = weights[passages.owners] / vocabulary.norms(passages.terms()) ** 2
        images = space.project(passages) * scales.astype(np.float32)[:, None]
        firsts = passages.firsts - passages.firsts[0]
        bags = passages.bags[passages.firsts[0] : passages.firsts[-1] + 2]
        of_strides = np.zeros((len(bags), images.shape[1]), np.float32)
        of_strides[firsts] = images
        of_strides[firsts + 1] += images
        _add_to_columns(total, vocabulary, bags, of_strides)


def _add_to_columns(
    total: np.ndarray, vocabulary: Vocabulary, bags: np.ndarray, vectors: np.ndarray
) -> None:
    """Add the vector of each of the ``bags`` to the columns of its terms, times their ``idf``."""
    columns = vocabulary.columns.take(bags).ravel()
    cells = np.flatnonzero(columns)
    cells = cells[np.argsort(columns[cells], kind="stable")]
    counts = np.bincount(columns[cells])
    used = np.flatnonzero(counts)
    counts = counts[used]
    sources = cells // bags.shape[1]
    factors = vocabulary.idf.take(bags.ravel()[cells])
    # Each column's cells are summed in padded runs, and these sums likewise until one is left.
    while len(used):
        runs = -(-counts // _RUN_CELLS)
        starts = np.cumsum(runs) - runs
        shifts = starts * _RUN_CELLS - (np.cumsum(counts) - counts)
        places = np.arange(len(sources)) + np.repeat(shifts, counts)
        picks = np.zeros((runs.sum(), _RUN_CELLS), np.intp)
        shares = np.zeros((len(picks), 1, _RUN_CELLS), np.float32)
        picks.ravel()[places], shares.ravel()[places] = sources, factors
        sums = np.empty((len(picks), 1, vectors.shape[1]), np.float32)
        for part in iter_slices(len(picks), 2 * _GATHERED_ROWS):
            np.matmul(shares[part], vectors.take(picks[part], axis=0), out=sums[part])
        vectors, is_done = sums[:, 0], runs == 1
        total[used[is_done]] += vectors[starts[is_done]]
        sources = np.flatnonzero(np.repeat(~is_done, runs))
        factors = 1
        used, counts = used[~is_done], runs[~is_done]
