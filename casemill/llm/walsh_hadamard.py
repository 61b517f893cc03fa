"""Exact nearest-neighbour search in the Walsh-Hadamard domain, using integer arithmetic.

The transform uses only addition and subtraction, and scales every squared distance by the padded
length. In sequency order, most of a smooth vector's energy is in its leading coefficients, so
partial distance elimination can reject a distant codebook entry after one or two coefficients.
"""

from __future__ import annotations

import numpy as np


def padded_length(length: int) -> int:
    """Round up to a power of two, which is also the transform's squared-distance scale factor."""
    return 1 << max(length - 1, 0).bit_length()


def transform(vectors: np.ndarray) -> np.ndarray:
    """Transform the zero-padded vectors, returning one row per sequency and one column per vector."""
    num_vectors, length = vectors.shape
    size = padded_length(length)
    coeffs = np.zeros((size, num_vectors), np.int64)
    coeffs[:length] = vectors.T
    num_levels = size.bit_length() - 1
    for level in range(num_levels):
        low, high = coeffs.reshape(size >> level + 1, 2, num_vectors << level).swapaxes(
            0, 1
        )
        low[...], high[...] = low + high, low - high
    # Reorder by sequency: the row with n sign changes is at the bit-reversed Gray code of n.
    return coeffs[[int(f"{n ^ n >> 1:0{num_levels}b}"[::-1], 2) for n in range(size)]]


def nearest_entries(
    vectors: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest entry (lowest on ties) and its squared distance.

    The entry that is closest in the first coefficient provides the initial upper bound.
    """
    vector_coeffs = transform(vectors)
    entry_coeffs = transform(entries)
    nearest = np.abs(vector_coeffs[0, :, None] - entry_coeffs[0]).argmin(axis=1)
    upper_bounds = np.square(vector_coeffs - entry_coeffs[:, nearest]).sum(axis=0) + 1
    for index, entry in enumerate(entry_coeffs.T):
        closer_indexes, distances = _find_closer_vectors(
            upper_bounds, vector_coeffs, entry
        )
        nearest[closer_indexes], upper_bounds[closer_indexes] = index, distances
    return nearest, upper_bounds // len(vector_coeffs)


def _find_closer_vectors(
    upper_bounds: np.ndarray, vector_coeffs: np.ndarray, entry: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indexes and scaled distances of vectors closer to ``entry`` than their upper bound."""
    margins = upper_bounds - np.square(vector_coeffs[0] - entry[0])
    candidates = np.flatnonzero(margins > 0)
    margins = margins[candidates]
    for coeff_row, entry_coeff in zip(vector_coeffs[1:], entry[1:]):
        if not len(candidates):
            break
        margins -= np.square(coeff_row[candidates] - entry_coeff)
        within_bound = np.flatnonzero(margins > 0)
        candidates = candidates[within_bound]
        margins = margins[within_bound]
    return candidates, upper_bounds[candidates] - margins
