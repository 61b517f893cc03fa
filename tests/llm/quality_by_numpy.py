"""NumPy reference implementation of the quality distances, using sorting and matrix inversion."""

import numpy as np
import pandas as pd

from casemill.llm.quality import OCCASIONAL_SHARE, PRIOR_ROWS, SHARE_COUNT_COLUMNS
from casemill.llm.robust_covariance import chi_square_cdf, chi_square_quantile

SUPPORT_FRACTION = 0.6


def reference_distances(counts: pd.DataFrame) -> np.ndarray:
    """Return each document's squared robust Mahalanobis distance within its group.

    Expects distinct documents that pass the fixed quality rules.
    """
    n_words = counts["n_words"].to_numpy()
    precision = np.minimum(n_words / np.median(n_words), 1)
    one_word_scale = np.median(n_words) ** -0.5
    ratios = counts[list(SHARE_COUNT_COLUMNS.values())].to_numpy() / n_words[:, None]
    features = np.column_stack(
        [np.log(counts["word_chars"] / n_words), np.arcsin(np.sqrt(ratios))]
    )
    noise_var = np.zeros(features.shape)
    for i, ratio in enumerate(ratios.T, 1):
        observed = (features[:, i] * np.sqrt(precision))[
            (ratio > 0) & (ratio <= OCCASIONAL_SHARE)
        ]
        total = (
            len(observed) and len(observed) * np.median(observed)
        ) + PRIOR_ROWS * one_word_scale
        noise_var[ratio % 1 == 0, i] = (total / (len(observed) + PRIOR_ROWS)) ** 2

    rows = np.column_stack([precision, features, noise_var])
    global_estimate = _concentrated(rows, _estimate_from_quartiles(rows))
    distances = np.zeros(len(rows))
    for indices in counts.groupby("group").indices.values():
        initial_estimates = global_estimate, _estimate_from_quartiles(rows[indices])
        candidates = [
            _concentrated(rows[indices], initial, global_estimate)
            for initial in initial_estimates
        ]
        best = min(
            candidates,
            key=lambda estimate: np.linalg.slogdet(_regularize(estimate[1]))[1],
        )
        distances[indices] = _squared_mahalanobis(rows[indices], best)
    return distances


def _split_columns(rows):
    return rows[:, 0], *np.split(rows[:, 1:], 2, axis=1)


def _regularize(scatter):
    return scatter + 1e-6 * np.eye(len(scatter))


def _squared_mahalanobis(rows, estimate):
    (precision, features, _), (center, scatter) = _split_columns(rows), estimate
    centered = features - center
    inverse = np.linalg.inv(_regularize(scatter))
    return precision * np.einsum("ni,ij,nj->n", centered, inverse, centered)


def _estimate_from_quartiles(rows):
    _, features, noise_var = _split_columns(rows)
    q1, median, q3 = np.percentile(features, [25, 50, 75], axis=0)
    return median, np.diag(((q3 - q1) / 1.349) ** 2 + noise_var.mean(axis=0))


def _concentrated(rows, estimate, prior=None):
    n_features = len(estimate[0])
    consistency = SUPPORT_FRACTION / chi_square_cdf(
        chi_square_quantile(SUPPORT_FRACTION, n_features), n_features + 2
    )
    support = np.clip(SUPPORT_FRACTION * len(rows) - np.arange(len(rows)), 0, 1)
    for _ in range(30):
        precision, features, noise_var = _split_columns(
            rows[np.argsort(_squared_mahalanobis(rows, estimate))]
        )
        center = np.average(features, axis=0, weights=support * precision)
        scatter = (
            consistency
            * ((features - center).T * support * precision)
            @ (features - center)
        )
        estimate = center, (scatter + np.diag(support @ noise_var)) / support.sum()
        if prior:
            data_weight, delta = (
                support.sum() / (support.sum() + PRIOR_ROWS),
                center - prior[0],
            )
            center, scatter = (
                data_weight * a + (1 - data_weight) * b for a, b in zip(estimate, prior)
            )
            estimate = center, scatter + data_weight * (1 - data_weight) * np.outer(
                delta, delta
            )
    return estimate
