"""A binary decision tree using Gini impurity, for training data that is small by construction."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node: rows with ``feature <= threshold`` go to ``low``, the rest to ``high``."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
    leaf_cost: float = 0,
) -> Split | bool:
    """Fit a tree to boolean ``labels``. Leaves predict the majority, or ``True`` if tied or empty.

    A subtree is pruned unless it removes more than ``leaf_cost`` errors for each leaf it adds.
    Ties between splits go to the first feature and the lowest threshold.
    """

    def build_subtree(rows: np.ndarray, depth: int) -> tuple[Split | bool, float]:
        node_labels = labels[rows]
        majority = bool(2 * node_labels.sum() >= len(node_labels))
        errors = (node_labels != majority).sum()
        leaf = majority, errors + leaf_cost
        if depth == max_depth or errors <= leaf_cost:
            return leaf
        splits = [
            (*_find_best_split(values[rows], node_labels, min_leaf), i)
            for i, values in enumerate(features.T)
        ]
        impurity, threshold, feature = min(splits, key=lambda split: split[0])
        if np.isinf(impurity):
            return leaf
        is_low = features[rows, feature] <= threshold
        children, costs = zip(
            *[build_subtree(rows[mask], depth + 1) for mask in (is_low, ~is_low)]
        )
        return min(
            leaf, (Split(feature, threshold, *children), sum(costs)), key=lambda x: x[1]
        )

    return build_subtree(np.arange(len(labels)), 0)[0]


def classify(tree: Split | bool, features: np.ndarray) -> np.ndarray:
    """Return the predicted label for each row of ``features``."""
    predictions = np.empty(len(features), bool)
    stack = [(tree, np.arange(len(features)))]
    while stack:
        node, rows = stack.pop()
        if isinstance(node, bool):
            predictions[rows] = node
        elif len(rows):
            is_low = features[rows, node.feature] <= node.threshold
            stack += [(node.low, rows[is_low]), (node.high, rows[~is_low])]
    return predictions


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the impurity and threshold of the best split on ``values``."""
    order = np.argsort(values)
    values = values[order]
    positives = np.cumsum(labels[order])
    n_low = np.arange(1, len(values))
    n_high = len(values) - n_low
    pos_low = positives[:-1]
    pos_high = positives[-1] - positives[:-1]
    impurity = pos_low * (1 - pos_low / n_low) + pos_high * (1 - pos_high / n_high)
    impurity[(values[:-1] == values[1:]) | (np.minimum(n_low, n_high) < min_leaf)] = (
        np.inf
    )
    best = impurity.argmin()
    return float(impurity[best]), float(values[best : best + 2].mean())
