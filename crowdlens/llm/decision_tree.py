"""Binary decision tree classifier for small labelled datasets, using Gini impurity."""

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """Internal node routing rows to `low` if `feature` <= `threshold` and to `high` otherwise.

    Leaves are plain bools.
    """

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


def _gini_impurity(n_positive: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
    return n_positive * (1 - n_positive / n_rows)


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the impurity decrease and threshold of the best split on one feature."""
    unique_values, ranks = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0
    n_rows, n_positive = len(labels), labels.sum()
    n_low, n_low_positive = (
        np.cumsum(np.bincount(ranks, weights))[:-1] for weights in (None, labels)
    )
    impurities = _gini_impurity(n_low_positive, n_low) + _gini_impurity(
        n_positive - n_low_positive, n_rows - n_low
    )
    best = impurities.argmin()
    return (
        _gini_impurity(n_positive, n_rows) - impurities[best],
        float(unique_values[best] + unique_values[best + 1]) / 2,
    )


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_gain: float
) -> Split | bool:
    """Fit a decision tree to boolean labels.

    Each split must reduce impurity, weighted by row count, by more than `min_gain`. Ties are broken
    in favour of the first feature, the lowest threshold and the label False.
    """
    splits = [_find_best_split(values, labels) for values in features.T]
    feature = int(np.argmax([gain for gain, _ in splits]))
    gain, threshold = splits[feature]
    if max_depth == 0 or gain <= min_gain:
        return bool(2 * labels.sum() > len(labels))
    low_mask = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_gain)
        for mask in (low_mask, ~low_mask)
    )
    return low if low == high else Split(feature, threshold, low, high)


def predict(tree: Split | bool, features: np.ndarray) -> np.ndarray:
    """Predict a boolean label for each row of `features`."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    predictions = np.empty(len(features), bool)
    low_mask = features[:, tree.feature] <= tree.threshold
    predictions[low_mask] = predict(tree.low, features[low_mask])
    predictions[~low_mask] = predict(tree.high, features[~low_mask])
    return predictions
