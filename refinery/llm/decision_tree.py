"""A small classification tree (CART with Gini impurity) that compiles to one Spark expression."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Split(NamedTuple):
    """An internal node. Each child is another split or a leaf's boolean prediction."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    max_depth: int,
    min_samples_leaf: int,
) -> Tree:
    """Fit a binary classification tree.

    Ties between splits go to the earlier feature. A leaf with equal class counts predicts True.
    """
    majority_class = bool(2 * labels.sum() >= len(labels))
    n_samples = len(labels)
    if max_depth == 0 or n_samples < 2 * min_samples_leaf:
        return majority_class

    best_impurity = _gini_impurity(labels.sum(), n_samples)
    best_split = None
    for feature_idx, column in enumerate(features.T):
        order = np.argsort(column)
        sorted_values = column[order]
        positives_left = labels[order].cumsum()[:-1]
        n_left = np.arange(1, n_samples)
        n_right = np.arange(n_samples - 1, 0, -1)
        impurity = _gini_impurity(positives_left, n_left) + _gini_impurity(
            labels.sum() - positives_left, n_right
        )
        is_valid = (sorted_values[1:] > sorted_values[:-1]) & (
            np.minimum(n_left, n_right) >= min_samples_leaf
        )
        idx = np.where(is_valid, impurity, np.inf).argmin()
        if is_valid[idx] and impurity[idx] < best_impurity - 1e-9:
            best_impurity = impurity[idx]
            best_split = (feature_idx, float(sorted_values[idx : idx + 2].mean()))
    if best_split is None:
        return majority_class

    feature_idx, threshold = best_split
    is_left = features[:, feature_idx] <= threshold
    left, right = (
        fit_tree(
            features[mask], labels[mask], feature_names, max_depth - 1, min_samples_leaf
        )
        for mask in (is_left, ~is_left)
    )
    return (
        left
        if left == right
        else Split(feature_names[feature_idx], threshold, left, right)
    )


def predict_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    left, right = (
        predict_tree(branch, features) for branch in (tree.at_most, tree.above)
    )
    return when(features[tree.feature] <= tree.threshold, left).otherwise(right)


def _gini_impurity(n_positive: np.ndarray, n_samples: np.ndarray | int) -> np.ndarray:
    return n_positive * (n_samples - n_positive) / n_samples
