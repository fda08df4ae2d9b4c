"""A binary decision tree classifier for small datasets, trained using Gini impurity."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A tree node: either a leaf predicting ``verdict`` or a split on ``feature <= threshold``."""

    verdict: bool
    feature: int | None = None
    threshold: float = 0.0
    at_most: "Tree | None" = None
    above: "Tree | None" = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        predictions = np.full(len(rows), self.verdict)
        if self.feature is not None and len(rows):
            left = rows[:, self.feature] <= self.threshold
            predictions[left] = self.at_most.predict(rows[left])
            predictions[~left] = self.above.predict(rows[~left])
        return predictions


def fit_tree(
    rows: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree by splitting recursively while the Gini impurity decreases.

    Tied splits use the first feature, and leaves with tied class counts predict True.
    """
    n_rows, n_true = len(labels), int(labels.sum())
    leaf = Tree(2 * n_true >= n_rows)
    if not max_depth or n_true in (0, n_rows):
        return leaf
    order = np.argsort(rows, axis=0, kind="stable")
    values = np.take_along_axis(rows, order, axis=0)
    n_left = np.arange(1, n_rows)[:, None]
    n_true_left = labels[order].cumsum(axis=0)[:-1]
    impurity = _gini(n_true_left, n_left) + _gini(n_true - n_true_left, n_rows - n_left)
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(n_left, n_rows - n_left) < min_leaf)
    ] = np.inf
    feature, split_idx = divmod(int(impurity.T.argmin()), n_rows - 1)
    if impurity[split_idx, feature] >= _gini(n_true, n_rows) - 1e-9:
        return leaf
    threshold = float(values[split_idx : split_idx + 2, feature].mean())
    left = rows[:, feature] <= threshold
    children = [
        fit_tree(rows[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (left, ~left)
    ]
    return (
        children[0]
        if children[0] == children[1]
        else Tree(leaf.verdict, feature, threshold, *children)
    )


def _gini(n_true, n_rows):
    return n_true * (n_rows - n_true) / n_rows
