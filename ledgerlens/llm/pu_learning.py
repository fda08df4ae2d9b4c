"""Non-negative positive-unlabelled learning (Kiryo, Niu, du Plessis and Sugiyama 2017).

Unlabelled rows are positive with probability ``prior``. With no labelled negatives, the negative
risk is estimated as the loss of classifying all unlabelled rows as negative, minus ``prior`` times
the loss of classifying the positives as negative. The true risk is non-negative, but overfitting
can drive the estimate below zero. When it does, the step performs gradient ascent on that term.
"""

from typing import NamedTuple

import numpy as np

from ledgerlens.models.adam import Adam


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.n_rows)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.column, self.value * row_weights[self.row], n_columns)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def risk_gradients(
    positive_margins: np.ndarray, unlabelled_margins: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nnPU sigmoid-loss gradients with respect to the margins of both samples."""
    positive_probs = sigmoid(positive_margins)
    unlabelled_probs = sigmoid(unlabelled_margins)
    positive_grad = (
        prior * positive_probs * (1 - positive_probs) / len(positive_margins)
    )
    unlabelled_grad = (
        unlabelled_probs * (1 - unlabelled_probs) / len(unlabelled_margins)
    )
    negative_risk = unlabelled_probs.mean() - prior * positive_probs.mean()
    if negative_risk < 0:
        return positive_grad, -unlabelled_grad
    return -2 * positive_grad, unlabelled_grad


def fit_linear(
    positive: SparseRows,
    unlabelled: SparseRows,
    prior: float,
    initial_params: np.ndarray,
    steps: int,
    learning_rate: float,
    l1: float,
) -> np.ndarray:
    """Fit a linear model with full-batch Adam. Return non-negative weights followed by the bias."""
    optimizer = Adam.start({"all": initial_params}, learning_rate)
    weights = optimizer.parameters[:-1]
    bias = optimizer.parameters[-1:]
    samples = (positive, unlabelled)
    for _ in range(steps):
        margin_grads = risk_gradients(
            *(rows.times(weights) + bias for rows in samples), prior
        )
        gradient = sum(
            rows.transposed_times(grad, len(weights))
            for rows, grad in zip(samples, margin_grads)
        )
        optimizer.step(
            {"all": np.append(gradient + l1, sum(grad.sum() for grad in margin_grads))}
        )
        np.maximum(weights, 0, out=weights)
    return optimizer.parameters.astype(float)
