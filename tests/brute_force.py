"""Brute-force reference implementations used to verify the library's results."""

import csv
import math
import re
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
from ledgerlens.functions.text import WHITE_SPACE

TEXT_FIELDS = (
    "invoice_no",
    "invoice_date",
    "customer_id",
    "stock_code",
    "quantity",
    "price",
)


def parse_decimal(text: str | None) -> Decimal | None:
    text = (text or "").strip(WHITE_SPACE)
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return Decimal(text) if is_number else None


def number(text: str | None) -> float | None:
    value = parse_decimal(text)
    return float(value) if value is not None and math.isfinite(value) else None


def customer_id(text: str | None) -> int | None:
    value = parse_decimal(text)
    if value is None or value.copy_abs() > 10**19:
        return None
    rounded = int(value.to_integral_value(ROUND_HALF_EVEN))
    return rounded if -(2**63) <= rounded < 2**63 else None


def parse_timestamp(text: str | None) -> datetime | None:
    text = (text or "").strip(WHITE_SPACE)
    try:
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?", text, re.ASCII
        ):
            return datetime.fromisoformat(text)
        if re.fullmatch(r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", text, re.ASCII):
            return datetime.strptime(text, "%m/%d/%Y %H:%M")
    except ValueError:
        pass
    return None


def fields(record: bytes) -> list[str]:
    return next(csv.reader([record.decode(errors="ignore")]))


def parse_header(content: bytes) -> list[str]:
    return fields(content.split(b"\n")[0].removeprefix(b"\xef\xbb\xbf"))


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(right - point, axis=1) for point in left])


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for distances, label in zip(pairwise_distances(points, points), labels):
        same_cluster = labels == label
        a = distances[same_cluster].sum() / max(same_cluster.sum() - 1, 1)
        b = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append(
            (b - a) / max(a, b) if same_cluster.sum() > 1 and max(a, b) else 0.0
        )
    return float(np.mean(scores))


def centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def lloyd(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm and return the final labels, distances and iteration count."""
    for iteration in range(1, 301):
        labels = pairwise_distances(centers, points).argmin(axis=0)
        new_centers = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centers)
            ]
        )
        centers, shift = new_centers, ((new_centers - centers) ** 2).sum()
        if shift <= 1e-4:
            break
    distances = pairwise_distances(centers, points)
    return distances.argmin(axis=0), distances.min(axis=0), iteration


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost across ten converged k-means++ runs."""
    rng, costs = np.random.default_rng(k), []
    for _ in range(10):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            weights = pairwise_distances(centers, points).min(axis=0) ** 2
            centers = np.vstack(
                [centers, rng.choice(points, p=weights / weights.sum())]
            )
        costs.append((lloyd(points, centers)[1] ** 2).sum())
    return min(costs)


def lstm_state(weights: dict[str, np.ndarray], context) -> np.ndarray:
    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    hidden = cell = np.zeros(len(weights["seq_recurrent"]))
    for token in filter(None, context):
        gates = (
            weights["seq_embedding"][token] @ weights["seq_input"]
            + weights["seq_bias"][0]
        )
        i, f, g, o = (gates + hidden @ weights["seq_recurrent"]).reshape(4, -1)
        cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
        hidden = sigmoid(o) * np.tanh(cell)
    return hidden


def next_token_probabilities(
    weights: dict[str, np.ndarray], context, n_tokens: int
) -> np.ndarray:
    logits = (
        lstm_state(weights, context) @ weights["seq_out_w"] + weights["seq_out_b"][0]
    )
    exp_logits = np.exp(logits[:n_tokens])
    return exp_logits / exp_logits.sum()


def isolation_scores(points: np.ndarray, n_trees: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    sample_size = min(256, len(points))
    path_lengths = np.zeros(len(points))

    def avg_path_length(m):
        return 2 * sum(1 / i for i in range(1, m)) - 2 * (m - 1) / m

    def grow_tree(sample, indices, depth):
        splittable_axes = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_axes):
            path_lengths[indices] += depth + avg_path_length(len(sample))
            return
        axis = rng.choice(splittable_axes)
        threshold = rng.uniform(sample[:, axis].min(), sample[:, axis].max())
        grow_tree(
            sample[sample[:, axis] <= threshold],
            indices[points[indices, axis] <= threshold],
            depth + 1,
        )
        grow_tree(
            sample[sample[:, axis] > threshold],
            indices[points[indices, axis] > threshold],
            depth + 1,
        )

    for _ in range(n_trees):
        grow_tree(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    return 2 ** (-path_lengths / n_trees / avg_path_length(sample_size))
