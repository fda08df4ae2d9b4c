"""The Adam optimizer (Kingma and Ba 2015), with state that can be averaged across tasks."""

import math
from dataclasses import dataclass, field

import numpy as np

from ledgerlens.functions.vectors import Workspace, chunk_slices
from ledgerlens.models.weights import Weights

# Decay rates of the first and second moments, and an epsilon to avoid division by zero.
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-7
# Sized so that a chunk of weights fits in the CPU cache with its gradients and moments.
_WEIGHTS_PER_CHUNK = 32_768


@dataclass
class Adam:
    """Optimizer state: a flat weight vector and the gradient's first and second moment estimates."""

    shapes: dict[str, tuple[int, ...]]
    learning_rate: float
    parameters: np.ndarray
    moments: np.ndarray
    steps: int
    space: Workspace = field(default_factory=Workspace, compare=False, repr=False)

    @classmethod
    def start(cls, weights: Weights, learning_rate: float) -> "Adam":
        params = np.concatenate([matrix.ravel() for matrix in weights.values()]).astype(
            np.float32
        )
        shapes = {name: matrix.shape for name, matrix in weights.items()}
        return cls(
            shapes,
            learning_rate,
            params,
            np.zeros((2, len(params)), dtype=np.float32),
            0,
        )

    def resumed(
        self, parameters: np.ndarray, moments: np.ndarray, steps: int
    ) -> "Adam":
        """Return a new optimizer with the same configuration and a copy of the given state."""
        return Adam(
            self.shapes, self.learning_rate, parameters.copy(), moments.copy(), steps
        )

    def named(self, vector: np.ndarray) -> Weights:
        """Unflatten ``vector`` into named matrix views."""
        ends = np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        views = np.split(vector, ends[:-1])
        return {
            name: view.reshape(shape)
            for (name, shape), view in zip(self.shapes.items(), views)
        }

    def step(self, gradients: Weights) -> None:
        """Update the parameters in place, so that existing views reflect the update."""
        layer_grads = [gradients[name].ravel() for name in self.shapes]
        flat_grad = self.space.array(
            "gradient", self.parameters.shape, np.result_type(*layer_grads)
        )
        np.concatenate(layer_grads, out=flat_grad)
        self.steps += 1
        step_size = (
            self.learning_rate
            * math.sqrt(1 - _BETA_2**self.steps)
            / (1 - _BETA_1**self.steps)
        )
        for chunk in chunk_slices(len(flat_grad), _WEIGHTS_PER_CHUNK):
            gradient, (mean, mean_square) = flat_grad[chunk], self.moments[:, chunk]
            mean += (1 - _BETA_1) * (gradient - mean)
            mean_square += (1 - _BETA_2) * (gradient * gradient - mean_square)
            self.parameters[chunk] -= (
                step_size * mean / (np.sqrt(mean_square) + _EPSILON)
            )
