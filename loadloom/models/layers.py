"""The arithmetic that a task needs to train a small network: dense layers and Adam."""

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np


@dataclass(frozen=True)
class Dense:
    """Layers of the given widths with ReLU between them. All weights live in one flat vector.

    In training, dropout follows every hidden layer but the last; a lone hidden layer has it too.
    Weights and inputs may share a leading axis, which runs over copies of the network.
    """

    widths: Sequence[int]
    dropout: float = 0.0

    @property
    def n_weights(self) -> int:
        return sum((n_in + 1) * n_out for n_in, n_out in pairwise(self.widths))

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        weights = rng.uniform(-1, 1, self.n_weights)
        for matrix in self._matrices(weights):
            matrix /= (len(matrix) - 1) ** 0.5
        return weights

    def forward(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        rng: np.random.Generator | None = None,
    ) -> list[np.ndarray]:
        """The values at every layer, inputs first and outputs last. No `rng` means no dropout."""
        *hidden, output = self._matrices(weights)
        values = [inputs]
        for depth, matrix in enumerate(hidden, 1):
            active = values[-1] @ matrix[..., :-1, :]
            active += matrix[..., -1:, :]
            np.maximum(active, 0.0, out=active)
            if rng is not None and (kept := self._kept_share(depth)) < 1.0:
                active *= rng.random(active.shape, np.float32) < kept
                active *= 1.0 / kept
            values.append(active)
        return [*values, values[-1] @ output[..., :-1, :] + output[..., -1:, :]]

    def backward(
        self, weights: np.ndarray, values: list[np.ndarray], slope: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """From the slope of a training loss at the outputs, its slopes at weights and inputs."""
        gradient = np.empty_like(weights)
        layers = list(
            zip(self._matrices(weights), self._matrices(gradient), strict=True)
        )
        for depth, (matrix, matrix_slope) in reversed(list(enumerate(layers))):
            np.matmul(values[depth].mT, slope, out=matrix_slope[..., :-1, :])
            matrix_slope[..., -1, :] = np.einsum("...ij->...j", slope)
            slope = slope @ matrix[..., :-1, :].mT
            if depth:
                slope *= values[depth] > 0
                if (kept := self._kept_share(depth)) < 1.0:
                    slope *= 1.0 / kept
        return gradient, slope

    def _kept_share(self, depth: int) -> float:
        return 1.0 - self.dropout if depth == 1 or depth < len(self.widths) - 2 else 1.0

    def _matrices(self, weights: np.ndarray) -> list[np.ndarray]:
        """Views of the flat vector, one per layer, with the biases as the last row."""
        matrices, start = [], 0
        for n_in, n_out in pairwise(self.widths):
            end = start + (n_in + 1) * n_out
            matrices.append(
                weights[..., start:end].reshape(*weights.shape[:-1], -1, n_out)
            )
            start = end
        return matrices


class Adam:
    """The optimiser of Kingma and Ba (2015). It updates its own copy of the weights in place."""

    _MEAN_DECAY, _SQUARE_DECAY, _GUARD = 0.9, 0.999, 1e-8

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights = weights.copy()
        self._learning_rate = learning_rate
        # Decaying sums of the gradients and of their squares, and how much weight each has had.
        self._sum = np.zeros_like(weights)
        self._squares = np.zeros_like(weights)
        self._sum_weight = self._squares_weight = 0.0

    def of_row(self, row: int) -> Self:
        """An optimiser that goes on alone with one row of the weights, still in place."""
        own = copy(self)
        own.weights, own._sum, own._squares = (
            self.weights[row],
            self._sum[row],
            self._squares[row],
        )
        return own

    def step(self, gradient: np.ndarray) -> None:
        self._sum *= self._MEAN_DECAY
        self._sum += gradient
        self._squares *= self._SQUARE_DECAY
        self._squares += gradient * gradient
        self._sum_weight = self._sum_weight * self._MEAN_DECAY + 1.0
        self._squares_weight = self._squares_weight * self._SQUARE_DECAY + 1.0
        change = np.sqrt(self._squares)
        change += self._GUARD * self._squares_weight**0.5
        np.divide(self._sum, change, out=change)
        change *= self._learning_rate * self._squares_weight**0.5 / self._sum_weight
        self.weights -= change
