"""The Adam optimizer (Kingma and Ba, 2015) for the small neural networks in this package."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer that updates ``weights`` in place."""

    def __init__(self, weights: Sequence[np.ndarray]):
        self._weights = weights
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step, given one gradient per weight array."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        state = zip(self._weights, self._means, self._squares, gradients, strict=True)
        for weight, first_moment, second_moment, gradient in state:
            # The 1e-30 stops the moment from decaying into slow denormals when gradients stay zero.
            first_moment += 0.1 * (gradient - first_moment) + 1e-30
            second_moment += 0.001 * (gradient * gradient - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
