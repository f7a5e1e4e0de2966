"""Gradient descent for small models trained on bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def minimize(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
    constrain: Callable[[], None] = lambda: None,
) -> None:
    """Update ``parameters`` in place with Adam, decaying the learning ``rate`` linearly to 0.

    ``gradient_fn`` returns one array per parameter, and ``constrain`` is called after every step.
    """
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        grads = gradient_fn()
        for param, grad, m, v in zip(
            parameters, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
        constrain()
