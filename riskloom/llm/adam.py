"""Adam optimizer (Kingma and Ba, 2015), used to train the two small neural networks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

BETA1 = 0.9
BETA2 = 0.99


def minimize(
    weights: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Update ``weights`` in place, clipping gradients to global norm 1 and decaying the learning rate linearly to 0."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, n_steps + 1):
        grads = grad_fn()
        clip_divisor = max(
            1.0, float(np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - BETA2**step) ** 0.5
            / (1 - BETA1**step)
        )
        for weight, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += (1 - BETA1) * (grad / clip_divisor - m)
            v += (1 - BETA2) * (np.square(grad / clip_divisor) - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
