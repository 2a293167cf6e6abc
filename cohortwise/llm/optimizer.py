"""Gradient descent for small models trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

_MOMENTUM = 0.9
_SCALE_MEMORY = 0.999
_EPSILON = 1e-8


def minimize(
    grad_fn: Callable[..., Sequence[np.ndarray]],
    initial_params: Sequence[np.ndarray],
    num_steps: int,
    rate: float,
) -> list[np.ndarray]:
    """Minimize a loss with Adam (Kingma and Ba, 2015), using gradients from ``grad_fn(*params)``."""
    params = [np.array(param, dtype=np.float64) for param in initial_params]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = rate * np.sqrt(1 - _SCALE_MEMORY**step) / (1 - _MOMENTUM**step)
        for param, grad, m, v in zip(
            params, grad_fn(*params), first_moments, second_moments
        ):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SCALE_MEMORY) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + _EPSILON)
    return params
