"""L-BFGS optimizer for fitting a classifier with a few thousand weights to a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 12
_MAX_BACKTRACKS = 30
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-7


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Run L-BFGS from ``x0`` and return the final point. ``objective`` returns (loss, gradient)."""
    x, (loss, gradient) = x0, objective(x0)
    history: deque = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = _descent_direction(gradient, history)
        for _ in range(_MAX_BACKTRACKS):
            new_loss, new_gradient = objective(x + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step = step / 2
        if not loss - new_loss > _TOLERANCE * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        loss = new_loss
        gradient = new_gradient
    return x
