"""L-BFGS optimisation for the classifiers' smooth, convex loss functions."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS (Liu and Nocedal, 1989) from the zero vector. ``loss_fn`` returns the loss and its gradient."""
    params = np.zeros(n_params)
    history = deque(maxlen=12)
    loss, gradient = loss_fn(params)
    for _ in range(max_iter):
        direction = -_precondition(gradient, history)
        step = 1.0
        while (trial := loss_fn(params + step * direction))[0] > loss + 1e-4 * step * (
            gradient @ direction
        ):
            if (step := step / 2) < 1e-10:
                return params
        param_delta = step * direction
        grad_delta = trial[1] - gradient
        if param_delta @ grad_delta <= 1e-10:
            return params + param_delta
        history.append((param_delta, grad_delta))
        params, (loss, gradient) = params + param_delta, trial
    return params


def _precondition(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    alphas = []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ gradient / (param_delta @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    gradient = gradient * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        gradient = (
            gradient
            + (alpha - grad_delta @ gradient / (param_delta @ grad_delta)) * param_delta
        )
    return gradient
