"""Logistic regression on sparse rows, fitted by limited-memory BFGS (Nocedal, 1980)."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from curvematch.llm.kernels.arrays import segment_sums

MAX_STEPS = 200
HISTORY_SIZE = 10
TOLERANCE = 1e-7

# Maps parameters to a loss and its gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class Examples(NamedTuple):
    """CSR layout: example i has feature indices `places[offsets[i]:offsets[i + 1]]` and sample weight `weights[i]`."""

    places: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def sparse_sums(
    values: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the `values` at each sparse row's `indices`."""
    return segment_sums(values.take(indices), offsets, np.float64)


def fit_scaled(
    examples: Examples, scales: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the coefficients and intercept on binary features multiplied by `scales`, with an L2 `penalty`."""
    row_lengths = np.diff(examples.offsets)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients = parameters[:-1]
        logits = (
            sparse_sums(coefficients * scales, examples.places, examples.offsets)
            + parameters[-1]
        )
        loss, residuals = _log_loss(logits, examples.labels, examples.weights)
        gradient = (
            scales
            * np.bincount(
                examples.places, np.repeat(residuals, row_lengths), len(scales)
            )
            + penalty * coefficients
        )
        return loss + penalty / 2 * np.sum(coefficients**2), np.append(
            gradient, residuals.sum()
        )

    parameters = minimize(objective, np.zeros(len(scales) + 1))
    return parameters[:-1], float(parameters[-1])


def minimize(objective: Objective, parameters: np.ndarray) -> np.ndarray:
    """Return the minimiser of a smooth convex function, using L-BFGS with a backtracking line search."""
    history = deque(maxlen=HISTORY_SIZE)
    loss, gradient = objective(parameters)
    for _ in range(MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(parameters + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        parameters, (loss, gradient) = parameters + step, trial
        if improvement <= TOLERANCE * max(loss, 1) or _dot(step, grad_diff) <= 0:
            break
        history.append((step, grad_diff))
    return parameters


def _log_loss(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted log loss and its gradient with respect to the logits."""
    return _dot(weights, np.logaddexp(0, logits) - targets * logits), weights * (
        sigmoid(logits) - targets
    )


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.sqrt(_dot(gradient, gradient)), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    direction *= _dot(*history[-1]) / _dot(history[-1][1], history[-1][1])
    for step, grad_diff in history:
        direction += (
            alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff)
        ) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product with a fixed summation order, so results do not depend on the thread count."""
    return float(np.sum(a * b))
