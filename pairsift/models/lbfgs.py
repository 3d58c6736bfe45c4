"""L-BFGS with MLlib's settings, for distributed loss functions that MLlib does not provide."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

TOLERANCE = 1e-6
KEPT_STEPS, KEPT_LOSSES = 10, 20
# Constants for the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
MIN_GAIN, MAX_SLOPE = 1e-4, 0.9
MAX_TRIALS = 10


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimise(
    objective: Objective, weights: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Minimise ``objective``, which returns the loss and its gradient, starting from ``weights``."""
    loss, gradient = objective(weights)
    initial_loss = loss
    history = deque(maxlen=KEPT_STEPS)
    losses = deque([np.inf], maxlen=KEPT_LOSSES)
    for iteration in range(max_iterations):
        grad_norm = np.linalg.norm(gradient)
        if (
            grad_norm <= max(TOLERANCE * loss, 1e-8)
            or max(losses) - loss <= TOLERANCE * initial_loss
        ):
            break
        direction = _search_direction(gradient, history)
        trial = _line_search(
            objective,
            weights,
            loss,
            gradient,
            direction,
            1.0 if iteration else 1 / grad_norm,
        )
        if trial is None and history:
            history.clear()
            direction = -gradient
            trial = _line_search(objective, weights, loss, gradient, direction, 1.0)
        if trial is None:
            break
        history.append((trial.length * direction, trial.gradient - gradient))
        weights = weights + trial.length * direction
        loss = trial.loss
        gradient = trial.gradient
        losses.append(loss)
    return weights


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over recent (step, gradient difference) pairs."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    direction: np.ndarray,
    step_size: float,
) -> _LineSearchTrial | None:
    """Find a step satisfying the strong Wolfe conditions by bracketing and zooming. Return None on failure."""
    initial = _LineSearchTrial(0.0, loss, gradient @ direction, gradient)
    best = initial
    bound = None
    trials_left = MAX_TRIALS
    while trials_left and initial.slope < 0:
        loss, gradient = objective(weights + step_size * direction)
        trial = _LineSearchTrial(step_size, loss, gradient @ direction, gradient)
        was_unbracketed = bound is None
        if not (
            loss <= initial.loss + MIN_GAIN * step_size * initial.slope
            and loss < best.loss
        ):
            bound = trial
        elif abs(trial.slope) <= -MAX_SLOPE * initial.slope:
            return trial
        elif trial.slope * (1 if was_unbracketed else bound.length - best.length) >= 0:
            best, bound = trial, best
        else:
            best = trial
        trials_left = MAX_TRIALS if was_unbracketed and bound else trials_left - 1
        step_size = _cubic_interpolate(best, bound) if bound else 1.5 * step_size
    return None


def _cubic_interpolate(*endpoints: _LineSearchTrial) -> float:
    """Return the step size that minimises the cubic through two trials, clipped away from the endpoints.

    Falls back to the midpoint if the cubic has no minimum.
    """
    left, right = sorted(endpoints, key=lambda trial: trial.length)
    width = np.float64(right.length - left.length)
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
        d2 = np.sqrt(d1**2 - left.slope * right.slope)
        fraction = 1 - (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return left.length + width * (
        np.clip(fraction, 0.1, 0.9) if np.isfinite(fraction) else 0.5
    )
