"""Optimization routines for small convex models trained on a bounded sample."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Weights are log odds, so a larger step would overshoot the region where the gradient is informative.
_MAX_STEP_SIZE = 3.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Objective,
    preconditioner: np.ndarray,
    tolerance: float = 1e-3,
    max_steps: int = 500,
    history_size: int = 8,
) -> np.ndarray:
    """Minimize ``objective``, which returns a loss and its gradient, with L-BFGS starting from zero weights.

    ``preconditioner`` estimates each weight's inverse curvature, which matters because feature frequencies vary
    widely. Stops when the relative loss improvement is within ``tolerance`` for three consecutive steps.
    """
    weights = np.zeros(len(preconditioner))
    loss, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=history_size)
    stalled_steps = 0
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * grad_diff
        direction *= preconditioner * (
            history[-1][2] / (preconditioner @ np.square(history[-1][1]))
            if history
            else 1
        )
        for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / curvature) * step

        direction /= max(1.0, np.abs(direction).max() / _MAX_STEP_SIZE)
        for _ in range(40):
            new_loss, new_gradient = objective(weights + direction)
            if new_loss <= loss + 1e-4 * (gradient @ direction):
                break
            direction /= 4
        else:
            return weights
        if (curvature := direction @ (new_gradient - gradient)) > 1e-12:
            # The history dominates memory use and only affects the search direction, so float32 is sufficient.
            history.append(
                (
                    direction.astype(np.float32),
                    (new_gradient - gradient).astype(np.float32),
                    curvature,
                )
            )
        stalled_steps = (
            stalled_steps + 1 if loss - new_loss <= tolerance * abs(loss) else 0
        )
        weights = weights + direction
        loss = new_loss
        gradient = new_gradient
        if stalled_steps == 3:
            return weights
    logging.getLogger(__name__).warning(
        "Training had not converged after %d steps.", max_steps
    )
    return weights


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Fit an L2-regularized logistic regression on dense features and return its weights."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + ridge * (weights @ weights) / 2
        )
        return loss, features.T @ (sigmoid(logits) - labels) + ridge * weights

    return minimize(
        objective, 1 / (ridge + np.square(features).sum(axis=0)), tolerance=1e-7
    )
