"""The two optimisers that the in-task fits share."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np

Residuals = Callable[[np.ndarray], np.ndarray]

CONVERGENCE_TOLERANCE = 1e-7
MAX_DAMPING = 1e10


def least_squares(
    residuals: Residuals, start: np.ndarray, iterations: int
) -> np.ndarray:
    """Minimise a sum of squares by Levenberg-Marquardt steps with forward differences."""
    point, errors, damping = start, residuals(start), 1e-3
    nudges = 1e-6 * np.eye(len(start))
    for _ in range(iterations if len(start) else 0):
        slopes = np.array(
            [(residuals(point + nudge) - errors) / 1e-6 for nudge in nudges]
        )
        curvature = slopes @ slopes.T
        gradient = slopes @ errors
        loss = errors @ errors
        while True:
            trial = point - np.linalg.solve(
                curvature + damping * (1 + loss) * np.eye(len(point)), gradient
            )
            trial_errors = residuals(trial)
            if trial_errors @ trial_errors < loss:
                break
            damping *= 10
            if damping > MAX_DAMPING:
                return point
        point, errors, damping = trial, trial_errors, max(damping / 10, 1e-12)
        if loss - errors @ errors <= CONVERGENCE_TOLERANCE * loss:
            break
    return point


@dataclass
class Adam:
    """Adam (Kingma and Ba, 2015) on one flat vector of weights."""

    rate: float
    momentum: np.ndarray | float = 0.0
    energy: np.ndarray | float = 0.0
    steps: int = 0

    def step(self, weights: np.ndarray, gradient: np.ndarray) -> None:
        """Move ``weights`` in place."""
        self.steps += 1
        self.momentum = 0.9 * self.momentum + 0.1 * gradient
        self.energy = 0.999 * self.energy + 0.001 * gradient**2
        direction = self.momentum / (1 - 0.9**self.steps)
        weights -= (
            self.rate
            * direction
            / (np.sqrt(self.energy / (1 - 0.999**self.steps)) + 1e-8)
        )


def flatten(tensors: Mapping[str, np.ndarray]) -> np.ndarray:
    """All tensors as one new vector, in the order of their names."""
    return np.concatenate([tensors[name].ravel() for name in sorted(tensors)])


def unflatten(
    flat: np.ndarray, shapes: Mapping[str, tuple[int, ...]]
) -> dict[str, np.ndarray]:
    """Undo :func:`flatten`. The tensors are views, so they follow the vector as it is trained."""
    names = sorted(shapes)
    pieces = np.split(
        flat, np.cumsum([np.prod(shapes[name], dtype=int) for name in names])[:-1]
    )
    return {name: piece.reshape(shapes[name]) for name, piece in zip(names, pieces)}


def get_shapes(tensors: Mapping[str, np.ndarray]) -> dict[str, tuple[int, ...]]:
    """What :func:`unflatten` needs to rebuild these tensors."""
    return {name: tensor.shape for name, tensor in tensors.items()}
