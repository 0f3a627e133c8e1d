"""The cube method: round inclusion probabilities to 0 or 1 while preserving weighted totals.

See Deville and Tillé, "Efficient balanced sampling: the cube method" (2004). In both phases,
``balance`` has one row per sampling unit and one column per balancing constraint.
"""

from itertools import product

import numpy as np

_TOLERANCE = 1e-9


def flight(
    probs: np.ndarray, balance: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the flight phase, leaving at most as many fractional probabilities as constraints.

    This is a random walk in the null space of the constraints. Each step moves forward or backward
    to a face of the cube, with probabilities that preserve every unit's expected value. The
    direction maximizes the change in the first undecided unit, so units listed last tend to remain
    undecided.
    """
    probs = probs.copy()
    scaled = balance / np.maximum(np.abs(balance).max(axis=0), _TOLERANCE)
    undecided = np.flatnonzero(_is_fractional(probs))
    while len(undecided):
        current_probs = probs[undecided]
        std = np.sqrt(current_probs * (1 - current_probs))
        basis, singular_values, _ = np.linalg.svd(
            scaled[undecided] * std[:, None], full_matrices=False
        )
        basis = basis[:, singular_values > singular_values[0] * 1e-12]
        is_movable = (basis * basis).sum(axis=1) < 1 - _TOLERANCE
        if not is_movable.any():
            break
        pivot = is_movable.argmax()
        direction = -basis @ basis[pivot]
        direction[pivot] += 1
        direction *= std

        upper_ratio = direction / (1 - current_probs)
        lower_ratio = direction / current_probs
        forward_step = 1 / max(upper_ratio.max(), -lower_ratio.min())
        backward_step = 1 / max(lower_ratio.max(), -upper_ratio.min())
        is_forward = rng.random() * (forward_step + backward_step) < backward_step
        probs[undecided] = current_probs + direction * (
            forward_step if is_forward else -backward_step
        )
        undecided = undecided[_is_fractional(probs[undecided])]
    return np.where(_is_fractional(probs), probs, probs.round())


def run_landing_phase(probs: np.ndarray, balance: np.ndarray) -> np.ndarray:
    """Round the few undecided units, minimizing the constraint errors in lexicographic order."""
    undecided = np.flatnonzero(_is_fractional(probs))

    def compute_errors(assignment: tuple[int, ...]) -> list[float]:
        return (
            np.abs((assignment - probs[undecided]) @ balance[undecided])
            .round(6)
            .tolist()
        )

    rounded = probs.round()
    rounded[undecided] = min(product((1, 0), repeat=len(undecided)), key=compute_errors)
    return rounded


def _is_fractional(probs: np.ndarray) -> np.ndarray:
    return np.abs(probs - 0.5) < 0.5 - _TOLERANCE
