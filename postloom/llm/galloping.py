"""Intersect sorted arrays with galloping search, in time that scales with the shorter array.

Each search starts from the position of a smaller value, doubles its step until it overshoots, and
then binary-searches the last step. See Bentley and Yao, "An Almost Optimal Algorithm for Unbounded
Searching" (1976). To vectorize the searches, every 16th value is located first, recursively, and
its position is the starting point for the values that follow it.
"""

import numpy as np

FOLLOWERS = 16


def intersect(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in each of two strictly increasing arrays."""
    if len(first) > len(second):
        return intersect(second, first)[::-1]
    positions = _lower_bounds(first, second)
    matches = np.flatnonzero(second.take(positions, mode="clip") == first)
    return matches, positions[matches]


def _lower_bounds(targets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the number of `values` smaller than each target."""
    if len(targets) <= FOLLOWERS:
        positions = np.zeros(len(targets), np.int64)
    else:
        positions = np.repeat(_lower_bounds(targets[::FOLLOWERS], values), FOLLOWERS)[
            : len(targets)
        ]

    def advance(searches: np.ndarray, step: int) -> np.ndarray:
        """Advance by `step` the searches that would not overshoot their target, and return them."""
        next_positions = positions[searches] + step
        can_advance = (next_positions <= len(values)) & (
            values.take(next_positions - 1, mode="clip") < targets[searches]
        )
        positions[searches[can_advance]] += step
        return searches[can_advance]

    active_by_level = [np.arange(len(targets))]
    while len(active_by_level[-1]):
        active_by_level.append(
            advance(active_by_level[-1], 1 << (len(active_by_level) - 1))
        )
    for level in reversed(range(1, len(active_by_level) - 1)):
        advance(active_by_level[level], 1 << (level - 1))
    return positions
