"""Cut a series into stretches of straight lines at the least total cost."""

from __future__ import annotations

import numpy as np


def line_errors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``errors[i, j]``: squared residuals of the least-squares line through points ``i`` to ``j - 1``."""
    # Centred values keep the running sums small.
    x, y = x - x.mean(), y - y.mean()
    sums = [np.append(0, np.cumsum(v)) for v in (np.ones(len(x)), x, y, x * x, x * y, y * y)]
    n, sx, sy, sxx, sxy, syy = (s[None, :] - s[:, None] for s in sums)
    n = np.maximum(n, 1)
    vxx, vxy, vyy = sxx - sx * sx / n, sxy - sx * sy / n, syy - sy * sy / n
    slope = np.divide(vxy, vxx, out=np.zeros_like(vxy), where=vxx > 1e-9)
    return np.maximum(vyy - slope * vxy, 0)


def best_cuts(x: np.ndarray, y: np.ndarray, penalty: float, least_points: int) -> list[int]:
    """First point of each stretch in the cheapest cut: squared residuals plus ``penalty`` for each stretch.

    If there are several stretches, each has at least ``least_points`` points.
    Ties go to fewer stretches, and then to earlier cuts.
    """
    n = len(x)
    errors = line_errors(x, y)
    # From each point on: the least cost of the rest, its number of stretches, and where its second stretch starts.
    cost, count, then = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    cost[n] = 0
    for i in range(n - least_points, -1, -1):
        ends = np.arange(i + least_points, n + 1)
        total = errors[i, ends] + penalty + cost[ends]
        tied = ends[total <= total.min() + 1e-9]
        # The first of the tied ends with the fewest stretches behind it.
        then[i] = tied[np.argmin(count[tied])]
        cost[i], count[i] = total.min(), count[then[i]] + 1
    if cost[0] >= errors[0, n] + penalty - 1e-9:
        return [0]
    cuts = [0]
    while then[cuts[-1]] < n:
        cuts.append(int(then[cuts[-1]]))
    return cuts
