"""Cutting a series of counted rates into runs with one rate each."""

from __future__ import annotations

import math

import numpy as np

TOLERANCE = 1e-9


def _run_costs(total: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """cost[i, j]: minus twice the log-likelihood of places i to j - 1 under their common rate; infinite for j <= i."""
    n = np.subtract.outer(np.append(0, np.cumsum(total)), np.append(0, np.cumsum(total))).T.astype(float)
    x = np.subtract.outer(np.append(0, np.cumsum(hits)), np.append(0, np.cumsum(hits))).T.astype(float)
    cost = np.full(n.shape, np.inf)
    run = n > 0
    mixed = run & (x > 0) & (x < n)
    cost[run] = 0
    a, b = x[mixed], (n - x)[mixed]
    cost[mixed] = -2 * (a * np.log(a / (a + b)) + b * np.log(b / (a + b)))
    return cost


def best_runs(total: np.ndarray, hits: np.ndarray) -> list[int]:
    """First places of the runs that explain ``hits`` out of ``total`` (all above 0) at the lowest cost.

    A run costs minus twice its log-likelihood, a cut twice the logarithm of
    the series' length.  Among costs that differ by no more than TOLERANCE the
    fewest cuts win, then the earliest first cut, the earliest second, and so
    on.
    """
    places = len(total)
    cost, cut = _run_costs(total, hits), 2 * math.log(places)
    # rest[k][i]: lowest cost of places i and after in k + 1 runs.  As no run costs less than 0, more cuts than
    # the best cost pays for cannot win.
    rest = [cost[:, places]]
    lowest = rest[0][0]
    while len(rest) < places and len(rest) * cut <= lowest + TOLERANCE:
        rest.append((cost + rest[-1]).min(axis=1))
        lowest = min(lowest, rest[-1][0] + (len(rest) - 1) * cut)
    cuts = next(k for k, costs in enumerate(rest) if costs[0] + k * cut <= lowest + TOLERANCE)
    starts, spent = [0], cuts * cut
    for left in range(cuts - 1, -1, -1):
        at = starts[-1]
        fits = spent + cost[at] + rest[left] <= lowest + TOLERANCE
        starts.append(int(np.argmax(fits)))
        spent += cost[at, starts[-1]]
    return starts
