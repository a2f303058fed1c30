"""Logistic regression over sparse yes/no features, for two or more ordered grades.

``P(grade <= k) = 1 / (1 + exp(weights . features - threshold[k]))``: one weight for
each feature serves all grades.  The fit maximises the probability of the grades
themselves, each the difference of two neighbouring terms.  An absolute-value penalty
sets most weights to 0.
Data are pairs (row, feature), so rows may hold any number of features.
"""

from __future__ import annotations

import numpy as np

STEPS = 400
# Thresholds stay so far apart, so that every grade keeps some probability.
GAP = 0.05


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(
    grades: np.ndarray, row: np.ndarray, feature: np.ndarray, size: int, penalty: float, least: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``size`` features and one threshold for each grade above 0.

    Features of fewer than ``least`` rows weigh nothing.  If only one grade occurs,
    the thresholds alone say so.  Accelerated proximal gradient steps, sized by the
    largest curvature.
    """
    n, top = len(grades), int(grades.max(initial=0))
    if top == 0 or grades.min() == top:
        return np.zeros(size), np.full(max(top, 1), -40.0 if top else 40.0)
    used, column = np.unique(feature, return_inverse=True)
    keep = (np.bincount(column) >= least)[column]
    row, column, m = row[keep], column[keep], len(used)

    def totals(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, w[column], n)

    def gather(error: np.ndarray) -> np.ndarray:
        return np.bincount(column, error[row], m)

    direction = np.ones(m)
    for _ in range(15):
        grown = gather(totals(direction))
        norm = np.linalg.norm(grown)
        direction = grown / max(norm, 1e-12)
    rate = 4 * n / (top * (1.1 * norm + n))

    every, apart = np.arange(n), GAP * np.arange(top)
    above = grades[:, None] >= np.arange(1, top + 1)[None, :]
    share = np.clip(above.mean(axis=0), 1 / (n + 1), 1 - 1 / (n + 1))
    w, look = np.zeros(m), np.zeros(m)
    t = np.log(1 / share - 1)
    look_t, momentum = t.copy(), 1.0
    for _ in range(STEPS):
        # Probability of the grade or more, for grades 0 to one above the top.
        reach = np.hstack([np.ones((n, 1)), sigmoid(totals(look)[:, None] - look_t[None, :]), np.zeros((n, 1))])
        low, high = reach[every, grades], reach[every, grades + 1]
        new = look - rate * gather((low + high - 1) / n)
        new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
        slope = reach * (1 - reach) / (n * np.maximum(low - high, 1e-9))[:, None]
        pull_t = np.bincount(grades, slope[every, grades], top + 2) - np.bincount(grades + 1, slope[every, grades + 1], top + 2)
        new_t = np.maximum.accumulate(look_t - rate * pull_t[1:-1] - apart) + apart
        if (look - new) @ (new - w) + (look_t - new_t) @ (new_t - t) > 0:
            momentum = 1.0  # it ran past the minimum
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        pull = (momentum - 1) / following
        look, look_t = new + pull * (new - w), new_t + pull * (new_t - t)
        w, t, momentum = new, new_t, following
    weights = np.zeros(size)
    weights[used] = w
    return weights, t
