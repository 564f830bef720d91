"""Support vector machine on a precomputed kernel matrix."""

from __future__ import annotations

import numpy as np


def fit(kernel: np.ndarray, positive: np.ndarray, cost: float = 10.0, epochs: int = 60) -> np.ndarray:
    """Signed dual weights by coordinate descent; a margin is ``kernel_row @ weights``.

    The kernel must include the constant 1 that stands for the intercept.
    The two classes get the same total cost, so a rare class counts as much
    as a common one.
    """
    signs = np.where(positive, 1.0, -1.0)
    share = np.where(positive, positive.sum(), (~positive).sum())
    bound = cost * len(signs) / (2.0 * share)
    alpha, margins = np.zeros(len(signs)), np.zeros(len(signs))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(signs)):
            step = (1.0 - signs[i] * margins[i]) / max(kernel[i, i], 1e-12)
            new = min(max(alpha[i] + step, 0.0), bound[i])
            if new != alpha[i]:
                margins += kernel[i] * (signs[i] * (new - alpha[i]))
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3 * cost:
            break
    return alpha * signs
