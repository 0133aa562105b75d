"""Pearson's correlation for use inside tasks, over arrays in which NaN marks a missing value."""

import numpy as np


def pearson(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of complete pairs and their correlation along the last axis.

    The correlation is NaN where a side is constant over those pairs.
    """
    paired = ~(np.isnan(left) | np.isnan(right))
    pairs = paired.sum(axis=-1)

    def centred(side: np.ndarray) -> np.ndarray:
        # Taking off an actual value first makes a constant side exactly zero.
        lowest = np.where(paired, side, np.inf).min(axis=-1, keepdims=True)
        shifted = np.where(paired, side - lowest, 0.0)
        return (
            shifted - (shifted.sum(axis=-1) / np.maximum(pairs, 1))[..., None]
        ) * paired

    x, y = centred(left), centred(right)
    with np.errstate(invalid="ignore"):
        return pairs, np.vecdot(x, y) / np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))


def pearson_matrix(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """:func:`pearson` for every row of ``left`` with every row of ``right``, by matrix products.

    A third matrix marks the entries that cancellation may have spoilt, to be taken again directly.
    """
    has_x, has_y = (1.0 - np.isnan(side) for side in (left, right))
    x, y = (np.nan_to_num(side - _row_midpoints(side)) for side in (left, right))
    pairs = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    squares_x = (x * x) @ has_y.T
    squares_y = has_x @ (y * y).T
    with np.errstate(invalid="ignore", divide="ignore"):
        spread_x = squares_x - sum_x**2 / pairs
        spread_y = squares_y - sum_y**2 / pairs
        correlation = (x @ y.T - sum_x * sum_y / pairs) / np.sqrt(spread_x * spread_y)
    unsure = (spread_x <= 1e-6 * squares_x) | (spread_y <= 1e-6 * squares_y)
    return pairs.astype(np.int64), np.clip(correlation, -1, 1), unsure


def _row_midpoints(rows: np.ndarray) -> np.ndarray:
    places = (~np.isnan(rows)).sum(axis=1, keepdims=True) // 2
    return np.take_along_axis(np.sort(rows, axis=1), places, axis=1)
