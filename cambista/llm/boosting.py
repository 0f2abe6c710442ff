"""Gradient-boosted trees over counted feature cells, applied as SQL expressions.

Features are small whole numbers, so equal rows collapse into cells. Fitting needs only
the number of positive and negative rows of each cell, which Spark counts; the number of
cells is bounded by the features' ranges, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TREES, DEPTH, RATE, SMOOTHING = 30, 3, 0.3, 5.0


@dataclass(frozen=True)
class Split:
    """Rows with ``feature`` of at most ``most`` go to ``low``; leaves are plain numbers."""

    feature: int
    most: int
    low: Split | float
    high: Split | float

    def apply(self, row: Callable[[int], Column]) -> Column:
        low, high = (x.apply(row) if isinstance(x, Split) else F.lit(float(x)) for x in (self.low, self.high))
        return F.when(row(self.feature) <= self.most, low).otherwise(high)

    def of(self, cells: np.ndarray) -> np.ndarray:
        low, high = (x.of(cells) if isinstance(x, Split) else x for x in (self.low, self.high))
        return np.where(cells[:, self.feature] <= self.most, low, high)


def _grow(cells: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int) -> Split | float:
    """The tree that lowers the logistic loss most, by second-order gains."""
    value = lambda at: slope[at].sum() ** 2 / (curve[at].sum() + SMOOTHING)
    every = np.ones(len(cells), bool)
    best, found = value(every) + 1e-6, None
    for feature in range(cells.shape[1] if depth else 0):
        for most in np.unique(cells[:, feature])[:-1]:
            low = cells[:, feature] <= most
            if (gain := value(low) + value(~low)) > best:
                best, found = gain, (feature, int(most), low)
    if found is None:
        return float(RATE * slope.sum() / (curve.sum() + SMOOTHING))
    feature, most, low = found
    return Split(feature, most, _grow(cells[low], slope[low], curve[low], depth - 1), _grow(cells[~low], slope[~low], curve[~low], depth - 1))


def boost(cells: np.ndarray, positive: np.ndarray, negative: np.ndarray) -> list[Split]:
    """Trees whose summed values are the log-odds of a positive row."""
    trees, score = [], np.zeros(len(cells))
    for _ in range(TREES if len(cells) else 0):
        p = 1 / (1 + np.exp(-score))
        slope = positive * (1 - p) - negative * p
        tree = _grow(cells, slope, (positive + negative) * p * (1 - p), DEPTH)
        if not isinstance(tree, Split):
            break
        trees.append(tree)
        score = score + tree.of(cells)
    return trees


def calibrated(trees: list[Split], cells: np.ndarray, positive: np.ndarray, negative: np.ndarray, precision: float) -> float:
    """The lowest score from which on held-out rows reach ``precision``; infinite if none does."""
    if not trees or not len(cells):
        return float("inf")
    score = sum(t.of(cells) for t in trees)
    order = np.argsort(-score, kind="stable")
    good, bad = np.cumsum(positive[order]), np.cumsum(negative[order])
    last = np.append(score[order][1:] != score[order][:-1], True)
    right = last & (good >= precision * (good + bad + 1))
    return float(score[order][right].min()) if right.any() else float("inf")
