"""Unpenalised logistic regression on binary features, from sufficient statistics.

With a handful of binary features every example falls into one of at most
2^p feature cells, so the likelihood depends only on the per-cell counts
of examples and positives.  Spark computes those counts in one aggregation
over the whole table; Newton's method then runs on the (at most 2^p) cells.
This is the exact maximum-likelihood fit, not an approximation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_NEWTON_STEPS = 100
DIVERGENCE_BOUND = 30.0     # |coefficient| beyond this means the likelihood has no finite maximum


def cell_counts(examples: DataFrame, features: list[str], label: str) -> DataFrame:
    """Per feature cell: number of examples and of positive labels."""
    return examples.groupBy(*features).agg(F.count(F.lit(1)).alias("n"),
                                           F.sum(F.col(label).cast("long")).alias("pos"))


def fit_cells(x: np.ndarray, n: np.ndarray, pos: np.ndarray) -> np.ndarray | None:
    """Newton-Raphson on cell counts; None when no finite maximum exists.

    ``x`` is the design matrix with an intercept column.  A rank-deficient
    design, a fit that keeps growing (separation) or one that does not
    settle returns None.
    """
    if x.shape[0] == 0 or np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    beta = np.zeros(x.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        p = 1.0 / (1.0 + np.exp(-(x @ beta)))
        grad = x.T @ (pos - n * p)
        hess = (x * (n * p * (1 - p))[:, None]).T @ x
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            return None
        beta = beta + step
        if np.max(np.abs(beta)) > DIVERGENCE_BOUND:
            return None
        if np.max(np.abs(step)) < 1e-12:
            return beta
    return None


def fit_logistic(examples: DataFrame, features: list[str], label: str) -> list[tuple[str, float | None]]:
    """``(term, coefficient)`` for the intercept and each feature."""
    cells = cell_counts(examples, features, label).collect()
    x = np.array([[1.0] + [float(r[f]) for f in features] for r in cells]).reshape(len(cells), len(features) + 1)
    n = np.array([float(r["n"]) for r in cells])
    pos = np.array([float(r["pos"]) for r in cells])
    beta = fit_cells(x, n, pos)
    terms = ["intercept"] + features
    return [(t, None if beta is None else float(b)) for t, b in zip(terms, beta if beta is not None else terms)]
