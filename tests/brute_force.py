"""Brute-force NumPy reference implementations of the statistical functions."""

import math

import numpy as np


def pearson(x, y) -> tuple[float, float]:
    """Return Pearson's r and its two-sided p-value, by integrating the null distribution of r."""
    r = float(np.corrcoef(x, y)[0, 1])

    def tail_area(lower_bound: float) -> float:
        angles = np.linspace(math.asin(lower_bound), math.pi / 2, 400_001)
        return np.trapezoid(np.cos(angles) ** (len(x) - 3), angles)

    return r, float(tail_area(abs(r)) / tail_area(0))


def mann_whitney(x, y) -> tuple[float, float]:
    """Return the pairwise U statistic and the one-sided p-value (x > y, normal approximation)."""
    x, y = np.asarray(x), np.asarray(y)
    u = float((np.sign(x[:, None] - y[None, :]) + 1).sum() / 2)
    n, n_pairs = len(x) + len(y), len(x) * len(y)
    _, tie_counts = np.unique(np.concatenate([x, y]), return_counts=True)
    std = math.sqrt(
        n_pairs / 12 * (n + 1 - (tie_counts**3 - tie_counts).sum() / (n * (n - 1)))
    )
    return u, math.erfc((u - n_pairs / 2 - 0.5) / std / math.sqrt(2)) / 2


def roc_auc(labels, scores) -> float:
    """Return the probability that a random positive example outscores a random negative one."""
    positive = scores[labels == 1]
    negative = scores[labels == 0]
    return mann_whitney(positive, negative)[0] / (len(positive) * len(negative))


def least_squares(features, labels) -> np.ndarray:
    """Fit ordinary least squares and return the coefficients followed by the intercept."""
    return np.linalg.lstsq(add_intercept_column(features), np.asarray(labels, float))[0]


def logistic_regression(features, labels, weights) -> np.ndarray:
    """Minimize weighted log loss plus an L2 penalty of ``0.5 * ||w||^2`` with Newton's method."""
    x = add_intercept_column(features)
    labels = np.asarray(labels)
    weights = np.asarray(weights)
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    coefs = np.zeros(x.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-x @ coefs))
        gradient = x.T @ (weights * (probs - labels)) + penalty @ coefs
        coefs -= np.linalg.solve(
            (x.T * weights * probs * (1 - probs)) @ x + penalty, gradient
        )
    return coefs


def r_squared(actual, predicted) -> float:
    """Return the fraction of variance explained by the predictions."""
    actual = np.asarray(actual, float)
    return 1 - np.mean((actual - predicted) ** 2) / actual.var()


def add_intercept_column(features) -> np.ndarray:
    """Return the feature matrix with a trailing column of ones for the intercept."""
    return np.column_stack([np.asarray(features, float), np.ones(len(features))])
