"""Logistic regression whose data stay spread over the cluster.

Each step of Newton's method needs only sums over all rows: one for the
likelihood, one per term for its slope and one per pair of terms for its
curvature. Rows with equal values are counted together first.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netstats.operators.iterate import materialize

STEPS = 100  # far more than a concave likelihood needs; each step at least keeps it


def fit_log_odds(rows: DataFrame, terms: list[str], outcome: str, tolerance: float = 1e-9
                 ) -> dict[str, float] | None:
    """Weights of ``terms`` and of ``base`` in the log odds of ``outcome``, or None if it never varies.

    They maximise the log-likelihood less half the sum of the terms' squared weights.
    """
    counted = materialize(rows.groupBy(*terms, F.col(outcome).cast("double").alias("y"))
                          .agg(F.count(F.lit(1)).cast("double").alias("n")))
    total = counted.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("y")).alias("y")).first()
    if not total["n"] or total["y"] in (0, total["n"]):
        return None
    names = ["base", *terms]
    x = [F.lit(1.0), *[F.col(t).cast("double") for t in terms]]
    penalty = np.diag([0.0] + [1.0] * len(terms))
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]

    def sums(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z = sum((F.lit(float(b)) * c for b, c in zip(beta, x, strict=True)), F.lit(0.0))
        p = 1 / (1 + F.exp(-z))
        # ln(1 + e^z) without overflow
        likelihood = F.col("n") * (F.col("y") * z - F.greatest(z, F.lit(0.0)) - F.log1p(F.exp(-F.abs(z))))
        row = counted.withColumns({"_p": p, "_l": likelihood}).agg(
            F.sum("_l"), *[F.sum(F.col("n") * (F.col("y") - F.col("_p")) * c) for c in x],
            *[F.sum(F.col("n") * F.col("_p") * (1 - F.col("_p")) * x[i] * x[j]) for i, j in pairs]).first()
        curvature = penalty.copy()
        for (i, j), value in zip(pairs, row[1 + len(x):], strict=True):
            curvature[i, j] += value
            curvature[j, i] = curvature[i, j]
        return (row[0] - beta @ penalty @ beta / 2, np.array(row[1:1 + len(x)]) - penalty @ beta, curvature)

    beta = np.zeros(len(x))
    value, slope, curvature = sums(beta)
    for _ in range(STEPS):
        step = np.linalg.solve(curvature, slope)
        if np.abs(step).max() < tolerance:
            break
        following = sums(beta + step)
        while following[0] < value - 1e-9 * abs(value):
            step /= 2
            following = sums(beta + step)
        beta, (value, slope, curvature) = beta + step, following
    return dict(zip(names, beta.tolist(), strict=True))
