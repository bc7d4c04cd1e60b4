"""Logistic regression on counts with yes/no factors.

The likelihood depends only on how many cases each combination of factors has
with and without the outcome. One aggregation gives these counts, two to the
power of the factors at most, whatever the number of rows; the fit then takes a
few Newton steps on them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z_95 = 1.96
MAX_FACTORS, MAX_STEPS, TOLERANCE = 12, 50, 1e-12


def fit_counts(design: np.ndarray, cases: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Maximum-likelihood coefficients and their covariance; None where no finite ones exist."""
    beta = np.zeros(design.shape[1])

    def likelihood(b: np.ndarray) -> float:
        eta = design @ b
        return float(cases @ eta - total @ np.logaddexp(0, eta))

    for _ in range(MAX_STEPS):
        p = 1 / (1 + np.exp(-design @ beta))
        information = design.T @ (design * (total * p * (1 - p))[:, None])
        if np.linalg.cond(information) > 1e12:
            return None
        covariance = np.linalg.inv(information)
        step = covariance @ (design.T @ (cases - total * p))
        before = likelihood(beta)
        while likelihood(beta + step) < before - 1e-9 * abs(before):
            step = step / 2
        beta = beta + step
        if np.abs(step).max() < TOLERANCE * max(1.0, np.abs(beta).max()):
            return beta, covariance
    return None


def odds_ratios(rows: DataFrame, outcome: Column, factors: dict[str, Column], weight: Column) -> DataFrame:
    """``termino, coeficiente, error_estandar, odds_ratio, ic_inferior, ic_superior, nacimientos`` for each factor.

    Each row stands for ``weight`` cases. ``outcome`` and ``factors`` are true or
    false in every row. The first term is the intercept. Where the likelihood has
    no maximum (a factor that never varies, or that settles the outcome), all
    estimates are null.
    """
    if len(factors) > MAX_FACTORS:
        raise ValueError(f"at most {MAX_FACTORS} factors")
    flags = [c.cast("int").alias(f"factor_{i}") for i, c in enumerate(factors.values())]
    counts = rows.select(*flags, outcome.alias("outcome"), weight.alias("weight")).groupBy(*[f"factor_{i}" for i in range(len(factors))]).agg(
        F.sum(F.when(F.col("outcome"), F.col("weight")).otherwise(0)).alias("cases"), F.sum("weight").alias("total"))
    groups = sorted(tuple(r) for r in counts.collect() if r.total)  # a fixed order, so the last digits are the same in every run
    table = np.array(groups, dtype=float).reshape(len(groups), len(factors) + 2)
    design = np.column_stack([np.ones(len(table)), table[:, :-2]])
    fit = fit_counts(design, table[:, -2], table[:, -1]) if len(table) else None
    total = int(sum(g[-1] for g in groups))
    out = []
    for i, name in enumerate(["intercepto", *factors]):
        if fit is None:
            out.append((name, None, None, None, None, None, total))
            continue
        b, error = float(fit[0][i]), float(np.sqrt(fit[1][i, i]))
        limits = [float(np.exp(b + z * error)) for z in (0, -Z_95, Z_95)]
        out.append((name, b, error, *limits, total))
    return rows.sparkSession.createDataFrame(
        out, "termino string, coeficiente double, error_estandar double, odds_ratio double, ic_inferior double, ic_superior double, nacimientos long")
