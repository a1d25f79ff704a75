"""Cox's proportional hazards model, fitted by Newton steps over sums that Spark makes for each month.

The partial likelihood needs, for every month in which sets retire, sums over all sets that last at least as long. Sets
are summed by their own month in one aggregation for each step; the running totals over the few months follow from that.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 40
TOLERANCE = 1e-10
# Below this share of its first curvature the likelihood is flat in some direction, so it has no single maximum.
FLAT = 1e-9


@dataclass(frozen=True)
class CoxFit:
    """Coefficients and their standard errors; None if no single finite maximum exists."""

    coefficients: np.ndarray | None
    errors: np.ndarray | None
    n: int
    n_events: int


def _weighted_sums(weight: Column, x: Sequence[Column], only: Column | None = None) -> list[Column]:
    """The sums of the weight, of its products with each covariate, and with each pair of covariates."""
    terms = [weight, *[weight * a for a in x], *[weight * a * b for i, a in enumerate(x) for b in x[i:]]]
    return [F.sum(t if only is None else F.when(only, t).otherwise(0.0)) for t in terms]


def _unpacked(sums: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    squares = np.zeros((len(sums), k, k))
    above = np.triu_indices(k)
    squares[:, above[0], above[1]] = squares[:, above[1], above[0]] = sums[:, 1 + k:]
    return sums[:, 0], sums[:, 1:1 + k], squares


def _likelihood(rows: DataFrame, beta: np.ndarray, x: Sequence[Column], event: str, time: str) -> tuple[float, np.ndarray, np.ndarray]:
    """The log partial likelihood by Efron's treatment of equal times, its gradient and its curvature."""
    score = sum((float(b) * c for b, c in zip(beta, x)), F.lit(0.0))
    ended, k = F.col(event), len(x)
    sums = rows.groupBy(time).agg(
        F.count_if(ended).alias("d"), F.array(*[F.sum(F.when(ended, c).otherwise(0.0)) for c in (score, *x)]).alias("own"),
        F.array(*_weighted_sums(F.exp(score), x)).alias("all"), F.array(*_weighted_sums(F.exp(score), x, ended)).alias("ended"))
    # One row for each time, which counts whole months.
    found = sorted(sums.collect(), key=lambda r: -r[time])
    at_risk = _unpacked(np.cumsum([r["all"] for r in found], axis=0), k)
    gone = _unpacked(np.array([r["ended"] for r in found]), k)
    value, gradient, curvature = 0.0, np.zeros(k), np.zeros((k, k))
    for i, row in enumerate(found):
        value += row["own"][0]
        gradient += row["own"][1:]
        # Of d sets that leave together, the j-th meets the others with a share of j / d of them gone.
        share = np.arange(row["d"]) / max(1, row["d"])
        total = at_risk[0][i] - share * gone[0][i]
        mean = (at_risk[1][i] - np.outer(share, gone[1][i])) / total[:, None]
        square = (at_risk[2][i] - share[:, None, None] * gone[2][i]) / total[:, None, None]
        value -= np.log(total).sum()
        gradient -= mean.sum(axis=0)
        curvature += square.sum(axis=0) - mean.T @ mean
    return value, gradient, curvature


def fit_cox(rows: DataFrame, covariates: Sequence[str], time: str = "month", event: str = "event") -> CoxFit:
    """Fits the model to `rows`, each with its time, whether it ended then, and numeric covariates without nulls.

    Every step reads all rows once, so pass a written or persisted table. The times must be few, such as whole months.
    """
    moments = rows.agg(F.count(F.lit(1)), F.count_if(event), *[f(F.col(c).cast("double")) for c in covariates for f in (F.avg, F.stddev_pop)]).first()
    n, n_events, means, spreads = moments[0], moments[1], np.array(moments[2::2], float), np.array(moments[3::2], float)
    none = CoxFit(None, None, n, n_events)
    if not n_events or not (spreads > 0).all():
        return none
    x = [(F.col(c).cast("double") - float(m)) / float(s) for c, m, s in zip(covariates, means, spreads)]
    beta = np.zeros(len(x))
    value, gradient, curvature = _likelihood(rows, beta, x, event, time)
    flat = FLAT * np.linalg.eigvalsh(curvature).max()
    for _ in range(MOST_STEPS):
        if np.linalg.eigvalsh(curvature).min() <= flat:
            return none
        step = np.linalg.solve(curvature, gradient)
        if np.abs(step).max() < TOLERANCE:
            return CoxFit(beta / spreads, np.sqrt(np.diag(np.linalg.inv(curvature))) / spreads, n, n_events)
        new = _likelihood(rows, beta + step, x, event, time)
        while not new[0] >= value - 1e-9 * abs(value) and np.abs(step).max() >= TOLERANCE:
            step /= 2
            new = _likelihood(rows, beta + step, x, event, time)
        beta, (value, gradient, curvature) = beta + step, new
    return none


def hazard_ratios(fit: CoxFit, covariates: Sequence[str]) -> list[tuple]:
    """(covariate, hazard_ratio, ci_low, ci_high, n, n_events) with 95 % intervals."""
    if fit.coefficients is None:
        return [(c, None, None, None, fit.n, fit.n_events) for c in covariates]
    bounds = [np.exp(fit.coefficients + z * fit.errors) for z in (0.0, -1.96, 1.96)]
    return [(c, *map(float, b), fit.n, fit.n_events) for c, *b in zip(covariates, *bounds)]
