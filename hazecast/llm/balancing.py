"""Entropy balancing (Hainmueller, 2012): find the most uniform sampling rates that meet target token counts.

The rates minimise the token-weighted relative entropy under an upper bound, such that each group meets its token
target and each covariate keeps its token-weighted mean. By duality they are ``exp(group intercept + slopes @
covariates)``, clipped at the bound. Intercepts and slopes minimise the convex dual using Newton's method; a single
Spark aggregation computes its value, gradient and Hessian.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Small L2 penalty on the slopes, so token targets take priority when a covariate mean cannot also be preserved.
_SLOPE_PENALTY = 1e-3
_TOLERANCE = 1e-6
_MAX_PASSES = 200


@dataclass(frozen=True)
class Tilt:
    """Exponential tilting parameters: per-group intercepts (``levels``) and slopes for the covariate z-scores.

    An intercept is infinite if its group is sampled at ``max_rate`` or excluded entirely.
    """

    levels: np.ndarray
    slopes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray
    max_rate: float

    def scores(self, covariates: Column) -> list[Column]:
        """Return the z-score of each covariate, or 0 if it is missing."""
        indexed_stats = enumerate(
            zip(self.means.tolist(), self.spreads.tolist(), strict=True)
        )
        return [
            F.coalesce((covariates[i] - mean) / stddev, F.lit(0.0))
            for i, (mean, stddev) in indexed_stats
        ]

    def exponent(self, level: Column, covariates: Column) -> Column:
        return sum(
            (
                slope * score
                for slope, score in zip(self.slopes.tolist(), self.scores(covariates))
            ),
            level,
        )

    def rate(self, level: Column, covariates: Column) -> Column:
        return F.least(
            F.exp(self.exponent(level, covariates)), F.lit(float(self.max_rate))
        )


@dataclass(frozen=True)
class _DualState:
    """Dual objective value, maximum relative constraint violation and Newton step at one point."""

    value: float
    violation: float
    level_step: np.ndarray
    slope_step: np.ndarray


def fit_entropy_balancing(
    df: DataFrame,
    sizes: np.ndarray,
    targets: np.ndarray,
    n_covariates: int,
    max_rate: float,
) -> Tilt:
    """Fit the tilt to rows with ``group`` (an index into ``sizes`` and ``targets``), ``size`` and ``covariates``."""
    free_mask = (targets > 0) & (targets < max_rate * sizes)
    levels = np.where(targets > 0, np.inf, -np.inf)
    levels[free_mask] = np.log(targets[free_mask] / sizes[free_mask])
    tilt = Tilt(
        levels,
        np.zeros(n_covariates),
        *_compute_covariate_stats(df, n_covariates),
        max_rate,
    )
    if not free_mask.any():
        return tilt

    dual = _evaluate_dual(df, tilt, targets)
    step_size = 1.0
    for _ in range(_MAX_PASSES):
        if dual.violation < _TOLERANCE:
            # Round for reproducibility: the last digits of floating-point sums depend on task order.
            return replace(
                tilt, levels=tilt.levels.round(9), slopes=tilt.slopes.round(9)
            )
        trial_params = {
            "levels": tilt.levels + step_size * dual.level_step,
            "slopes": tilt.slopes + step_size * dual.slope_step,
        }
        trial_dual = _evaluate_dual(df, replace(tilt, **trial_params), targets)
        if trial_dual.value <= dual.value + 1e-12 * targets.sum():
            tilt = replace(tilt, **trial_params)
            dual = trial_dual
            step_size = min(1.0, 4 * step_size)
        else:
            step_size /= 4
    raise ArithmeticError(
        f"Entropy balancing still misses a constraint by {dual.violation:.1e}."
    )


def _compute_covariate_stats(
    df: DataFrame, n_covariates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token-weighted mean and standard deviation of each covariate."""

    def weighted_mean(value: Column) -> Column:
        token_count = F.sum(F.when(value.isNotNull(), F.col("size")))
        return F.coalesce(
            F.try_divide(F.sum(F.col("size") * value), token_count), F.lit(0.0)
        )

    moments = [
        weighted_mean(F.col("covariates")[i] ** power)
        for power in (1, 2)
        for i in range(n_covariates)
    ]
    means, second_moments = np.reshape(
        df.agg(*moments).first() if moments else [], (2, n_covariates)
    )
    variances = (second_moments - means**2).round(9)
    return means.round(9), np.sqrt(np.where(variances > 0, variances, 1.0))


def _evaluate_dual(df: DataFrame, tilt: Tilt, targets: np.ndarray) -> _DualState:
    potential, moments, hessians = _sums_by_group(df, tilt)
    free_mask = np.isfinite(tilt.levels)
    total = targets.sum()
    penalty = _SLOPE_PENALTY * total
    objective = (
        potential.sum()
        - tilt.levels[free_mask] @ targets[free_mask]
        + penalty * (tilt.slopes @ tilt.slopes) / 2
    )
    level_gradient = np.where(free_mask, moments[:, 0] - targets, 0.0)
    slope_gradient = moments[:, 1:].sum(axis=0) + penalty * tilt.slopes
    violation = max(
        np.abs(level_gradient[free_mask] / targets[free_mask]).max(),
        np.abs(slope_gradient).max(initial=0) / total,
    )

    # The Hessian's intercept block is diagonal, so eliminating it first is linear in the number of groups. Damping
    # proportional to the gradient keeps the step finite for a group whose rates are all at the upper bound.
    diagonal = hessians[:, 0, 0] + 0.1 * np.abs(level_gradient) + 1e-12
    cross_terms = hessians[:, 0, 1:]
    schur_complement = (
        hessians[:, 1:, 1:].sum(axis=0)
        + penalty * np.eye(len(tilt.slopes))
        - (cross_terms.T / diagonal) @ cross_terms
    )
    slope_step = np.linalg.solve(
        schur_complement, (cross_terms.T / diagonal) @ level_gradient - slope_gradient
    )
    return _DualState(
        objective,
        violation,
        -(level_gradient + cross_terms @ slope_step) / diagonal,
        slope_step,
    )


def _sums_by_group(
    df: DataFrame, tilt: Tilt
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate each group's dual objective term, tilted moments (token count and z-score sums) and Hessian."""
    level = F.col("level")
    covariates = F.col("covariates")
    size = F.col("size")
    rate = tilt.rate(level, covariates)
    log_excess = tilt.exponent(level, covariates) - math.log(tilt.max_rate)
    potential = (
        F.when(level == math.inf, tilt.max_rate * tilt.exponent(F.lit(0.0), covariates))
        .when(log_excess > 0, tilt.max_rate * (1 + log_excess))
        .otherwise(rate)
    )
    basis = [F.lit(1.0), *tilt.scores(covariates)]
    rate_derivative = F.when(log_excess < 0, rate).otherwise(0.0)
    terms = [
        potential,
        *(rate * term for term in basis),
        *(rate_derivative * a * b for a in basis for b in basis),
    ]

    levels_df = df.sparkSession.createDataFrame(
        pa.table({"group": np.arange(len(tilt.levels)), "level": tilt.levels})
    )
    grouped = df.join(F.broadcast(levels_df), "group").groupBy("group")
    aggregated = (
        grouped.agg(F.array(*(F.sum(size * term) for term in terms)).alias("sums"))
        .toArrow()
        .sort_by("group")
    )
    sums = np.array(aggregated["sums"].to_pylist())
    n_basis = len(basis)
    return (
        sums[:, 0],
        sums[:, 1 : 1 + n_basis],
        sums[:, 1 + n_basis :].reshape(-1, n_basis, n_basis),
    )
