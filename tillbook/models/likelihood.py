"""Maximum-likelihood estimation of a few positive parameters, with row sums computed in Spark."""

import logging
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# Finite-difference step for the gradient and Hessian, in log-parameter space.
STEP = 1e-3
# A weak prior centred on the initial values keeps estimates finite when the data is uninformative.
PRIOR_DEVIATION = 3.0
MAX_PASSES = 60
TOLERANCE = 1e-3

log = logging.getLogger(__name__)


def log_gamma(x: str) -> str:
    """Return SQL for ln Gamma(x), x > 0, to about ten digits using Stirling's series at x + 6."""
    z = f"({x} + 6)"
    series = f"(1 / 12D - (1 / 360D - 1 / (1260D * {z} * {z})) / ({z} * {z})) / {z}"
    rising_factorial = " * ".join(f"({x} + {i})" for i in range(6))
    return f"(({z} - 0.5D) * ln{z} - {z} + ln(2 * pi()) / 2 + {series} - ln({rising_factorial}))"


def maximise_likelihood(
    rows: DataFrame, log_likelihood: str, start: dict[str, float]
) -> dict[str, float]:
    """Return the parameters that maximise the sum of ``log_likelihood`` over materialized ``rows``.

    The SQL expression references the parameters as columns. Each pass over the rows evaluates it
    on a finite-difference stencil to compute one Newton step, backtracking if the objective
    decreases. If the fit has not converged after ``MAX_PASSES``, it is returned with a warning.
    """
    prior_mean = np.log(list(start.values()))
    best_point = prior_mean
    best_value = -np.inf
    step = np.zeros(len(start))
    for _ in range(MAX_PASSES):
        points = best_point + step + STEP * _build_stencil(len(start))
        penalty = ((points - prior_mean) ** 2).sum(axis=1) / (2 * PRIOR_DEVIATION**2)
        values = (
            _evaluate_log_likelihoods(rows, log_likelihood, list(start), np.exp(points))
            - penalty
        )
        if values[0] >= best_value:
            best_point = points[0]
            best_value = values[0]
            step = _compute_newton_step(values, len(start))
        else:
            step = step / 4
        if np.abs(step).max() < TOLERANCE:
            break
    else:
        log.warning(
            "the fit of %s has not converged in %d passes", list(start), MAX_PASSES
        )
    return dict(zip(start, np.exp(best_point + step).tolist()))


def _build_stencil(size: int) -> np.ndarray:
    """Return stencil offsets: the centre, then forward and backward along each axis and pair."""
    axes = np.eye(size)
    forward = np.array([*axes, *[a + b for a, b in combinations(axes, 2)]])
    return np.vstack([np.zeros(size), forward, -forward])


def _evaluate_log_likelihoods(
    rows: DataFrame, term: str, param_names: Sequence[str], points: np.ndarray
) -> np.ndarray:
    trials_sql = ", ".join(
        f"struct({trial_id}, {', '.join(f'{value!r}D' for value in point)})"
        for trial_id, point in enumerate(points.tolist())
    )
    exploded_df = rows.selectExpr(
        "*", f"inline(array({trials_sql})) AS (trial, {', '.join(param_names)})"
    )
    sums = dict(exploded_df.groupBy("trial").agg(F.sum(expr(term))).collect())
    return np.array([sums.get(trial_id, 0.0) for trial_id in range(len(points))])


def _compute_newton_step(values: np.ndarray, size: int) -> np.ndarray:
    """Compute an ascent step from the stencil values, scaled to at most 1 in any log parameter."""
    forward, backward = np.split(values[1:], 2)
    gradient = (forward - backward)[:size] / (2 * STEP)
    second_derivs = (forward + backward - 2 * values[0]) / STEP**2
    hessian = np.diag(second_derivs[:size])
    for (i, j), pair_deriv in zip(combinations(range(size), 2), second_derivs[size:]):
        hessian[i, j] = hessian[j, i] = (
            pair_deriv - second_derivs[i] - second_derivs[j]
        ) / 2
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    step = eigenvectors @ (
        eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-9)
    )
    return step / max(1.0, np.abs(step).max())
