"""ARIMA fitted by exact maximum likelihood, with prediction intervals and order selection."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    asc_nulls_last,
    coalesce,
    col,
    get,
    lit,
    row_number,
    transform,
)

from loadloom.forecasting.fleet import (
    OK,
    Forecaster,
    Parameters,
    fit_models,
    explode_forecasts,
    with_prediction_interval,
)
from loadloom.functions.arrays import extend_series, dot, cumulative_sum

Order = tuple[int, int, int]

# Optimize over partial autocorrelations, where model validity reduces to box constraints. MA terms
# may lie on the boundary, but AR terms must stay strictly inside it to remain stationary.
_MAX_AR = 0.9999
_INITIAL_GUESSES = (0.0, -0.9, -0.5, 0.5, 0.9, 0.99)
_STEP_SIZES = np.array([2.0, 1.0, 0.5, 0.15, 0.03])
_COORDINATE_STEP = 0.01
_FINITE_DIFF_STEP = 1e-5
_MIN_GAIN = 1e-3
_MAX_ITERATIONS = 200
# Limit on candidates * observations per batch, to bound memory usage for long series.
_MAX_CELLS = 2**16


@dataclass(frozen=True)
class Arima(Forecaster):
    """ARIMA(p, d, q) forecaster. Includes a constant (the series mean) only when d is 0."""

    name: ClassVar[str] = "arima"
    # The last four columns define the model on the undifferenced scale. The next value is
    # `intercept` + dot(`weights`, `recent`) + that step's MA term from past innovations (`carry`).
    parameters: ClassVar[str] = (
        "ar array<double>, ma array<double>, sigma2 double,"
        " log_likelihood double, aic double, bic double,"
        " intercept double, weights array<double>, recent array<double>, carry array<double>"
    )

    order: Order = (1, 1, 1)
    interval_width: float = 0.95
    min_values: int = 50

    def fit(self, hours: np.ndarray | None, values: np.ndarray) -> Parameters:
        p, d, q = self.order
        mean = values.mean() if d == 0 else 0.0
        differenced = np.diff(values, d) - mean
        scale = abs(differenced).max()
        if not 0.0 < scale < math.inf:
            raise ValueError("the differenced series has no finite, non-zero variation")

        def to_arma_coefficients(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return _pacf_to_ar_coefficients(points[:, :p]), -_pacf_to_ar_coefficients(
                points[:, p:]
            )

        def objective(points: np.ndarray) -> np.ndarray:
            batch_size = max(_MAX_CELLS // len(differenced), 1)
            batches = (
                points[start : start + batch_size]
                for start in range(0, len(points), batch_size)
            )
            return np.concatenate(
                [
                    _compute_log_likelihood(scaled, *to_arma_coefficients(batch))[0]
                    for batch in batches
                ]
            )

        scaled = differenced / scale
        initial_guesses = product(
            *(_INITIAL_GUESSES if i in (0, p) else [0.0] for i in range(p + q))
        )
        optimum = _maximize(
            objective,
            np.array(list(initial_guesses)),
            np.array([_MAX_AR] * p + [1.0] * q),
        )
        ar, ma = to_arma_coefficients(optimum[np.newaxis])
        (log_likelihood,), (sigma2,), (innovations,) = _compute_log_likelihood(
            scaled, ar, ma
        )
        log_likelihood -= len(differenced) * math.log(scale)
        n_params = p + q + 1 + (d == 0)
        weights = -reduce(np.convolve, [[1.0, -1.0]] * d, np.append(1.0, -ar))[1:]
        return {
            "ar": ar[0],
            "ma": ma[0],
            "sigma2": sigma2 * scale**2,
            "log_likelihood": log_likelihood,
            "aic": 2 * n_params - 2 * log_likelihood,
            "bic": math.log(len(differenced)) * n_params - 2 * log_likelihood,
            "intercept": mean * (1.0 - ar.sum()),
            "weights": weights,
            "recent": values[::-1][: len(weights)].copy(),
            "carry": [
                scale * ma[0, step:] @ innovations[::-1][: q - step]
                for step in range(q)
            ],
        }

    def flat(self, level: float) -> Parameters:
        return {"intercept": level, "weights": [], "recent": [], "carry": []}

    def predict(self, models: DataFrame) -> DataFrame:
        steps = F.size("future")
        weights = col("weights")
        zero = lit(0.0)

        def apply_ar_filter(
            history: Column, intercept: Column, impulses: Column
        ) -> Column:
            def next_value(lags: Column, step: Column) -> Column:
                return (
                    intercept + dot(weights, lags) + coalesce(get(impulses, step), zero)
                )

            return extend_series(history, steps, next_value)

        # Forecast variance is sigma2 times the cumulative sum of the squared impulse response.
        impulse_response = apply_ar_filter(
            transform(weights, lambda _: zero), zero, array_prepend("ma", 1.0)
        )
        forecasts_df = explode_forecasts(
            models,
            forecast=apply_ar_filter(col("recent"), col("intercept"), col("carry")),
            _build_up=cumulative_sum(
                transform(impulse_response, lambda value: value**2)
            ),
        )
        variance = coalesce("sigma2", zero) * col("_build_up")
        return with_prediction_interval(
            forecasts_df, variance, self.interval_width
        ).drop("_build_up")


def select_orders(series_df: DataFrame, key: str, orders: Sequence[Order]) -> DataFrame:
    """Fit each candidate order to each series and flag the best by AIC and by BIC.

    All orders must have the same degree of differencing, or their likelihoods are not comparable.
    """
    if len({d for _, d, _ in orders}) != 1:
        raise ValueError("orders can only be compared at one degree of differencing")

    def fit_order(order: Order) -> DataFrame:
        order_cols = (
            lit(degree).alias(name) for name, degree in zip("pdq", order, strict=True)
        )
        models = fit_models(series_df, key, Arima(order))
        return models.select(
            key, *order_cols, "n_values", "status", "log_likelihood", "aic", "bic"
        )

    def is_best_by(criterion: str) -> Column:
        sort_keys = [asc_nulls_last(criterion), col("p") + col("q"), "p"]
        rank = row_number().over(Window.partitionBy(key).orderBy(*sort_keys))
        return (rank == 1) & (col("status") == OK)

    candidates_df = reduce(DataFrame.unionByName, map(fit_order, orders))
    return candidates_df.withColumns(
        {"best_by_aic": is_best_by("aic"), "best_by_bic": is_best_by("bic")}
    )


def _pacf_to_ar_coefficients(pacf: np.ndarray) -> np.ndarray:
    """Convert each row of partial autocorrelations to AR coefficients (Durbin-Levinson)."""
    coefficients = pacf.copy()
    for lag in range(1, pacf.shape[1]):
        coefficients[:, :lag] -= pacf[:, [lag]] * coefficients[:, lag - 1 :: -1]
    return coefficients


def _compute_log_likelihood(
    differenced: np.ndarray, ar: np.ndarray, ma: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the exact log-likelihood, noise variance MLE and last innovations per coefficient row.

    The innovations are linear in the series and the unknown initial state. That state follows the
    model's stationary distribution and is integrated out in closed form (Newbold, 1974).
    """
    n = len(differenced)
    state_dim = max(ar.shape[1], ma.shape[1], 1)
    filtered, impulse_response = _apply_inverse_ma_filter(differenced, ma)
    # Innovations under a zero initial state, followed by their response to each state component.
    signals = np.zeros((len(ar), 1 + state_dim, n))
    signals[:, 0] = filtered
    for lag, coefficients in enumerate(ar.T, 1):
        signals[:, 0, lag:] -= coefficients[:, np.newaxis] * filtered[:, :-lag]
    for lag in range(state_dim):
        signals[:, 1 + lag, lag:] = impulse_response[:, : n - lag]

    gram = signals @ signals.mT
    prior_cov = _state_covariance(ar, ma, state_dim)
    system_matrix = np.eye(state_dim) + prior_cov @ gram[:, 1:, 1:]
    state = np.linalg.solve(system_matrix, prior_cov @ gram[:, 1:, :1])
    sigma2 = (gram[:, :1, :1] - gram[:, :1, 1:] @ state).ravel() / n
    sigma2 = np.maximum(sigma2, np.finfo(float).tiny)
    log_determinant = np.linalg.slogdet(system_matrix).logabsdet
    log_likelihood = -0.5 * (n * np.log(math.tau * math.e * sigma2) + log_determinant)
    last_innovations = (
        signals[:, 0, -state_dim:] - (state.mT @ signals[:, 1:, -state_dim:])[:, 0]
    )
    return log_likelihood, sigma2, last_innovations


def _build_companion_matrices(coefficients: np.ndarray, size: int) -> np.ndarray:
    matrices = np.zeros((len(coefficients), 1, 1)) + np.eye(size, k=1)
    matrices[:, : coefficients.shape[1], 0] = coefficients
    return matrices


def _apply_inverse_ma_filter(differenced: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Apply each row's inverse MA filter to the series and to a unit impulse.

    Rows often share an MA polynomial, so the polynomials are deduplicated first. Each filter is
    applied one root at a time, using a recursive-doubling prefix scan along the time axis.
    """
    polynomial_to_index = {}
    inverse_indices = [
        polynomial_to_index.setdefault(tuple(row), len(polynomial_to_index))
        for row in ma.tolist()
    ]
    polynomials = np.array(list(polynomial_to_index))
    q = ma.shape[1]
    roots = (
        np.linalg.eigvals(_build_companion_matrices(-polynomials, q))
        if q > 1
        else -polynomials
    )
    signals = np.zeros((2, len(roots), len(differenced)), roots.dtype)
    signals[0], signals[1, :, 0] = differenced, 1.0
    offsets = 2 ** np.arange((len(differenced) - 1).bit_length())
    for root in roots.T:
        factors = root[:, np.newaxis] ** offsets[:, np.newaxis, np.newaxis]
        factors[abs(factors) < np.finfo(float).eps] = 0.0
        for offset, factor in zip(offsets.tolist(), factors, strict=True):
            signals[..., offset:] += factor * signals[..., :-offset]
    return signals.real[:, inverse_indices]


def _state_covariance(ar: np.ndarray, ma: np.ndarray, state_dim: int) -> np.ndarray:
    """Return the stationary state covariance for unit noise variance."""
    transition = _build_companion_matrices(ar, state_dim)
    loading = transition[:, :, :1] + _build_companion_matrices(ma, state_dim)[:, :, :1]
    transition_kron = np.einsum("mij,mkl->mikjl", transition, transition).reshape(
        -1, state_dim**2, state_dim**2
    )
    noise_cov = (loading @ loading.mT).reshape(-1, state_dim**2, 1)
    return np.linalg.solve(np.eye(state_dim**2) - transition_kron, noise_cov).reshape(
        -1, state_dim, state_dim
    )


def _maximize(
    objective: Callable[[np.ndarray], np.ndarray],
    initial_guesses: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Find a local maximum within the bounds using Newton's method from the best initial guess.

    Also tries small coordinate steps, to escape saddle points and move along the bounds.
    """
    scores = objective(initial_guesses)
    point = initial_guesses[scores.argmax()]
    best_score = scores.max()
    basis = np.eye(len(point))
    row_idx, col_idx = np.triu_indices(len(point))
    perturbations = _FINITE_DIFF_STEP * np.vstack(
        [basis, basis[row_idx] + basis[col_idx]]
    )
    for _ in range(_MAX_ITERATIONS if len(point) else 0):
        axis_diffs, pair_diffs = np.split(
            objective(point + perturbations) - best_score, [len(point)]
        )
        hessian = np.empty_like(basis)
        second_diffs = pair_diffs - axis_diffs[row_idx] - axis_diffs[col_idx]
        hessian[row_idx, col_idx] = hessian[col_idx, row_idx] = second_diffs
        gradient = axis_diffs - hessian.diagonal() / 2
        free_mask = (abs(point) < bounds) | (gradient * point < 0)
        eigenvalues, eigenvectors = np.linalg.eigh(
            hessian * np.outer(free_mask, free_mask)
        )
        step = (
            _FINITE_DIFF_STEP
            * eigenvectors
            @ (
                gradient
                * free_mask
                @ eigenvectors
                / np.maximum(abs(eigenvalues), 1e-12)
            )
        )
        step /= max(1.0, abs(step).max())
        trial_steps = np.vstack(
            [
                np.outer(_STEP_SIZES, step),
                _COORDINATE_STEP * basis,
                -_COORDINATE_STEP * basis,
            ]
        )
        candidates = np.clip(point + trial_steps, -bounds, bounds)
        scores = objective(candidates)
        if not scores.max() > best_score + _MIN_GAIN:
            break
        point = candidates[scores.argmax()]
        best_score = scores.max()
    return point
