"""L2-regularised logistic regression using Newton's method.

With about a dozen features, computing the exact Hessian adds little to a pass over the data.
Convergence then takes about five passes, compared with up to a hundred for MLlib's L-BFGS.
"""

from collections.abc import Callable
from functools import partial

import numpy as np

from loadloom.models.shards import Shards

_MAX_ITERATIONS = 200
# Newton's method converges quadratically: the remaining error is about the square of the step size.
_STEP_TOLERANCE = 1e-5


def fit_logistic(shards: Shards, penalty: float) -> np.ndarray:
    """Fit the model and return its weights followed by the unpenalised intercept.

    Each row holds features followed by a 0/1 label. The solver is warm-started from the mean of
    the per-shard solutions, weighted by row count.
    """
    sums = shards.total(partial(_fit_shard, penalty))
    initial_weights = sums[:-1] / sums[-1]
    penalties = np.append(np.full(len(initial_weights) - 1, penalty), 0.0)
    return _minimize(partial(_sum_loss_terms, shards), initial_weights, penalties)


def _fit_shard(penalty: float, _: int, rows: np.ndarray) -> np.ndarray:
    # Penalise the intercept here too, because a shard may contain only one class.
    n_weights = rows.shape[1]
    weights = _minimize(
        partial(_compute_loss_terms, rows),
        np.zeros(n_weights),
        np.full(n_weights, penalty),
    )
    return np.append(weights, 1.0) * len(rows)


def _sum_loss_terms(shards: Shards, weights: np.ndarray) -> np.ndarray:
    return shards.total(lambda _, rows: _compute_loss_terms(rows, weights))


def _compute_loss_terms(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the total log loss, its gradient and its flattened Hessian as a single vector."""
    inputs = np.column_stack([rows[:, :-1], np.ones(len(rows))])
    targets = rows[:, -1]
    logits = inputs @ weights
    probabilities = 0.5 + 0.5 * np.tanh(logits / 2)
    loss = (np.logaddexp(0.0, logits) - targets * logits).sum()
    hessian = (inputs.T * (probabilities * (1.0 - probabilities))) @ inputs
    return np.concatenate([[loss], (probabilities - targets) @ inputs, hessian.ravel()])


def _minimize(
    loss_terms_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the penalised loss with Newton's method, halving any step that increases it."""
    n_weights = len(weights)
    best_objective = np.inf
    step = np.zeros_like(weights)
    for _ in range(_MAX_ITERATIONS):
        trial_weights = weights - step
        (loss,), gradient, hessian = np.split(
            loss_terms_fn(trial_weights), [1, 1 + n_weights]
        )
        objective = loss + penalties @ trial_weights**2 / 2
        if objective > best_objective * (1.0 + 1e-12):
            step /= 2
            continue
        weights, best_objective = trial_weights, objective
        penalized_hessian = hessian.reshape(n_weights, n_weights) + np.diag(penalties)
        step = np.linalg.solve(penalized_hessian, gradient + penalties * weights)
        if abs(step).max() < _STEP_TOLERANCE:
            return weights - step
    raise ArithmeticError(
        f"logistic regression did not converge in {_MAX_ITERATIONS} steps"
    )
