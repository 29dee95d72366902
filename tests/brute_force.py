"""Brute-force NumPy reference implementations of the models."""

import numpy as np


def standardize(values: np.ndarray, fit_values: np.ndarray | None = None) -> np.ndarray:
    fit_values = values if fit_values is None else fit_values
    is_constant = np.ptp(fit_values, axis=0) == 0
    mean = np.where(is_constant, fit_values[0], fit_values.mean(axis=0))
    return (values - mean) / np.where(is_constant, 1.0, fit_values.std(axis=0))


def pca_scores(values: np.ndarray, n_components: int) -> np.ndarray:
    scaled = standardize(values)
    components = np.linalg.svd(scaled, full_matrices=False)[2][:n_components]
    signs = np.sign([component[abs(component).argmax()] for component in components])
    return scaled @ components.T * signs


def distances_to_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return np.linalg.norm(points[:, np.newaxis] - centroids, axis=2)


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def min_inertia(points: np.ndarray, k: int, n_starts: int = 10) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_starts):
        centroids = points[rng.choice(len(points), k, replace=False)]
        labels = np.linalg.norm(points[:, np.newaxis] - centroids, axis=2).argmin(
            axis=1
        )
        prev_labels = None
        while not np.array_equal(labels, prev_labels):
            labels, prev_labels = (
                distances_to_centroids(points, labels).argmin(axis=1),
                labels,
            )
        inertias.append(inertia(points, labels))
    return min(inertias)


def logistic_probabilities(
    values: np.ndarray, is_positive: np.ndarray, is_training: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by gradient descent and return probabilities for all rows.

    Features are standardised using statistics from the training rows.
    """
    inputs = np.column_stack(
        [standardize(values, values[is_training]), np.ones(len(values))]
    )
    x_train = inputs[is_training]
    y_train = is_positive[is_training]
    penalty = np.append(np.ones(values.shape[1]), 0.0)
    preconditioner = np.linalg.inv(x_train.T @ x_train / 4 + np.diag(penalty))
    weights, step = np.zeros(inputs.shape[1]), 1.0
    while np.max(abs(step)) > 1e-13:
        probabilities = 1 / (1 + np.exp(-x_train @ weights))
        step = preconditioner @ (
            (probabilities - y_train) @ x_train + penalty * weights
        )
        weights -= step
    return 1 / (1 + np.exp(-inputs @ weights))


def arma_covariance(
    ar: list[float], ma: list[float], sigma2: float, n: int
) -> np.ndarray:
    """Compute the covariance matrix of `n` consecutive values from the impulse response."""
    response = np.zeros(n + 200_000)
    response[: len(ma) + 1] = [1.0, *ma]
    for step in range(1, len(response)):
        response[step] += sum(
            weight * response[step - lag]
            for lag, weight in enumerate(ar, 1)
            if lag <= step
        )
        if step > n and abs(response[step - 3 : step + 1]).max() < 1e-9:
            response = response[: step + 1]
            break
    autocovariance = np.array(
        [response[lag:] @ response[: len(response) - lag] for lag in range(n)]
    )
    return sigma2 * autocovariance[abs(np.subtract.outer(np.arange(n), np.arange(n)))]


def arma_log_likelihood(
    values: np.ndarray, ar: list[float], ma: list[float], sigma2: float
) -> float:
    covariance = arma_covariance(ar, ma, sigma2, len(values))
    return -0.5 * (
        np.linalg.slogdet(2 * np.pi * covariance)[1]
        + values @ np.linalg.solve(covariance, values)
    )


def arma_expectation(
    values: np.ndarray, ar: list[float], ma: list[float], steps: int
) -> np.ndarray:
    n = len(values)
    covariance = arma_covariance(ar, ma, 1.0, n + steps)
    return covariance[n:, :n] @ np.linalg.solve(covariance[:n, :n], values)


def numerical_gradient(loss, weights: np.ndarray) -> np.ndarray:
    deltas = 1e-6 * np.eye(len(weights))
    return np.array(
        [(loss(weights + delta) - loss(weights - delta)) / 2e-6 for delta in deltas]
    )
