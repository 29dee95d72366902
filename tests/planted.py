"""Synthetic data with a known ground truth for the models to recover."""

from datetime import datetime, timedelta

import numpy as np

MONDAY = datetime(2024, 3, 4)
HOUR = timedelta(hours=1)
NAN = float("nan")


def residence_type(customer: int) -> str:
    return "RS" if customer % 3 == 0 else "RP"


def make_home_readings(n_homes: int, n_days: int = 7) -> list[tuple]:
    """Generate `meter_readings` rows. Secondary homes are unoccupied on weekdays."""
    rng = np.random.default_rng(1)
    hours = np.arange(n_days * 48) / 2
    peaks = np.exp(-((hours % 24 - 7.5) ** 2) / 2) + np.exp(
        -((hours % 24 - 19.5) ** 2) / 4
    )
    rows = []
    for customer in range(n_homes):
        power = rng.uniform(0.8, 1.2) * (0.3 + peaks + rng.uniform(0, 0.1, len(hours)))
        if residence_type(customer) == "RS":
            power = np.where(hours // 24 % 7 < 5, 0.015, power)
        rows += [
            (customer, MONDAY + hour * HOUR, value)
            for hour, value in zip(hours, power, strict=True)
        ]
    rows += [(None, MONDAY, 1.0), (1, None, 1.0), (1, MONDAY, NAN)]
    return [(row_id, *row, MONDAY) for row_id, row in enumerate(rows)]


def as_meter_export(readings: list[tuple]) -> list[tuple]:
    """Convert `meter_readings` rows to the `meter_export` schema."""
    return [
        (
            row_id,
            "export.csv",
            "" if customer is None else f"{customer:03}",
            str(time),
            str(power),
        )
        for row_id, customer, time, power, _ in readings
    ]


def _make_blobs(
    n: int,
) -> tuple[np.random.Generator, np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(2)
    cluster_ids = rng.integers(3, size=n)
    noise = rng.normal(size=(n, 10))
    centroids = 2.0 * rng.normal(size=(3, 10)) * (np.arange(10) < 5)
    return rng, cluster_ids, centroids, centroids[cluster_ids] + noise


def bayes_correct_mask(n: int) -> np.ndarray:
    """Return a mask of the samples that the Bayes-optimal classifier labels correctly."""
    _, cluster_ids, centroids, values = _make_blobs(n)
    densities = np.exp(-0.5 * ((values[:, np.newaxis] - centroids) ** 2).sum(axis=2))
    return (densities[:, 0] > densities[:, 1:].sum(axis=1)) == (cluster_ids == 0)


def samples(n: int) -> list[tuple]:
    """Generate `training_samples` rows in three overlapping clusters, one for secondary homes."""
    rng, cluster_ids, _, values = _make_blobs(n)
    values = values * 10.0 ** np.arange(-4, 6) + np.arange(10) * 1000
    values[:, 9] = 0.1
    values[::41, 2] = NAN
    labels = [
        None if i % 37 == 0 else "RS" if cluster == 0 else "RP"
        for i, cluster in enumerate(cluster_ids)
    ]
    times = [
        None if i % 29 == 0 else MONDAY + int(rng.integers(200)) * HOUR
        for i in range(n)
    ]
    return [(i, times[i], *values[i].tolist(), labels[i]) for i in range(n)]


def daily_sine_series(n: int, seed: int, noise: float = 1.0) -> np.ndarray:
    hours = np.arange(n)
    return (
        50
        + 20 * np.sin(2 * np.pi * hours / 24)
        + np.random.default_rng(seed).normal(0, noise, n)
    )


def arima_series(n: int, ar: float, ma: float, seed: int) -> np.ndarray:
    shocks = np.random.default_rng(seed).normal(size=n + 1)
    diffs = [0.0]
    for shock, prev_shock in zip(shocks[1:], shocks, strict=False):
        diffs.append(ar * diffs[-1] + shock + ma * prev_shock)
    return 100 + np.cumsum(diffs[1:])


def as_load_series(series: dict[int, np.ndarray]) -> list[tuple]:
    rows = [
        (key, MONDAY + hour * HOUR, value)
        for key, values in series.items()
        for hour, value in enumerate(values)
    ]
    return [*rows[::-1], (0, None, 1.0), (0, MONDAY, NAN)]


def as_meter_readings(series: dict[int, np.ndarray]) -> list[tuple]:
    return [(row_id, *row, MONDAY) for row_id, row in enumerate(as_load_series(series))]
