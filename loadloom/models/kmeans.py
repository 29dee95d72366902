"""K-means that fits multiple initialisations and values of k in shared passes over the data.

MLlib fits one initialisation per call, so the best of ten runs for nine values of k would take
ninety fits. Here, all runs are initialised from a fixed-size coreset and then iterate together
over the full table, each until it converges.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, least, lit

from loadloom.domain import SEED
from loadloom.functions.draws import uniform
from loadloom.functions.numbers import sum_of
from loadloom.models.shards import Shards, as_matrix, sharded

log = logging.getLogger("loadloom")

CORESET_SIZE = 2048
MAX_ITERATIONS = 300
# A run converges when the fraction of rows reassigned is at most REASSIGNMENT_TOLERANCE and the total
# squared shift of its means is at most SHIFT_TOLERANCE times the mean per-feature variance.
REASSIGNMENT_TOLERANCE = 0.004
SHIFT_TOLERANCE = 1e-4
# Number of distances computed per batch when reassigning points, sized to fit in CPU cache.
_DISTANCE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class Clusters:
    """A k-means result. Rows are assigned to the nearest of `centres`; `means` are the cluster means."""

    centres: list[list[float]]
    means: list[list[float]]
    sizes: list[int]
    inertia: float


def fit_kmeans(
    df: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    cluster_counts: Sequence[int],
    *,
    n_starts: int = 10,
    seed: int = SEED,
) -> dict[int, Clusters]:
    """Return the lowest-inertia clustering for each k. Features must be centred on zero.

    If k exceeds the number of distinct points, each distinct point gets its own cluster.
    """
    points_df = df.select(
        id_col,
        array(*feature_cols).alias("point"),
        sum_of(col(name) ** 2 for name in feature_cols).alias("square"),
    )
    n_rows, sum_squares = points_df.agg(count("*"), F.sum("square")).first()
    coreset, weights = _sample_coreset(
        points_df, id_col, n_rows, sum_squares, max(cluster_counts), seed
    )
    n_distinct = len(np.unique(coreset, axis=0))
    initial_centres = {
        k: _build_initial_centres(
            coreset,
            weights,
            min(k, n_distinct),
            n_starts,
            np.random.default_rng([seed, k]),
        )
        for k in cluster_counts
    }
    with sharded(points_df, id_col, col("point"), n_rows) as shards:
        return run_lloyd(shards, initial_centres, n_rows, sum_squares)


def _sample_coreset(
    points_df: DataFrame,
    id_col: str,
    n_rows: int,
    sum_squares: float,
    min_distinct: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a weighted coreset favouring points far from the mean (Bachem, Lucic and Krause, 2018).

    Uniform sampling would miss rare outliers that may need their own cluster.
    """
    importance = 0.5 / n_rows + 0.5 * col("square") / (sum_squares or 1.0)
    probability = least(CORESET_SIZE * importance, lit(1.0))
    sampled_df = points_df.filter(uniform(seed, "coreset", id_col) < probability)
    sample = (
        sampled_df.select(id_col, "point", (1.0 / probability).alias("weight"))
        .toArrow()
        .sort_by(id_col)
    )
    coreset = as_matrix(sample["point"].combine_chunks())
    weights = sample["weight"].to_numpy()
    if len(np.unique(coreset, axis=0)) < min_distinct:
        extra_points = (
            points_df.select("point")
            .distinct()
            .orderBy("point")
            .limit(min_distinct)
            .toArrow()
        )
        coreset = np.vstack(
            [coreset, as_matrix(extra_points["point"].combine_chunks())]
        )
        weights = np.append(weights, np.ones(len(extra_points)))
    return coreset, weights


def _build_initial_centres(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    n_starts: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return initial centres with shape (n_starts, k, n_features)."""
    return np.stack(
        [_init_kmeans_plus_plus(points, weights, k, rng) for _ in range(n_starts)]
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++, choosing each centre after the first as the best of several candidates."""
    centres, cost = [], weights
    min_distances = np.full(len(points), np.inf)
    for n_candidates in [1] + [2 + int(np.log(k))] * (k - 1):
        candidates = points[rng.choice(len(points), n_candidates, p=cost / cost.sum())]
        distances = np.minimum(
            min_distances, ((points - candidates[:, np.newaxis]) ** 2).sum(axis=2)
        )
        best_index = (distances @ weights).argmin()
        centres.append(candidates[best_index])
        min_distances = distances[best_index]
        cost = weights * distances[best_index]
    return np.array(centres)


def _membership_mask(
    points_t: np.ndarray, centres: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a nearest-centre mask of shape (n_starts, k, n_points). Ties go to the first centre."""
    n_starts, k, n_features = centres.shape
    scores = (centres.reshape(-1, n_features) @ points_t).reshape(n_starts, k, -1)
    scores -= offsets
    mask = scores == scores.max(axis=1, keepdims=True)
    # Unlike `max`, `argmax` is not vectorised across points, so use it only for batches with ties.
    if np.count_nonzero(mask) * k != mask.size:
        mask = scores.argmax(axis=1, keepdims=True) == np.arange(k)[:, np.newaxis]
    return mask


def reassign_points(
    points: np.ndarray, centres: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Reassign points from their nearest centre to their nearest mean, for runs with the same k.

    Returns one row per run: each cluster's coordinate sums and size, then the reassignment count.
    """
    n_starts, k, n_features = means.shape
    old_offsets, offsets = (
        0.5 * (centroids**2).sum(axis=2, keepdims=True)
        for centroids in (centres, means)
    )
    sums = np.zeros((n_starts * k, n_features + 1))
    n_reassigned = np.zeros(n_starts)
    augmented_points = np.column_stack([points, np.ones(len(points))])
    batch_size = _DISTANCE_BATCH_SIZE // (n_starts * k) + 1
    for batch in np.split(augmented_points, range(batch_size, len(points), batch_size)):
        points_t = batch[:, :-1].T.copy()
        old_mask, mask = _membership_mask(
            points_t, centres, old_offsets
        ), _membership_mask(points_t, means, offsets)
        sums += mask.reshape(len(sums), -1).astype(float) @ batch
        n_reassigned += [np.count_nonzero(reassigned) for reassigned in mask > old_mask]
    return np.column_stack([sums.reshape(n_starts, -1), n_reassigned])


def _cluster_means(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster. Empty clusters keep their current centre."""
    sizes = sums[..., -1:]
    return np.divide(sums[..., :-1], sizes, out=centres.copy(), where=sizes > 0)


@dataclass(frozen=True)
class _Start:
    """State of one run after its latest iteration: the `centres` used and the resulting `means`."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray | None = None
    converged: bool = False

    def advance(self, stats: np.ndarray, n_rows: int, sum_squares: float) -> "_Start":
        k, n_features = self.means.shape
        sums = stats[:-1].reshape(k, -1)
        n_reassigned = stats[-1]
        means = _cluster_means(sums, self.means)
        means_converged = (
            (means - self.means) ** 2
        ).sum() <= SHIFT_TOLERANCE * sum_squares / n_rows / n_features
        if (
            self.sizes is not None
            and means_converged
            and n_reassigned <= REASSIGNMENT_TOLERANCE * n_rows
        ):
            return replace(self, converged=True)
        return _Start(self.means, means, sums[:, -1].astype(int))

    def clusters(self, sum_squares: float) -> Clusters:
        """Return the clusters, sorted by their means so that numbering is deterministic."""
        order = np.lexsort(self.means.T[::-1])
        sorted_fields = (
            field[order].tolist() for field in (self.centres, self.means, self.sizes)
        )
        inertia = sum_squares - self.sizes @ (self.means**2).sum(axis=1)
        return Clusters(*sorted_fields, max(float(inertia), 0.0))


def run_lloyd(
    shards: Shards,
    initial_centres: dict[int, np.ndarray],
    n_rows: int,
    sum_squares: float,
) -> dict[int, Clusters]:
    """Run Lloyd's algorithm on all rows until every run converges, and return the best result per k."""
    runs = {
        (k, i): _Start(centres, centres)
        for k in initial_centres
        for i, centres in enumerate(initial_centres[k])
    }
    for _ in range(MAX_ITERATIONS):
        active_runs = {key: run for key, run in runs.items() if not run.converged}
        if not active_runs:
            break
        for key, stats in zip(
            active_runs,
            _compute_cluster_stats(shards, list(active_runs.values())),
            strict=True,
        ):
            runs[key] = runs[key].advance(stats, n_rows, sum_squares)
    else:
        log.warning(
            "some k-means starts had not converged after %d passes", MAX_ITERATIONS
        )

    def select_best_clustering(k: int) -> Clusters:
        clusterings = (
            runs[k, i].clusters(sum_squares) for i in range(len(initial_centres[k]))
        )
        return min(clusterings, key=lambda clustering: clustering.inertia)

    return {k: select_best_clustering(k) for k in initial_centres}


def _compute_cluster_stats(shards: Shards, runs: list[_Start]) -> list[np.ndarray]:
    """Compute the `reassign_points` statistics for every run in a single pass over the data."""
    run_groups = [
        np.stack([(run.centres, run.means) for run in group], axis=1)
        for _, group in groupby(runs, key=lambda run: len(run.means))
    ]

    def compute_shard_stats(_: int, points: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [reassign_points(points, *group).ravel() for group in run_groups]
        )

    end_offsets = np.cumsum([run.means.size + len(run.means) + 1 for run in runs])
    return np.split(shards.total(compute_shard_stats), end_offsets[:-1])
