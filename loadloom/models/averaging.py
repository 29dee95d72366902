"""Data-parallel training of small networks by model averaging (McMahan et al., 2017).

In each epoch, every shard trains a model replica on its rows with its own optimiser. The replicas
are then averaged, weighted by row count. Each epoch is a single Spark job that transfers only
weights.
"""

from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, lit

from loadloom.domain import BATCH_SIZE, EPOCHS, SEED
from loadloom.models.layers import Adam
from loadloom.models.shards import ShardGroup, sharded

# Limits the total weights of the replicas that a task trains together, so they fit in CPU cache.
_MAX_STACKED_WEIGHTS = 24_000


class Objective(Protocol):
    """A network and its loss function, averaged over rows.

    Implementations that set `takes_stacks` must also accept the weights and batches of several
    replicas stacked along a leading axis, and return a loss and gradient per replica.
    """

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray: ...

    def loss_and_gradient(
        self, weights: np.ndarray, rows: np.ndarray, rng: np.random.Generator
    ) -> tuple[float, np.ndarray]: ...

    def validation_loss(self, weights: np.ndarray, rows: np.ndarray) -> float: ...


@dataclass(frozen=True)
class TrainingSchedule:
    epochs: int = EPOCHS
    batch_size: int = BATCH_SIZE
    learning_rate: float = 0.001
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.epochs < 1 or self.batch_size < 1:
            raise ValueError("epochs and batch size must be at least 1")


@dataclass(frozen=True)
class EpochLoss:
    """Mean training loss over an epoch's batches, and validation loss at the end of the epoch."""

    epoch: int
    training: float
    validation: float | None


def train(
    df: DataFrame,
    id_col: str,
    vector_col: Column,
    n_rows: int,
    objective: Objective,
    schedule: TrainingSchedule,
    *,
    is_validation: Column | None = None,
) -> tuple[np.ndarray, list[EpochLoss]]:
    """Fit the objective to a numeric array column. Validation rows are used only for evaluation."""
    validation_flag = (
        lit(0.0) if is_validation is None else is_validation.cast("double")
    )
    weights = objective.initial_weights(np.random.default_rng(schedule.seed))
    train_losses = []
    validation_history = []
    n_replicas = 1
    if getattr(objective, "takes_stacks", False):
        n_replicas = max(_MAX_STACKED_WEIGHTS // len(weights), 1)
    with sharded(
        df, id_col, array_append(vector_col, validation_flag), n_rows
    ) as shards:
        # Each pass validates the previous epoch's weights, so the last epoch needs an extra pass.
        for epoch in range(schedule.epochs):
            train_epoch = partial(train_shards, objective, schedule, weights, epoch)
            sums = shards.total_in_groups(train_epoch, n_replicas)
            validation_stats, (loss, n_train), summed_weights = np.split(sums, [2, 4])
            weights = summed_weights / n_train
            train_losses.append(loss / n_train)
            validation_history.append(validation_stats)
        validation_history.append(
            shards.total(
                lambda _, rows: _compute_validation_loss(objective, weights, rows)
            )
        )
    return weights, [
        EpochLoss(
            epoch,
            float(train_loss),
            float(loss / n_validation) if n_validation else None,
        )
        for epoch, (train_loss, (loss, n_validation)) in enumerate(
            zip(train_losses, validation_history[1:]), 1
        )
    ]


def _compute_validation_loss(
    objective: Objective, weights: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the total loss and the count of a shard's validation rows."""
    validation_rows = rows[rows[:, -1] == 1.0, :-1]
    loss = (
        objective.validation_loss(weights, validation_rows)
        if len(validation_rows)
        else 0.0
    )
    return np.array([loss * len(validation_rows), len(validation_rows)])


@dataclass(frozen=True)
class _StackedRng:
    """Generates uniform samples for stacked replicas, using a separate generator for each."""

    rngs: list[np.random.Generator]

    def random(self, shape: tuple[int, ...], dtype: type) -> np.ndarray:
        return np.stack([rng.random(shape[1:], dtype) for rng in self.rngs])


def train_shards(
    objective: Objective,
    schedule: TrainingSchedule,
    weights: np.ndarray,
    epoch: int,
    group: ShardGroup,
) -> np.ndarray:
    """Train for one epoch and return each shard's losses, row counts and weights in summable form.

    Call overhead dominates for small batches, so updates are vectorised across replicas while all
    of them have a full batch left. The result is the same as training each replica separately.
    """
    batch_size = schedule.batch_size
    rngs = []
    train_sets = []
    for shard_id, rows in group:
        rngs.append(np.random.default_rng([schedule.seed, shard_id, epoch]))
        train_sets.append(
            rows[rngs[-1].permutation(np.flatnonzero(rows[:, -1] == 0.0)), :-1]
        )

    optimizer = Adam(np.tile(weights, (len(group), 1)), schedule.learning_rate)
    counts = np.array([len(train_rows) for train_rows in train_sets])
    n_stacked = counts.min() // batch_size * batch_size if len(group) > 1 else 0
    stacked_rows = np.stack([train_rows[:n_stacked] for train_rows in train_sets])
    losses = np.zeros(len(group)) + _train_batches(
        objective, optimizer, stacked_rows, batch_size, _StackedRng(rngs)
    )
    for i, (train_rows, rng) in enumerate(zip(train_sets, rngs, strict=True)):
        losses[i] += _train_batches(
            objective, optimizer.of_row(i), train_rows[n_stacked:], batch_size, rng
        )
    validation_stats = np.stack(
        [_compute_validation_loss(objective, weights, rows) for _, rows in group]
    )
    return np.column_stack(
        [validation_stats, losses, counts, optimizer.weights * counts[:, np.newaxis]]
    )


def _train_batches(
    objective: Objective,
    optimizer: Adam,
    rows: np.ndarray,
    batch_size: int,
    rng: np.random.Generator | _StackedRng,
) -> float:
    """Run one optimiser step per batch and return the sum of the losses, weighted by batch size."""
    total_loss = 0.0
    for start in range(0, rows.shape[-2], batch_size):
        batch = rows[..., start : start + batch_size, :]
        loss, gradient = objective.loss_and_gradient(optimizer.weights, batch, rng)
        optimizer.step(gradient)
        total_loss += loss * batch.shape[-2]
    return total_loss
