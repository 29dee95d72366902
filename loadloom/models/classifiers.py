"""Classifiers that distinguish secondary from primary residences.

A fitted classifier stores its scaler, feature names and label names, so it can score raw features.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, greatest, when

from loadloom.domain import RESIDENCE_TYPES, SECONDARY, TRAIN, VALIDATION
from loadloom.errors import NotEnoughDataError, require_columns
from loadloom.functions.numbers import sigmoid, weighted_sum
from loadloom.models import averaging
from loadloom.models.averaging import EpochLoss, TrainingSchedule
from loadloom.models.layers import Dense
from loadloom.models.logistic import fit_logistic
from loadloom.models.shards import as_matrix, sharded
from loadloom.operators.scaling import Scaler


@dataclass(frozen=True)
class TrainingSet:
    """Rows with complete features, a residence type and a `split`, plus their fitted scaler.

    Only the 'train' and 'validation' splits are passed to the scaler or a model.
    """

    rows: DataFrame
    id_col: str
    label_col: str
    scaler: Scaler
    counts: dict[tuple[str, str], int]

    @classmethod
    def of(
        cls, df: DataFrame, id_col: str, feature_cols: Sequence[str], label_col: str
    ) -> Self:
        require_columns(df, id_col, label_col, "split", *feature_cols)
        count_rows = df.groupBy("split", label_col).count().collect()
        counts = {(split, label): n for split, label, n in count_rows}
        scaler = Scaler.fit(
            df.where(col("split").isin(TRAIN, VALIDATION)), feature_cols
        )
        return cls(df, id_col, label_col, scaler, counts)

    def part(self, *splits: str) -> DataFrame:
        return self.rows.where(col("split").isin(*splits))

    def size(self, *splits: str) -> int:
        return sum(n for (split, _), n in self.counts.items() if split in splits)

    def require_both_classes(self, *splits: str) -> None:
        labels = {label for split, label in self.counts if split in splits}
        if labels != set(RESIDENCE_TYPES):
            raise NotEnoughDataError(
                f"training needs both classes, but has {sorted(labels)}"
            )

    def row(self) -> Column:
        """Return an array of the scaled features followed by the label (1 = secondary, 0 = primary)."""
        return array(
            *self.scaler.columns(), (col(self.label_col) == SECONDARY).cast("double")
        )


@dataclass(frozen=True)
class Classifier(ABC):
    """A fitted binary classifier. `labels` lists the negative class, then the positive class."""

    scaler: Scaler
    labels: list[str]

    @abstractmethod
    def with_probability(self, df: DataFrame, scaled_cols: Sequence[str]) -> DataFrame:
        """Add `prob_rs`, computed from the given scaled feature columns."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `prob_rs`, `y_pred` and `confidence`. All are null for rows with a missing feature."""
        require_columns(df, *self.scaler.features)
        scaled_cols = self.scaler.scratch_columns()
        probability = col("prob_rs")
        negative, positive = self.labels
        scored_df = self.with_probability(
            df.withColumns(scaled_cols), list(scaled_cols)
        )
        prediction_cols = {
            "y_pred": when(probability > 0.5, positive).when(
                probability <= 0.5, negative
            ),
            "confidence": greatest(probability, 1.0 - probability),
        }
        return scored_df.withColumns(prediction_cols).drop(*scaled_cols)


class Trainer(Protocol):
    def fit(self, dataset: TrainingSet) -> Classifier: ...


@dataclass(frozen=True)
class LogisticClassifier(Classifier):
    intercept: float
    weights: list[float]

    def with_probability(self, df: DataFrame, scaled_cols: Sequence[str]) -> DataFrame:
        log_odds = weighted_sum(scaled_cols, self.weights, self.intercept)
        return df.withColumn("prob_rs", sigmoid(log_odds))


@dataclass(frozen=True)
class LogisticTrainer:
    """Minimises `c` times the total log loss plus half the squared L2 norm of the weights.

    There is no validation step, so the validation split is also used for training.
    """

    c: float = 1.0

    def fit(self, dataset: TrainingSet) -> LogisticClassifier:
        dataset.require_both_classes(TRAIN, VALIDATION)
        train_df = dataset.part(TRAIN, VALIDATION)
        n_rows = dataset.size(TRAIN, VALIDATION)
        with sharded(train_df, dataset.id_col, dataset.row(), n_rows) as shards:
            *weights, intercept = fit_logistic(shards, 1.0 / self.c).tolist()
        return LogisticClassifier(
            dataset.scaler, list(RESIDENCE_TYPES), intercept, weights
        )


@dataclass(frozen=True)
class NetworkClassifier(Classifier):
    widths: list[int]
    weights: list[float]
    history: list[EpochLoss]

    def with_probability(self, df: DataFrame, scaled_cols: Sequence[str]) -> DataFrame:
        network = Dense(self.widths)
        weights = np.array(self.weights)

        @arrow_udf("double")
        def predict_log_odds(vectors: pa.Array) -> pa.Array:
            outputs = network.forward(weights, as_matrix(vectors))[-1]
            return pa.array(outputs[:, 1] - outputs[:, 0], from_pandas=True)

        return df.withColumn("prob_rs", sigmoid(predict_log_odds(array(*scaled_cols))))


@dataclass(frozen=True)
class CrossEntropy:
    """Cross-entropy loss for a two-output network. Each row holds features followed by a 0/1 label."""

    takes_stacks: ClassVar[bool] = True

    network: Dense

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        return self.network.initial_weights(rng)

    def loss_and_gradient(
        self, weights: np.ndarray, rows: np.ndarray, rng: np.random.Generator
    ) -> tuple[float, np.ndarray]:
        activations = self.network.forward(weights, rows[..., :-1], rng)
        targets = rows[..., -1]
        log_odds = activations[-1][..., 1] - activations[-1][..., 0]
        logit_grad = (0.5 + 0.5 * np.tanh(log_odds / 2) - targets) / targets.shape[-1]
        gradient, _ = self.network.backward(
            weights, activations, np.stack([-logit_grad, logit_grad], axis=-1)
        )
        return self._loss(log_odds, targets), gradient

    def validation_loss(self, weights: np.ndarray, rows: np.ndarray) -> float:
        outputs = self.network.forward(weights, rows[:, :-1])[-1]
        return self._loss(outputs[:, 1] - outputs[:, 0], rows[:, -1])

    @staticmethod
    def _loss(log_odds: np.ndarray, targets: np.ndarray) -> float:
        return (np.logaddexp(0.0, log_odds) - targets * log_odds).mean(axis=-1)


@dataclass(frozen=True)
class NetworkTrainer:
    """Trains a network by model averaging, since MLlib's perceptron lacks ReLU and dropout."""

    hidden: Sequence[int] = (128, 64, 32)
    dropout: float = 0.3
    schedule: TrainingSchedule = TrainingSchedule()

    def scheduled(self, **overrides) -> Self:
        """Return a copy of this trainer with the given `TrainingSchedule` fields overridden."""
        return replace(self, schedule=replace(self.schedule, **overrides))

    def fit(self, dataset: TrainingSet) -> NetworkClassifier:
        dataset.require_both_classes(TRAIN)
        widths = [len(dataset.scaler.features), *self.hidden, 2]
        weights, history = averaging.train(
            dataset.part(TRAIN, VALIDATION),
            dataset.id_col,
            dataset.row(),
            dataset.size(TRAIN, VALIDATION),
            CrossEntropy(Dense(widths, self.dropout)),
            self.schedule,
            is_validation=col("split") == VALIDATION,
        )
        return NetworkClassifier(
            dataset.scaler, list(RESIDENCE_TYPES), widths, weights.tolist(), history
        )


SMALL_NETWORK = NetworkTrainer(
    hidden=(64, 32), dropout=0.0, schedule=TrainingSchedule(epochs=100)
)
DEEP_NETWORK = NetworkTrainer()
VALIDATION_SHARE = 0.2
