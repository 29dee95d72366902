"""Principal component analysis (PCA) on standardised features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from loadloom.domain import TOLERANCE
from loadloom.functions.numbers import weighted_sum
from loadloom.operators.scaling import Scaler


@dataclass(frozen=True)
class Projection:
    """Fitted PCA model: a scaler and unit-length components whose largest loading is positive."""

    scaler: Scaler
    components: list[list[float]]
    variance_shares: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], n_components: int) -> Self:
        """Fit PCA in two passes (scaling, then correlation). All feature values must be finite."""
        return cls.fit_scaled(df, Scaler.fit(df, features), n_components)

    @classmethod
    def fit_scaled(cls, df: DataFrame, scaler: Scaler, n_components: int) -> Self:
        """Fit PCA using a standard scaler already fitted on `df`."""
        features = scaler.features
        scaled_cols = scaler.scratch_columns()
        col_names = list(scaled_cols)
        upper_indices = np.triu_indices(len(features))
        scatter_exprs = (
            f"sum({col_names[i]} * {col_names[j]})"
            for i, j in zip(*upper_indices, strict=True)
        )
        scatter = np.zeros((len(features), len(features)))
        scatter[upper_indices] = (
            df.withColumns(scaled_cols).selectExpr(*scatter_exprs).first()
        )
        eigenvalues, eigenvectors = np.linalg.eigh(scatter, UPLO="U")
        # Zero the loadings of constant features so they cannot affect scores if they vary later.
        eigenvectors[scatter.diagonal() == 0.0] = 0.0
        top_indices = np.argsort(-eigenvalues, kind="stable")[:n_components]
        components = [
            _normalize_signs(eigenvectors[:, i]).tolist() for i in top_indices
        ]
        variance_ratios = np.maximum(eigenvalues[top_indices], 0.0) / (
            eigenvalues.sum() or 1.0
        )
        return cls(scaler, components, variance_ratios.tolist())

    @property
    def score_names(self) -> list[str]:
        return [f"pca_{i}" for i in range(1, len(self.components) + 1)]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add one score column per component: `pca_1`, `pca_2` and so on."""
        scaled_cols = self.scaler.scratch_columns()
        scores = (weighted_sum(scaled_cols, loadings) for loadings in self.components)
        score_cols = dict(zip(self.score_names, scores, strict=True))
        return df.withColumns(scaled_cols).withColumns(score_cols).drop(*scaled_cols)


def _normalize_signs(loadings: np.ndarray) -> np.ndarray:
    """Flip signs so the largest-magnitude loading is positive, breaking ties by feature order."""
    max_index = np.argmax(abs(loadings) >= abs(loadings).max() - TOLERANCE)
    return loadings * np.sign(loadings[max_index])
