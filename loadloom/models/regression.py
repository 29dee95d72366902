"""Pooled least-squares regression: a single model fitted on the whole table."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

from loadloom.errors import NotEnoughDataError
from loadloom.functions.numbers import sum_of
from loadloom.operators.feature_table import filter_complete_rows

# Singular values below this fraction of the largest one are treated as rounding noise.
_RANK_CUTOFF = 1e-13


def polynomial_terms[Input](
    inputs: Sequence[Input], degree: int
) -> list[tuple[Input, ...]]:
    """Return every polynomial term of degree 1 to `degree` as a tuple of its factors."""
    return [
        term
        for term_degree in range(1, degree + 1)
        for term in combinations_with_replacement(inputs, term_degree)
    ]


def _product(factors: Sequence[str]) -> Column:
    return math.prod(map(col, factors), start=lit(1.0))


@dataclass(frozen=True)
class PooledRegression:
    """Ordinary least-squares model. Uses the minimum-norm solution when the fit is not unique."""

    terms: list[list[str]]
    intercept: float
    weights: list[float]
    n_rows: int
    rmse: float
    r2: float

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], target: str, *, degree: int = 1
    ) -> Self:
        """Fit the model and compute its metrics from one aggregation of means and covariances."""
        terms = [list(term) for term in polynomial_terms(features, degree)]
        columns = [*map(_product, terms), col(target)]
        upper_indices = np.triu_indices(len(columns))
        cov_aggs = (
            covar_pop(columns[i], columns[j])
            for i, j in zip(*upper_indices, strict=True)
        )
        aggs = (count("*"), array(*map(avg, columns)), array(*cov_aggs))
        n_rows, means, upper_cov = (
            filter_complete_rows(df, [*features, target]).agg(*aggs).first()
        )
        if n_rows == 0:
            raise NotEnoughDataError("there are no complete rows to fit")

        covariance = np.empty((len(columns), len(columns)))
        covariance[upper_indices] = covariance.T[upper_indices] = upper_cov
        cross_cov = covariance[:-1, -1]
        target_variance = covariance[-1, -1]
        weights = np.linalg.lstsq(covariance[:-1, :-1], cross_cov, rcond=_RANK_CUTOFF)[
            0
        ]
        mse = max(float(target_variance - weights @ cross_cov), 0.0)
        intercept = float(means[-1] - weights @ means[:-1])
        r2 = float(1.0 - mse / target_variance) if target_variance else 1.0
        return cls(terms, intercept, weights.tolist(), n_rows, math.sqrt(mse), r2)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the prediction as `y_pred`."""
        weighted_terms = (
            weight * _product(term)
            for weight, term in zip(self.weights, self.terms, strict=True)
        )
        return df.withColumn("y_pred", self.intercept + sum_of(weighted_terms))
