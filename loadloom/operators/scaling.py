"""Feature scaling with statistics that are fitted once and reused on new data.

MLlib's scalers are avoided because they use the sample standard deviation, map constant columns to
0.5 and cannot skip missing values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from loadloom.errors import require_columns
from loadloom.functions.numbers import double_sql, finite_or_null_sql

# SQL aggregate templates that compute a column's centre and scale, keyed by scaling method.
_METHODS = {
    "standard": "array(avg({0}), stddev_pop({0}))",
    "minmax": "array(min({0}), max({0}) - min({0}))",
}


def build_scaler_stats_sql(value_sql: str, method: str = "standard") -> str:
    """Build the SQL aggregate used to fit a `Scaler`. Constant columns are only shifted to 0."""
    stats_sql = _METHODS[method].format(value_sql)
    return f"if(min({value_sql}) = max({value_sql}), array(min({value_sql}), 1D), {stats_sql})"


@dataclass(frozen=True)
class Scaler:
    """Maps each feature to (value - centre) / scale, and missing values to null."""

    features: Sequence[str]
    centres: Sequence[float | None]
    scales: Sequence[float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], method: str = "standard"
    ) -> Self:
        """Fit the scaler on finite values in a single pass."""
        if method not in _METHODS:
            raise ValueError(f"method must be one of {list(_METHODS)}, not {method!r}")
        require_columns(df, *features)
        stats_exprs = (build_scaler_stats_sql(f"`{name}`", method) for name in features)
        finite_df = df.selectExpr(
            *(f"{finite_or_null_sql(name)} AS `{name}`" for name in features)
        )
        centres, scales = zip(*finite_df.selectExpr(*stats_exprs).first(), strict=True)
        return cls(list(features), list(centres), list(scales))

    def columns(self) -> list[Column]:
        value_exprs = map(finite_or_null_sql, self.features)
        return [
            expr(f"({value_sql} - {double_sql(centre)}) / {double_sql(scale or 1.0)}")
            for value_sql, centre, scale in zip(
                value_exprs, self.centres, self.scales, strict=True
            )
        ]

    def scratch_columns(self) -> dict[str, Column]:
        """Return scaled features under temporary column names, for use alongside the originals."""
        return {f"_scaled_{i}": column for i, column in enumerate(self.columns())}

    def vector(self) -> Column:
        """Return all scaled features as a single array column."""
        return array(*self.columns())

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, *self.features)
        return df.withColumns(dict(zip(self.features, self.columns(), strict=True)))
