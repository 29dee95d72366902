"""Numeric helpers that treat null, NaN and infinity as missing values."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import avg, coalesce, col, exp, expr, lit, try_divide, when


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null.

    Uses a range check to allow Parquet predicate pushdown. Spark sorts NaN above infinity.
    """
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), as_column(value))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def all_finite(columns: Iterable[str]) -> Column:
    return expr(" AND ".join(map(_is_finite_sql, columns)))


def finite_or_null_sql(name: str) -> str:
    """Return `finite_or_null` as a SQL string, which is much faster to build for many columns."""
    return f"if({_is_finite_sql(name)}, double(`{name}`), NULL)"


def _is_finite_sql(name: str) -> str:
    return f"`{name}` > double('-inf') AND `{name}` < double('inf')"


def double_sql(value: float | None) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def mean_where(condition: Column, value: Column | str) -> Column:
    """Return the mean of `value` over rows matching `condition`, or 0 if none match."""
    return coalesce(avg(when(condition, as_column(value))), lit(0.0))


def sigmoid(logit: Column) -> Column:
    return 1.0 / (1.0 + exp(-logit))


def weighted_sum(
    columns: Iterable[str], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Return a linear combination of columns plus an intercept."""
    column_weights = zip(columns, weights, strict=True)
    terms = (f"`{name}` * {double_sql(weight)}" for name, weight in column_weights)
    return expr(" + ".join([double_sql(intercept), *terms]))
