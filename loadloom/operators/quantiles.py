"""Exact quantiles for groups of any size.

Spark's `percentile` holds a group's distinct values in one task's memory. This module instead
pre-aggregates values into a frequency table, then computes cumulative counts in range buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    try_divide,
    when,
)

from loadloom.functions.numbers import double_sql, finite_or_null_sql
from loadloom.operators.hot_keys import HotKeySplit, coalesce_partitions
from loadloom.operators.ordering import OrderedRows
from loadloom.session import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# A sketch's relative rank error is at most 1 / accuracy. Given enough values, a margin of three
# times that on each side is guaranteed to contain both neighbours of the exact quantile.
_SKETCH_ACCURACY = 1000
_BRACKET_MARGIN = 3 / _SKETCH_ACCURACY
_MIN_BRACKETED_VALUES = 5 * _SKETCH_ACCURACY


def tally(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a frequency table with the count `n` of each distinct value per key."""
    return materialize(df.groupBy(*keys, value_col).agg(count("*").alias("n")))


def add_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> OrderedRows:
    """Add each key's inclusive cumulative count `n_upto` and `n_total` to a frequency table."""
    return OrderedRows.of(counts_df, keys, [value_col]).running_sum(
        col("n"), "n_upto", total="n_total"
    )


def compute_skew_aware_cumulative_counts(
    key_split: HotKeySplit, value_col: str
) -> DataFrame:
    """Return each key's distinct values with `n_upto` and `n_total`, for high-cardinality keys.

    Only hot keys need a frequency table. The rest are sorted as arrays, at a quarter of the cost.
    """
    key = key_split.key
    cumulative_count = col("place") + 1
    arrays_df = key_split.ordinary.groupBy(key).agg(
        sort_array(collect_list(value_col)).alias("sorted")
    )
    cumulative_df = (
        arrays_df.select("*", posexplode_outer("sorted").alias("place", value_col))
        .filter(~get("sorted", cumulative_count).eqNullSafe(col(value_col)))
        .select(
            key,
            value_col,
            cumulative_count.alias("n_upto"),
            size("sorted").alias("n_total"),
        )
    )
    if key_split.hot is None:
        return cumulative_df
    return cumulative_df.unionByName(
        add_cumulative_counts(
            tally(key_split.hot, [key], value_col), [key], value_col
        ).rows.drop("n")
    )


def reaches_quantile(probability: float) -> Column:
    """Test from cumulative counts whether a value is at least the quantile's lower neighbour."""
    return col("n_upto") > floor(_place(probability))


def build_quantile_agg(value_col: str, probability: float) -> Column:
    """Build an aggregate for the linearly interpolated quantile from cumulative counts."""
    rank = _place(probability)
    lower = F.min(when(reaches_quantile(probability), col(value_col)))
    upper = F.min(when(col("n_upto") > ceil(rank), col(value_col)))
    return lower + (upper - lower) * F.max(rank - floor(rank))


def build_quantile_aggs(
    value_col: str, probabilities: Mapping[str, float]
) -> list[Column]:
    return [
        build_quantile_agg(value_col, p).alias(name)
        for name, p in probabilities.items()
    ]


def _place(probability: float) -> Column:
    return (col("n_total") - 1) * float(probability)


def add_cumulative_counts_and_sums(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative counts and value sums (`sum_upto`, `sum_total`) to a frequency table."""
    weighted_value = col("n") * col(value_col)
    return (
        add_cumulative_counts(counts_df, keys, value_col)
        .running_sum(weighted_value, "sum_upto", total="sum_total")
        .rows
    )


def describe(
    cumulative_df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute `n_values`, `mean`, population `variance`, `min` and `max` per key.

    Expects the output of `add_cumulative_counts_and_sums`. Appends `extra_aggs`, such as quantiles.
    """
    n = col("n")
    x = col(value_col)
    mean = col("sum_total") / col("n_total")
    return cumulative_df.groupBy(*keys).agg(
        F.sum(n).alias("n_values"),
        F.max(mean).alias("mean"),
        try_divide(F.sum(n * (x - mean) ** 2), F.sum(n)).alias("variance"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        *extra_aggs,
    )


def compute_column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles of each column's finite values, omitting columns that have none.

    Continuous values are all distinct, so a frequency table alone would not reduce the data. A
    first pass therefore brackets each quantile with a sketch. Snapping values outside the brackets
    to the bracket edges preserves the ranks inside them and leaves about 1% of the values to sort.
    """
    finite_df = df.selectExpr(
        *(f"{finite_or_null_sql(name)} AS `{name}`" for name in columns)
    )
    snapped = array(
        *map(
            _snap_to_brackets,
            columns,
            _estimate_bracket_edges(finite_df, probabilities),
        )
    )
    unpivoted_df = finite_df.select(
        posexplode(snapped).alias("column", "value")
    ).dropna()
    cumulative_df = add_cumulative_counts(
        tally(unpivoted_df, ["column"], "value"), ["column"], "value"
    ).rows
    quantiles_df = cumulative_df.groupBy("column").agg(
        array(*(build_quantile_agg("value", p) for p in probabilities))
    )
    return {columns[index]: values for index, values in quantiles_df.collect()}


def _estimate_bracket_edges(
    finite_df: DataFrame, probabilities: Sequence[float]
) -> Sequence[list[float] | None]:
    """Estimate each column's bracket edges, lowest bracket first; None if it has too few values."""
    edge_probs = (
        edge
        for p in sorted(probabilities)
        for edge in (p - _BRACKET_MARGIN, p + _BRACKET_MARGIN)
    )
    edge_probs_sql = ", ".join(
        double_sql(min(max(edge, 0.0), 1.0)) for edge in edge_probs
    )
    sketch_exprs = (
        f"CASE WHEN count(`{name}`) >= {_MIN_BRACKETED_VALUES}"
        f" THEN percentile_approx(`{name}`, array({edge_probs_sql}), {_SKETCH_ACCURACY}) END"
        for name in finite_df.columns
    )
    return coalesce_partitions(finite_df).selectExpr(*sketch_exprs).first()


def _snap_to_brackets(name: str, edges: Sequence[float] | None) -> Column:
    value = col(name)
    if edges is None:
        return value
    snapped = when(value < edges[0], edges[0]).when(value > edges[-1], edges[-1])
    for upper, next_lower in zip(edges[1:-1:2], edges[2::2], strict=True):
        snapped = snapped.when((value > upper) & (value < next_lower), upper)
    return snapped.otherwise(value)
