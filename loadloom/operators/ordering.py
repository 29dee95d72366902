"""Skew-aware window operations: row numbers, running sums, lags and nearest non-null values.

A standard window sends all rows for a key to one task. That fails for hot keys, such as a
collective account with a third of the readings, and for global ordering. `OrderedRows` splits such
keys into range buckets, evaluates the window within each bucket, and corrects the results with a
small amount of carry-over state from the other buckets. Range bounds come from a sample, but only
affect load balancing: results are exact for any bounds.

The number of range bounds depends on `count_pieces`, regardless of table size. This limits both the
sample size and the data broadcast to every task (the bounds and carry-over state). The table is
scanned twice: once for sampling and once for a shuffle that is reused for the carry-over state.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    get,
    inline_outer,
    lag,
    lit,
    max_by,
    min_by,
    reverse,
    sort_array,
    struct,
    when,
)

from loadloom.functions.numbers import all_of
from loadloom.operators.hot_keys import count_pieces, get_hot_key_threshold
from loadloom.session import materialize, get_parallelism

_SAMPLES_PER_SLICE = 32

_SLICE = "_slice"
_IS_CUT = "_is_cut"


@dataclass(frozen=True)
class OrderedRows:
    """Window operations over rows sorted in ascending order within each key, nulls first.

    Each operation adds columns, and all operations share one shuffle. `rows` returns the result.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    n_rows: int
    is_cut: Column | None

    @classmethod
    def of(cls, frame: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Detect hot keys and split them into range buckets. With no keys, ordering is global.

        The DataFrame is scanned twice, so materialize it first if it is expensive to compute.
        """
        n_rows, bounds = _sample_range_bounds(frame, keys, order)
        if not bounds:
            return cls(
                frame.withColumn(_SLICE, lit(0)),
                tuple(keys),
                tuple(order),
                n_rows,
                None,
            )
        bucketed_df = _repartition_for_reuse(
            _assign_range_buckets(frame, keys, order, bounds), [*keys, _SLICE]
        )
        return cls(bucketed_df, tuple(keys), tuple(order), n_rows, col(_IS_CUT))

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE, _IS_CUT)

    def position(self, output_col: str, *, size: str | None = None) -> Self:
        """Add a one-based row number within each key and, optionally, the key's row count."""
        row_number = F.row_number().over(self._window).cast("long")
        return self._accumulate(count("*"), row_number, output_col, size)

    def running_sum(
        self, value: Column, output_col: str, *, total: str | None = None
    ) -> Self:
        """Add the inclusive running sum of a non-null value and, optionally, the key's total."""
        running_expr = F.sum(value).over(
            self._window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._accumulate(F.sum(value), running_expr, output_col, total)

    def lags(self, value_col: str, offsets: Mapping[str, int]) -> Self:
        """Add lags of `value_col`. `offsets` maps each output column name to its row offset."""
        window = self._window
        frame = self.frame.withColumns(
            {
                name: lag(value_col, offset).over(window)
                for name, offset in offsets.items()
            }
        )
        if self.is_cut is None:
            return replace(self, frame=frame)

        max_lag = max(offsets.values())
        desc_window = Window.partitionBy(*self.keys, _SLICE).orderBy(
            *map(desc, self.order)
        )
        tails_df = (
            self.frame.filter(self.is_cut)
            .withColumn("_from_end", F.row_number().over(desc_window))
            .filter(col("_from_end") <= max_lag)
            .groupBy(*self.keys, _SLICE)
            .agg(
                sort_array(collect_list(struct("_from_end", value_col)), False).alias(
                    "_tail"
                )
            )
        )
        preceding_tails = collect_list(col("_tail")[value_col]).over(
            self._slices(-max_lag, -1)
        )
        latest_first = F.slice(reverse(flatten(preceding_tails)), 1, max_lag)
        frame = frame.withColumn("_place", F.row_number().over(window))
        frame = self._carry(frame, tails_df, {"_earlier": latest_first})
        for name, offset in offsets.items():
            cross_bucket_lag = get("_earlier", offset - col("_place"))
            frame = frame.withColumn(name, coalesce(name, cross_bucket_lag))
        return replace(self, frame=frame.drop("_place", "_earlier"))

    def nearest(self, value: Column, *, before: str, after: str) -> Self:
        """Add the previous and next non-null values for each row, at any distance."""
        return self.nearest_each({(before, after): value})

    def nearest_each(self, values: Mapping[tuple[str, str], Column]) -> Self:
        """Apply `nearest` to several values, each keyed by its (before, after) output names."""
        bucket_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        inputs = {}
        local_exprs = {}
        edge_aggs = {}
        carry_exprs = {}
        merged_exprs = {}
        for (before, after), value in values.items():
            input_col = f"_known{len(inputs)}"
            inputs[input_col] = value
            sort_key = when(col(input_col).isNotNull(), struct(*self.order))
            for name, shift_fn, agg_fn in (
                (before, "lag", max_by),
                (after, "lead", min_by),
            ):
                edge_col = f"{input_col}_{shift_fn}_end"
                carry_col = f"{input_col}_{shift_fn}_beyond"
                local_exprs[name] = expr(f"{shift_fn}({input_col}) IGNORE NULLS").over(
                    self._window
                )
                edge_aggs[edge_col] = agg_fn(input_col, sort_key)
                carry_exprs[carry_col] = expr(
                    f"{shift_fn}({edge_col}) IGNORE NULLS"
                ).over(bucket_window)
                merged_exprs[name] = coalesce(name, carry_col)

        with_inputs = replace(self, frame=self.frame.withColumns(inputs))
        frame = with_inputs.frame.withColumns(local_exprs).drop(*inputs)
        if self.is_cut is not None:
            frame = self._carry(frame, with_inputs._summarize(**edge_aggs), carry_exprs)
            frame = frame.withColumns(merged_exprs).drop(*carry_exprs)
        return replace(self, frame=frame)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)

    def _slices(self, start: int, end: int) -> WindowSpec:
        """Return a window over each key's bucket summaries (one row per bucket)."""
        return Window.partitionBy(*self.keys).orderBy(_SLICE).rowsBetween(start, end)

    def _summarize(self, **aggregates: Column) -> DataFrame:
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return (
            self.frame.filter(self.is_cut).groupBy(*self.keys, _SLICE).agg(*agg_exprs)
        )

    def _carry(
        self,
        frame: DataFrame,
        summaries_df: DataFrame,
        carry_exprs: Mapping[str, Column],
    ) -> DataFrame:
        """Broadcast join the carry-over state from other buckets to each row of a split key."""
        aliases = {name: f"_their_{i}" for i, name in enumerate([*self.keys, _SLICE])}
        carry_df = summaries_df.withColumns(carry_exprs).select(*aliases, *carry_exprs)
        join_condition = [
            col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
        ]
        joined_df = frame.join(
            broadcast(carry_df.withColumnsRenamed(aliases)), join_condition, "left"
        )
        return joined_df.drop(*aliases.values())

    def _accumulate(
        self, agg_expr: Column, running_expr: Column, output_col: str, total: str | None
    ) -> Self:
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        local_exprs = {output_col: running_expr}
        if total:
            local_exprs[total] = agg_expr.over(self._window.rowsBetween(start, end))
        frame = self.frame.withColumns(local_exprs)
        if self.is_cut is None:
            return replace(self, frame=frame)

        carry_exprs = {
            "_earlier": F.sum("_amount").over(self._slices(start, -1)),
            "_overall": F.sum("_amount").over(self._slices(start, end)),
        }
        merged_exprs = {output_col: col(output_col) + coalesce("_earlier", lit(0))}
        if total:
            merged_exprs[total] = coalesce("_overall", total)
        frame = self._carry(frame, self._summarize(_amount=agg_expr), carry_exprs)
        return replace(self, frame=frame.withColumns(merged_exprs).drop(*carry_exprs))


def _sample_range_bounds(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[int, pa.StructArray | None]:
    """Compute the row count and ascending bucket lower bounds (key and sort values) in one scan.

    The initial sampling rate is high enough for the smallest buckets; the result is downsampled.
    """
    spark = frame.sparkSession
    observation = Observation()
    stride = min(_SAMPLES_PER_SLICE, get_hot_key_threshold(spark))
    observed_df = frame.select(*keys, *order).observe(
        observation, count("*").alias("n_rows")
    )
    sample_df = materialize(
        observed_df.sample(stride / get_hot_key_threshold(spark), 0)
    )
    n_rows = 0 if sample_df.rdd.getNumPartitions() == 0 else observation.get["n_rows"]
    bucket_size = max(get_hot_key_threshold(spark), n_rows // count_pieces(spark))
    if n_rows <= bucket_size:
        return n_rows, None

    def select_bounds(min_preceding: int) -> Column:
        """Select one sample per bucket that follows at least `min_preceding` samples of its key."""
        return F.filter(
            "places",
            lambda sort_key, index: (index > 0)
            & (index % stride == 0)
            & _is_same_key(keys, sort_key, get("places", index - min_preceding)),
        )

    # Splitting is worthwhile once a key would double its task's load. Small keys are never split.
    samples_per_task = (
        stride * max(n_rows // get_parallelism(spark), bucket_size) // bucket_size
    )
    is_skewed = F.size(select_bounds(samples_per_task - stride // 2)) > 0
    downsampled_df = sample_df.sample(get_hot_key_threshold(spark) / bucket_size, 0)
    sort_keys_df = downsampled_df.agg(
        sort_array(collect_list(struct("*"))).alias("places")
    )
    return (
        n_rows,
        sort_keys_df.select(when(is_skewed, select_bounds(stride // 2)))
        .toArrow()[0][0]
        .values,
    )


def _repartition_for_reuse(frame: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by the given columns so that all downstream consumers reuse one exchange.

    The remaining columns are packed into one. Otherwise, predicate pushdown and column pruning
    would give each consumer a different plan below the exchange, with its own shuffle and scan.
    """
    packed_df = frame.select(
        *by, array(struct(*frame.drop(*by).columns)).alias("_packed")
    )
    return (
        packed_df.repartition(*by)
        .select(*by, inline_outer("_packed"))
        .select(*frame.columns)
    )


def _assign_range_buckets(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], cuts: pa.StructArray
) -> DataFrame:
    """Assign bucket IDs by binary search over the bounds in `cuts`, and flag rows of split keys.

    The search is unrolled for codegen. Each step references the previous one three times, so it is
    wrapped in `explode` to stop the optimizer from inlining the chain into one huge expression.
    """
    sort_key = struct(*keys, *order)
    bucket_id = col(_SLICE)
    bounds_table = pa.table({"cuts": pa.ListArray.from_arrays([0, len(cuts)], cuts)})
    schema = frame.select(array(sort_key).alias("cuts")).schema
    bounds = frame.sparkSession.createDataFrame(bounds_table, schema).scalar()

    frame = frame.withColumn(_SLICE, lit(0))
    for level in reversed(range(len(cuts).bit_length())):
        candidate = bucket_id + 2**level
        step = when(get(bounds, candidate - 1) <= sort_key, candidate).otherwise(
            bucket_id
        )
        frame = frame.withColumn(_SLICE, explode(array(step)))

    bucket_bounds = (get(bounds, index) for index in (bucket_id - 1, bucket_id))
    split_at_lower, split_at_upper = (
        bound.isNotNull() & _is_same_key(keys, sort_key, bound)
        for bound in bucket_bounds
    )
    return frame.withColumn(_IS_CUT, split_at_lower | split_at_upper)


def _is_same_key(keys: Sequence[str], left: Column, right: Column) -> Column:
    return all_of(left[key].eqNullSafe(right[key]) for key in keys)
