"""Distances between the power distributions of synthetic datasets and real data.

`real_df` and `trials_df` contain finite `power_kw` values; `set_name` identifies each trial set.
Real values are never replicated per set: all sets look them up in one shared sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    expr,
    greatest,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from loadloom.functions.arrays import array_sum
from loadloom.operators import quantiles
from loadloom.operators.hot_keys import coalesce_partitions
from loadloom.operators.ordering import OrderedRows
from loadloom.session import materialize

SIGNIFICANCE_LEVEL = 0.05
# Kolmogorov series: the number of terms, and the argument below which the p-value is taken as 1.
_KOLMOGOROV_TERMS = 100
_KOLMOGOROV_FLOOR = 0.2
# These settings bound the combined rank error of the two sketches at 0.09%.
_SKETCH_POINTS = 2000
_SKETCH_ACCURACY = 5000


def _build_cumulative_distributions(
    real_df: DataFrame, trials_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return value counts with cumulative counts and sums per set; real data has a null `set_name`."""
    keys = [*group_cols, "set_name"]
    named_trials_df = trials_df.filter(col("set_name").isNotNull()).select(
        *keys, "power_kw"
    )
    combined_df = named_trials_df.unionByName(
        real_df.select(*group_cols, "power_kw"), allowMissingColumns=True
    )
    counts_df = quantiles.tally(combined_df, keys, "power_kw")
    return materialize(
        quantiles.add_cumulative_counts_and_sums(counts_df, keys, "power_kw")
    )


def compute_distances(
    real_df: DataFrame, trials_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute exact Kolmogorov-Smirnov and Wasserstein distances per set within each group."""
    return _compute_distances_from_ranked(
        _build_cumulative_distributions(real_df, trials_df, group_cols), group_cols
    )


def _build_quantile_step() -> Column:
    """Build a struct describing a distinct value as a step of its set's quantile function.

    The step spans cumulative probabilities `start` to `end`; `area` is the integral up to `start`.
    """
    n = col("n")
    total = col("n_total")
    power = col("power_kw")
    return struct(
        power.alias("value"),
        ((col("n_upto") - n) / total).alias("start"),
        (col("n_upto") / total).alias("end"),
        ((col("sum_upto") - n * power) / total).alias("area"),
        total.alias("n_total"),
        (col("sum_total") / total).alias("mean"),
    )


def _compute_distances_from_ranked(
    ranked_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute both distances with three as-of lookups per trial step: `value`, `start` and `end`.

    The largest difference between the two CDFs occurs at a trial value, so the lookup by value
    gives the Kolmogorov-Smirnov statistic. The Wasserstein distance is the area between the
    quantile functions: twice the area where the trial function is higher, minus the difference of
    the means. A trial step is higher from its start until the real function crosses it or the step
    ends, so each lookup that finds such a boundary adds or subtracts the integral up to that point.
    """
    step = col("step")
    real_step = col("real")
    probe = col("probe")
    is_real = col("set_name").isNull()
    probe_types = when(is_real, lit(["value", "start"])).otherwise(
        lit(["value", "start", "end"])
    )
    lookup_key = (
        when(probe == "value", step.value)
        .when(probe == "start", step.start)
        .otherwise(step.end)
    )
    steps_df = ranked_df.select(
        *group_cols, "set_name", _build_quantile_step().alias("step")
    )
    probes_df = steps_df.withColumn("probe", explode(probe_types))
    probes_df = probes_df.withColumns({"by_value": probe == "value", "at": lookup_key})
    # Real rows have a null `set_name` and sort first, so the lookup includes exact matches.
    matched_df = (
        OrderedRows.of(probes_df, [*group_cols, "by_value"], ["at", "set_name"])
        .nearest(when(is_real, step), before="real", after="next_real")
        .rows.filter(~is_real)
    )

    real_end = coalesce(real_step.end, lit(0.0))
    real_start = when(real_step.value == step.value, real_step.start).otherwise(
        real_end
    )
    cdf_diff = greatest(F.abs(step.start - real_start), F.abs(step.end - real_end))

    def integrate_diff_to(probability: Column) -> Column:
        return (
            step.value * probability
            - real_step.area
            - real_step.value * (probability - real_step.start)
        )

    is_at_or_above_real = step.value >= real_step.value
    has_crossing = (real_step.end > step.start) & (real_step.end <= step.end)
    area_above_real = (
        when((probe == "start") & is_at_or_above_real, -integrate_diff_to(step.start))
        .when(
            (probe == "end") & is_at_or_above_real & (step.end < 1.0),
            integrate_diff_to(step.end),
        )
        .when((probe == "value") & has_crossing, integrate_diff_to(real_step.end))
        .otherwise(0.0)
    )
    wasserstein = 2.0 * F.sum(area_above_real) - (
        F.max(step.mean) - F.max(real_step.mean)
    )
    distances_df = matched_df.groupBy("set_name", *group_cols).agg(
        F.max(real_step.n_total).alias("n_real"),
        F.max(step.n_total).alias("n_trial"),
        F.max(when(probe == "value", cdf_diff)).alias("ks_statistic"),
        greatest(wasserstein, lit(0.0)).alias("wasserstein"),
    )
    return distances_df.filter(col("n_real").isNotNull())


def ks_pvalue(statistic: Column, n_first: Column, n_second: Column) -> Column:
    """Return the asymptotic two-sided p-value of a two-sample Kolmogorov-Smirnov statistic."""
    scaled = statistic * sqrt(n_first * (n_second / (n_first + n_second)))
    series_sum = aggregate(
        sequence(lit(1), lit(_KOLMOGOROV_TERMS)),
        lit(0.0),
        lambda acc, k: acc - 2.0 * F.pow(-1.0, k) * exp(-2.0 * (k * scaled) ** 2),
    )
    return when(scaled < _KOLMOGOROV_FLOOR, 1.0).otherwise(series_sum)


def build_similarity_report(real_df: DataFrame, trials_df: DataFrame) -> DataFrame:
    """Report exact distances, the KS test result, moment differences and quartiles per set."""
    ranked_df = _build_cumulative_distributions(real_df, trials_df, [])
    quartile_aggs = quantiles.build_quantile_aggs("power_kw", quantiles.QUARTILES)
    stats_df = quantiles.describe(ranked_df, ["set_name"], "power_kw", *quartile_aggs)
    real_stats = stats_df.filter(col("set_name").isNull()).select(struct("*")).scalar()
    pvalue = ks_pvalue(col("ks_statistic"), col("n_real"), col("n_trial"))
    comparison_df = _compute_distances_from_ranked(ranked_df, []).join(
        stats_df, "set_name"
    )
    return comparison_df.withColumns({"real": real_stats, "ks_pvalue": pvalue}).select(
        "set_name",
        "n_real",
        "n_trial",
        F.abs(col("mean") - col("real.mean")).alias("mean_diff"),
        F.abs(sqrt("variance") - sqrt("real.variance")).alias("std_diff"),
        "ks_statistic",
        "ks_pvalue",
        "wasserstein",
        (col("ks_pvalue") > SIGNIFICANCE_LEVEL).alias("good_match"),
        *(col(f"real.{name}").alias(f"real_{name}") for name in quantiles.QUARTILES),
        *(col(name).alias(f"trial_{name}") for name in quantiles.QUARTILES),
    )


def approximate_distances(real_df: DataFrame, trials_df: DataFrame) -> DataFrame:
    """Estimate both distances per set from quantile sketches in one scan, shuffling no raw values."""
    probabilities = ", ".join(
        f"{(index + 0.5) / _SKETCH_POINTS}D" for index in range(_SKETCH_POINTS)
    )
    points = percentile_approx(
        "power_kw", expr(f"array({probabilities})"), _SKETCH_ACCURACY
    )
    sketch = struct(count("*").alias("n"), points.alias("points"))
    real_df = coalesce_partitions(real_df)
    trials_df = coalesce_partitions(trials_df)
    sketches_df = trials_df.groupBy("set_name").agg(sketch.alias("trial"))
    sketches_df = sketches_df.withColumn("real", real_df.agg(sketch).scalar()).filter(
        col("real.n") > 0
    )
    real_points = col("real.points")
    trial_points = col("trial.points")
    abs_diffs = zip_with(real_points, trial_points, lambda x, y: F.abs(x - y))
    return sketches_df.select(
        "set_name",
        col("real.n").alias("n_real"),
        col("trial.n").alias("n_trial"),
        (_max_cumulative_count_diff(real_points, trial_points) / _SKETCH_POINTS).alias(
            "ks_statistic"
        ),
        (array_sum(abs_diffs) / _SKETCH_POINTS).alias("wasserstein"),
    )


def _max_cumulative_count_diff(left: Column, right: Column) -> Column:
    """Return the largest absolute difference between two arrays' cumulative counts at any value."""

    def tag_with_sign(points: Column, sign: int) -> Column:
        return transform(
            points, lambda x: struct(x.alias("at"), lit(sign).alias("sign"))
        )

    def build_state(value: Column, count_diff: Column, max_diff: Column) -> Column:
        return struct(
            value.alias("at"), count_diff.alias("lead"), max_diff.alias("largest")
        )

    def update_state(acc: Column, point: Column) -> Column:
        previous_diff = when(point.at > acc.at, F.abs(acc.lead))
        return build_state(
            point.at, acc.lead + point.sign, greatest(acc.largest, previous_diff)
        )

    merged = sort_array(concat(tag_with_sign(left, 1), tag_with_sign(right, -1)))
    return aggregate(
        merged, build_state(lit(float("-inf")), lit(0), lit(0)), update_state
    ).largest
