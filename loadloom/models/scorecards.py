"""Scoring with scorecards: linear classifiers stored as table rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    explode,
    expr,
    forall,
    get,
    inline_outer,
    lit,
    nullifzero,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from loadloom.domain import PRIMARY, SECONDARY
from loadloom.errors import ModelNotFoundError
from loadloom.functions.numbers import finite_or_null, is_finite, sigmoid
from loadloom.operators.feature_table import filter_complete_rows
from loadloom.operators.hot_keys import (
    MAX_BROADCAST_BYTES,
    count_pieces,
    estimate_size_bytes,
)
from loadloom.session import materialize


def filter_valid_scorecards(scorecards: DataFrame, n_features: int) -> DataFrame:
    """Return the scorecards with a finite intercept and `n_features` finite weights.

    Missing, non-finite or zero scaler entries default to a mean of 0 or a scale of 1.
    """
    indices = sequence(lit(0), lit(n_features - 1))

    def fill_missing(name: str, default: float) -> Column:
        def get_or_default(index: Column) -> Column:
            return coalesce(nullifzero(finite_or_null(get(name, index))), lit(default))

        return transform(indices, get_or_default).alias(name)

    has_valid_weights = (size("weights") == n_features) & forall("weights", is_finite)
    valid_df = materialize(
        scorecards.filter(is_finite("intercept") & has_valid_weights).select(
            "model_name",
            "intercept",
            "weights",
            fill_missing("scaler_means", 0.0),
            fill_missing("scaler_scales", 1.0),
        )
    )
    if valid_df.isEmpty():
        raise ModelNotFoundError(
            f"no scorecard has a finite intercept and {n_features} finite weights"
        )
    return valid_df


def score(
    df: DataFrame, scorecards: DataFrame, id_col: str, features: Sequence[str]
) -> DataFrame:
    """Score every complete row with every validated scorecard. Supports streaming input."""
    terms = (
        f"weights[{i}] * (`{name}` - scaler_means[{i}]) / scaler_scales[{i}]"
        for i, name in enumerate(features)
    )
    logit = expr(" + ".join(["intercept", *terms]))
    return _cross_join_scorecards(
        filter_complete_rows(df, features), scorecards, id_col
    ).select(
        "model_name",
        id_col,
        when(logit > 0, SECONDARY).otherwise(PRIMARY).alias("predicted_type"),
        sigmoid(logit).alias("prob_rs"),
        sigmoid(F.abs(logit)).alias("confidence"),
    )


def _cross_join_scorecards(
    df: DataFrame, scorecards: DataFrame, id_col: str
) -> DataFrame:
    """Return one row per sample and scorecard.

    If their estimated size is within the broadcast threshold, the scorecards are sent to every task
    as one array. Otherwise, the samples are hashed into buckets and sort-merge joined with the
    scorecards, which are replicated for each bucket.
    """
    if estimate_size_bytes(scorecards) <= MAX_BROADCAST_BYTES:
        scorecard_array = scorecards.agg(collect_list(struct("*"))).scalar()
        return df.withColumn("_deck", scorecard_array).select(
            *df.columns, inline_outer("_deck")
        )
    n_buckets = count_pieces(df.sparkSession)
    bucketed_df = df.withColumn("_block", pmod(F.hash(id_col), lit(n_buckets)))
    replicated_df = scorecards.withColumn(
        "_block", explode(sequence(lit(0), lit(n_buckets - 1)))
    )
    return bucketed_df.join(replicated_df.hint("merge"), "_block")
