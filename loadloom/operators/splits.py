"""Exact-size train/test splits and class balancing. All operations are deterministic."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, struct, when

from loadloom.domain import SEED, TEST, TEST_SHARE, TRAIN, VALIDATION
from loadloom.errors import require_columns
from loadloom.functions.draws import random_bits
from loadloom.operators.ordering import OrderedRows


def compute_train_size(size: Column, test_share: float) -> Column:
    return floor(size * (1.0 - test_share))


def assign_split_by_position(
    position: Column, size: Column, test_share: float
) -> Column:
    """Return 'train' for 1-based positions up to the training size and 'test' for the rest."""
    return when(position <= compute_train_size(size, test_share), TRAIN).otherwise(TEST)


def _build_time_sort_keys(time_col: str, id_col: str) -> dict[str, Column]:
    return {
        "_undated": col(time_col).isNull(),
        "_time": col(time_col),
        "_id": col(id_col),
    }


def add_chronological_seq_and_split(
    df: DataFrame,
    time_col: str,
    id_col: str,
    *,
    keys: Sequence[str] = (),
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Add `seq`, the row number per key ordered by time (nulls last) and id, and its `split`."""
    require_columns(df, *keys, time_col, id_col)
    sort_keys = _build_time_sort_keys(time_col, id_col)
    numbered = OrderedRows.of(
        df.withColumns(sort_keys), keys, list(sort_keys)
    ).position("seq", size="_n")
    split = assign_split_by_position(col("seq"), col("_n"), test_share)
    return numbered.rows.withColumn("split", split).drop("_n", *sort_keys)


def split_by_time(
    df: DataFrame,
    time_col: str,
    id_col: str,
    *,
    test_share: float = TEST_SHARE,
    validation_share: float = 0.0,
) -> DataFrame:
    """Add `split`, holding out the latest rows for testing; null timestamps sort last.

    The latest `validation_share` of the remaining rows are assigned to validation.
    """
    require_columns(df, time_col, id_col)
    sort_keys = _build_time_sort_keys(time_col, id_col)
    return _assign_splits(
        df, sort_keys, lambda n: math.floor(n * (1.0 - test_share)), validation_share
    )


def split_randomly(
    df: DataFrame,
    id_col: str,
    *,
    test_share: float = TEST_SHARE,
    validation_share: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Add `split`, holding out rows at random without stratification."""
    require_columns(df, id_col)
    sort_keys = {"_draw": random_bits(seed, "split", id_col), "_id": col(id_col)}
    return _assign_splits(
        df, sort_keys, lambda n: n - math.ceil(n * test_share), validation_share
    )


def _assign_splits(
    df: DataFrame,
    sort_keys: Mapping[str, Column],
    compute_train_val_size: Callable[[int], int],
    validation_share: float,
) -> DataFrame:
    """Find the split boundaries, then assign each row by comparing its sort key with them.

    Only the sort keys are shuffled, and only once. The result is a plain projection of the input,
    so each model training pass can reread it at the cost of a scan.
    """
    sort_keys_df = df.select(
        *(column.alias(name) for name, column in sort_keys.items())
    )
    ordered = OrderedRows.of(sort_keys_df, [], sort_keys_df.columns).position("_seq")
    n_train_val = compute_train_val_size(ordered.n_rows)
    split_ends = {
        VALIDATION: n_train_val,
        TRAIN: math.floor(n_train_val * (1.0 - validation_share)),
    }

    # Collect as strings so values round-trip to Spark regardless of type or local time zone.
    key_strings = array(*(col(name).cast("string") for name in sort_keys))
    boundaries_df = ordered.rows.filter(col("_seq").isin(*split_ends.values()))
    boundary_keys = dict(boundaries_df.select("_seq", key_strings).collect())

    row_key = struct(*(column.alias(name) for name, column in sort_keys.items()))
    split = lit(TEST)
    for name, end in split_ends.items():
        if end > 0:
            fields = zip(boundary_keys[end], sort_keys_df.schema, strict=True)
            upper_bound = (
                lit(text).cast(field.dataType).alias(field.name)
                for text, field in fields
            )
            split = when(row_key <= struct(*upper_bound), name).otherwise(split)
    return df.withColumn("split", split)


def balance_classes(
    df: DataFrame, label_col: str, id_col: str, *, seed: int = SEED
) -> DataFrame:
    """Undersample every class to exactly the minority class size, without replacement."""
    require_columns(df, label_col, id_col)
    labelled_df = df.filter(col(label_col).isNotNull())
    min_class_size = labelled_df.groupBy(label_col).count().agg(F.min("count")).scalar()
    random_keyed_df = labelled_df.withColumn(
        "_draw", random_bits(seed, "balance", id_col)
    )
    ranked_df = (
        OrderedRows.of(random_keyed_df, [label_col], ["_draw", id_col])
        .position("_rank")
        .rows
    )
    return ranked_df.filter(col("_rank") <= min_class_size).drop("_draw", "_rank")
