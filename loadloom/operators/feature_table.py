"""Validation and encoding for tables with one row of numeric features per household."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct
from pyspark.sql.types import NumericType

from loadloom.domain import RESIDENCE_TYPES
from loadloom.errors import InvalidDataError, NotEnoughDataError, require_columns
from loadloom.functions.numbers import all_finite, finite_or_null, finite_or_null_sql
from loadloom.operators.hot_keys import join_lookup
from loadloom.operators.ordering import OrderedRows
from loadloom.operators.scaling import Scaler, build_scaler_stats_sql
from loadloom.session import materialize

# Columns added during labelling. The label is derived from them, so they would leak the target.
_LEAKAGE_COLUMNS = ("cluster", "pca_1", "pca_2", "pca_3")


def _get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def feature_names(df: DataFrame, *, id_col: str, label_col: str) -> list[str]:
    """Return numeric column names in schema order, excluding the ID, label and leakage columns."""
    require_columns(df, id_col, label_col)
    excluded = {id_col, label_col, *_LEAKAGE_COLUMNS}
    return [name for name in _get_numeric_columns(df) if name not in excluded]


def filter_complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    require_columns(df, *features)
    return df.filter(all_finite(features))


def filter_labelled_rows(df: DataFrame, label_col: str) -> DataFrame:
    """Keep rows whose label exactly matches one of the two residence types."""
    require_columns(df, label_col)
    return df.filter(col(label_col).isin(*RESIDENCE_TYPES))


def check_features(
    df: DataFrame,
    features: Sequence[str],
    *,
    n_components: int = 2,
    n_clusters: int = 2,
) -> DataFrame:
    """Return one row per feature indicating whether it is usable for clustering.

    An invalid schema or invalid settings raise an error; invalid values are only reported.
    """
    return _compute_feature_stats(df, features, n_components, n_clusters).drop(
        "scaling"
    )


def _compute_feature_stats(
    df: DataFrame, features: Sequence[str], n_components: int, n_clusters: int
) -> DataFrame:
    require_columns(df, *features)
    non_numeric = sorted(set(features) - set(_get_numeric_columns(df)))
    if non_numeric:
        raise InvalidDataError(f"features {non_numeric} are not numeric")
    if not 1 <= n_components <= len(features):
        raise ValueError(
            f"cannot take {n_components} components of {len(features)} features"
        )

    def build_stats_struct(name: str) -> Column:
        finite_sql = finite_or_null_sql(name)
        return struct(
            lit(name).alias("feature_name"),
            expr("count(*) AS n_rows"),
            expr(f"count_if(`{name}` IS NULL OR isnan(`{name}`)) AS n_missing"),
            expr(f"count_if(abs(`{name}`) = double('inf')) AS n_infinite"),
            expr(
                f"coalesce(min({finite_sql}) = max({finite_sql}), false) AS is_constant"
            ),
            expr(f"{build_scaler_stats_sql(finite_sql)} AS scaling"),
        )

    stats_df = df.agg(array(*map(build_stats_struct, features)).alias("checks")).select(
        inline("checks")
    )
    is_complete = col("n_missing") + col("n_infinite") == 0
    return stats_df.withColumn("usable", is_complete & (col("n_rows") >= n_clusters))


def validate_and_fit_scaler(
    df: DataFrame, features: Sequence[str], *, n_components: int, n_clusters: int
) -> Scaler:
    """Validate features and fit a standard scaler in one pass; raise if `check_features` fails."""
    stats = _compute_feature_stats(df, features, n_components, n_clusters).collect()
    n_rows = stats[0].n_rows
    if n_rows < n_clusters:
        raise NotEnoughDataError(
            f"{n_clusters} clusters need as many rows, but there are {n_rows}"
        )
    unusable = [row.feature_name for row in stats if not row.usable]
    if unusable:
        raise InvalidDataError(f"features {unusable} hold missing or infinite values")
    centres, scales = zip(*(row.scaling for row in stats), strict=True)
    return Scaler(list(features), list(centres), list(scales))


def build_label_index(df: DataFrame, label_col: str) -> DataFrame:
    """Assign each distinct non-null label a zero-based `label_index` in code point order."""
    require_columns(df, label_col)
    labels_df = df.select(label_col).filter(col(label_col).isNotNull()).distinct()
    indexed_df = (
        OrderedRows.of(materialize(labels_df), [], [label_col]).position("seq").rows
    )
    return indexed_df.select(
        label_col, (col("seq") - 1).cast("int").alias("label_index")
    )


def encode(
    df: DataFrame,
    features: Sequence[str],
    labels_df: DataFrame,
    *,
    id_col: str,
    label_col: str,
) -> DataFrame:
    """Encode labelled rows as ID, `features` array (null if non-finite), label and label index."""
    vector = array(*map(finite_or_null, features))
    vectors_df = df.select(id_col, vector.alias("features"), label_col)
    return join_lookup(vectors_df, labels_df, [label_col]).select(
        *vectors_df.columns, "label_index"
    )


def compute_class_distribution(
    df: DataFrame, features: Sequence[str], *, label_col: str, time_col: str
) -> DataFrame:
    """Compute the sample count, proportion, complete-row count and time range per label."""
    require_columns(df, label_col, time_col, *features)
    class_stats_df = materialize(
        df.filter(col(label_col) != "")
        .groupBy(label_col)
        .agg(
            count("*").alias("n_samples"),
            count_if(all_finite(features)).alias("n_complete"),
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
        )
    )
    share = col("n_samples") / class_stats_df.agg(F.sum("n_samples")).scalar()
    return class_stats_df.select(
        label_col,
        "n_samples",
        "n_complete",
        share.alias("share"),
        "first_at",
        "last_at",
    )
