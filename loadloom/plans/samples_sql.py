"""DuckDB SQL for validating and preprocessing the labelled feature table."""

from loadloom.plans.inputs_sql import IS_COMPLETE, render_per_feature

_FINITE_CTE = f"""
finite AS (
    SELECT * REPLACE ({render_per_feature("if(isfinite({0}), {0}, NULL) AS {0}")}),
           row_number() OVER (ORDER BY observed_at NULLS LAST, sample_id) AS seq,
           if(seq <= 4 * count(*) OVER () // 5, 'train', 'test') AS split
    FROM training_samples
)"""

LOAD_LABELED_SAMPLES = f"""
SELECT residence_type, count(*) AS n_samples, count(*) FILTER ({IS_COMPLETE}) AS n_complete,
       count(*) / sum(count(*)) OVER () AS share,
       min(observed_at) AS first_at, max(observed_at) AS last_at
FROM training_samples
WHERE residence_type <> ''
GROUP BY residence_type
"""

CHECK_FEATURE_TABLE = render_per_feature(
    """
SELECT '{0}' AS feature_name, count(*) AS n_rows,
       count(*) FILTER ({0} IS NULL OR isnan({0})) AS n_missing,
       count(*) FILTER (isinf({0})) AS n_infinite,
       count(DISTINCT {0}) FILTER (isfinite({0})) = 1 AS is_constant,
       n_missing = 0 AND n_infinite = 0 AND n_rows >= 2 AS usable
FROM training_samples
""",
    "UNION ALL",
)

ENCODE_FEATURE_MATRIX = f"""
WITH {_FINITE_CTE}
SELECT sample_id, [{render_per_feature("{0}")}] AS features, residence_type,
       (dense_rank() OVER (ORDER BY residence_type) - 1)::INT AS label_index
FROM finite
WHERE residence_type IS NOT NULL
"""


def _build_outlier_query(stats_template: str, inlier_template: str) -> str:
    return f"""
WITH {_FINITE_CTE},
measured AS (SELECT *, {render_per_feature(stats_template)} FROM finite)
SELECT sample_id, {render_per_feature("{0}")}, residence_type
FROM measured
WHERE {IS_COMPLETE} AND {render_per_feature(inlier_template, " AND ")}
"""


OUTLIERS_IQR = _build_outlier_query(
    "(SELECT quantile_cont({0}, [0.25, 0.75]) FROM finite) AS {0}_q",
    "{0} BETWEEN {0}_q[1] - 1.5 * ({0}_q[2] - {0}_q[1]) - 1e-9"
    " AND {0}_q[2] + 1.5 * ({0}_q[2] - {0}_q[1]) + 1e-9",
)

OUTLIERS_ZSCORE = _build_outlier_query(
    "(SELECT [avg({0}), stddev_pop({0}), max({0}) - min({0})] FROM finite) AS {0}_moments",
    "({0}_moments[3] = 0 OR abs({0} - {0}_moments[1]) < 3 * {0}_moments[2])",
)


def _build_scaling_query(centre_template: str, scale_template: str) -> str:
    from_train = "FROM finite WHERE split = 'train'"
    divisor = f"(SELECT if(min({{0}}) = max({{0}}), 1, {scale_template}) {from_train})"
    scaled_cols = render_per_feature(
        f"({{0}} - (SELECT {centre_template} {from_train})) / {divisor} AS {{0}}"
    )
    return f"WITH {_FINITE_CTE} SELECT sample_id, split, {scaled_cols} FROM finite"


SCALE_STANDARD = _build_scaling_query("favg({0})", "stddev_pop({0})")
SCALE_MINMAX = _build_scaling_query("min({0})", "max({0}) - min({0})")

SPLIT_CHRONOLOGICAL = f"""
WITH {_FINITE_CTE}
SELECT sample_id, observed_at, residence_type, seq, split FROM finite
"""

_NON_NULL_POINT_TEMPLATE = (
    "if({0} IS NULL, NULL, struct_pack(place := seq, value := {0})) IGNORE NULLS"
)
_NEIGHBOURS_TEMPLATE = f"""
    last_value({_NON_NULL_POINT_TEMPLATE}) OVER (ORDER BY seq) AS {{0}}_before,
    last_value({_NON_NULL_POINT_TEMPLATE}) OVER (ORDER BY seq DESC) AS {{0}}_after"""
_INTERPOLATION_TEMPLATE = """
    coalesce(
        {0},
        {0}_before.value + ({0}_after.value - {0}_before.value)
            * (seq - {0}_before.place) / ({0}_after.place - {0}_before.place),
        {0}_before.value,
        {0}_after.value
    ) AS {0}"""

FILL_FEATURE_TABLE = f"""
WITH {_FINITE_CTE}
SELECT sample_id, seq, {render_per_feature(_INTERPOLATION_TEMPLATE)}, residence_type,
       ({render_per_feature("({0} IS NULL)::INT", " + ")}) AS n_missing
FROM (SELECT *, {render_per_feature(_NEIGHBOURS_TEMPLATE)} FROM finite)
"""
