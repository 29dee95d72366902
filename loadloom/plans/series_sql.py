"""DuckDB SQL for lag features, sliding windows and missing value imputation."""

from loadloom.plans.inputs_sql import HOURLY_MEANS_CTES, READINGS_CTE

_NUMBERED_CTE = """
numbered AS (
    SELECT customer_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY read_at, reading_id) AS seq,
           reading_id, read_at, if(isfinite(power_kw), power_kw, NULL) AS power_kw
    FROM meter_readings
    WHERE customer_id IS NOT NULL AND read_at IS NOT NULL
)"""

_NEIGHBOURS_CTE = """
neighbours AS (
    SELECT *, last_value(power_kw IGNORE NULLS) OVER earlier AS power_before,
           first_value(power_kw IGNORE NULLS) OVER later AS power_after,
           max(seq) FILTER (power_kw IS NOT NULL) OVER earlier AS seq_before,
           min(seq) FILTER (power_kw IS NOT NULL) OVER later AS seq_after
    FROM numbered
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY seq ROWS UNBOUNDED PRECEDING),
           later AS (
               PARTITION BY customer_id ORDER BY seq
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
           )
)"""

_INTERPOLATION_EXPR = "power_before + (power_after - power_before) * (seq - seq_before) / (seq_after - seq_before)"


def _build_fill_query(fallback_exprs: str) -> str:
    return f"""
WITH {_NUMBERED_CTE}, {_NEIGHBOURS_CTE}
SELECT customer_id, seq, reading_id, read_at, coalesce(power_kw, {fallback_exprs}) AS power_kw,
       neighbours.power_kw IS NULL AS was_missing
FROM neighbours
"""


FILL_FORWARD = _build_fill_query("power_before, power_after")
FILL_BACKWARD = _build_fill_query("power_after, power_before")
FILL_INTERPOLATE = _build_fill_query(
    f"{_INTERPOLATION_EXPR}, power_before, power_after"
)

LAG_FEATURES = f"""
WITH {_NUMBERED_CTE}
SELECT *, lag(power_kw, 1) OVER in_order AS lag_1, lag(power_kw, 7) OVER in_order AS lag_7,
       lag(power_kw, 24) OVER in_order AS lag_24
FROM numbered
WINDOW in_order AS (PARTITION BY customer_id ORDER BY seq)
QUALIFY power_kw + lag_1 + lag_7 + lag_24 IS NOT NULL
"""

SERIES_TAIL = f"""
WITH {READINGS_CTE}
SELECT customer_id, row_number() OVER newest_first::INT AS recency, reading_id, read_at, power_kw
FROM readings
WINDOW newest_first AS (PARTITION BY customer_id ORDER BY read_at DESC, reading_id DESC)
QUALIFY recency <= 48
"""

SLIDING_SEQUENCES = f"""
WITH {HOURLY_MEANS_CTES}
SELECT customer_id, hour_at AS target_at, list(power_kw) OVER day_before AS history,
       power_kw AS target
FROM hours
WINDOW day_before AS (
    PARTITION BY customer_id ORDER BY hour_at ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING
)
QUALIFY len(history) = 24
"""

PREPARE_HOURLY_SERIES = f"""
WITH {HOURLY_MEANS_CTES},
clock AS (
    SELECT customer_id,
           unnest(generate_series(min(hour_at), max(hour_at), INTERVAL 1 HOUR)) AS hour_at
    FROM hours
    GROUP BY customer_id
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY hour_at) AS seq,
           count(*) OVER (PARTITION BY customer_id) AS n
    FROM clock LEFT JOIN hours USING (customer_id, hour_at)
), {_NEIGHBOURS_CTE}
SELECT customer_id, hour_at, coalesce(n_readings, 0) AS n_readings,
       coalesce(power_kw, {_INTERPOLATION_EXPR}) AS power_kw,
       if(seq <= 4 * n // 5, 'train', 'test') AS split
FROM neighbours
"""

MEAN_ABS_STEP = """
WITH steps AS (
    SELECT series_id, row_number() OVER in_time AS seq,
           abs(avg(y) - lag(avg(y)) OVER in_time) AS step
    FROM load_series
    WHERE ds IS NOT NULL AND isfinite(y)
    GROUP BY series_id, ds
    WINDOW in_time AS (PARTITION BY series_id ORDER BY ds)
)
SELECT series_id, count(*) AS n_values, least(24, n_values - 1)::INT AS n_steps,
       avg(step) FILTER (seq <= 25) AS mean_abs_step
FROM steps
GROUP BY series_id
"""
