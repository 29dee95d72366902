"""DuckDB reference queries for the profiling and similarity jobs."""

from loadloom.plans.inputs_sql import READINGS_CTE

_SOURCES_CTES = f"""{READINGS_CTE},
trials AS (FROM trial_profiles WHERE isfinite(power_kw)),
sources AS (
    SELECT 'real' AS source, read_at, power_kw FROM readings
    UNION ALL
    SELECT 'trial:' || set_name, read_at, power_kw FROM trials
)"""

DATASET_OVERVIEW = f"""
WITH {READINGS_CTE}
SELECT count(*) AS n_rows, (SELECT count(*) FROM readings) AS n_usable,
       count(DISTINCT customer_id) AS n_customers,
       avg(power_kw) FILTER (isfinite(power_kw)) AS mean_power,
       min(read_at) AS first_at, max(read_at) AS last_at,
       coalesce(last_at::DATE - first_at::DATE + 1, 0)::INT AS n_days
FROM meter_readings
"""

READING_OUTLIERS_IQR = f"""
WITH {READINGS_CTE},
fences AS (
    SELECT customer_id, quantile_cont(power_kw, 0.25) AS q1, quantile_cont(power_kw, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM readings
    GROUP BY customer_id
)
SELECT customer_id, count(*) AS n_readings, lower_fence, upper_fence,
       count(*) FILTER (power_kw < lower_fence - 1e-9) AS n_below,
       count(*) FILTER (power_kw > upper_fence + 1e-9) AS n_above,
       avg(power_kw) FILTER (
           power_kw BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9
       ) AS mean_kept
FROM readings JOIN fences USING (customer_id)
GROUP BY customer_id, lower_fence, upper_fence
"""

HOURLY_LOAD_CURVE = f"""
WITH {_SOURCES_CTES}
SELECT source, hour(read_at)::INT AS hour_of_day, count(*) AS n_values,
       avg(power_kw) AS mean_power, stddev_samp(power_kw) AS std_power
FROM sources
GROUP BY ALL
"""

DISTRIBUTION_SUMMARY = f"""
WITH {_SOURCES_CTES}
SELECT source, count(*) AS n_values, avg(power_kw) AS mean_power,
       stddev_samp(power_kw) AS std_power, min(power_kw) AS min_power,
       quantile_cont(power_kw, 0.25) AS q25, quantile_cont(power_kw, 0.5) AS q50,
       quantile_cont(power_kw, 0.75) AS q75, max(power_kw) AS max_power
FROM sources
GROUP BY source
"""

POWER_HISTOGRAM = f"""
WITH {_SOURCES_CTES},
binned AS (
    SELECT source, min(power_kw) OVER () AS lo, max(power_kw) OVER () AS hi,
           if(hi = lo, 0, least(49, floor(50 * (power_kw - lo) / (hi - lo) + 1e-9)))::INT AS bin
    FROM sources
),
counts AS (SELECT source, bin, count(*) AS n FROM binned GROUP BY ALL),
bins AS (SELECT *, unnest(range(50))::INT AS bin FROM (SELECT DISTINCT source, lo, hi FROM binned))
SELECT source, bin, lo + bin * (hi - lo) / 50 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 50 AS bin_high, coalesce(n, 0) AS n_values
FROM bins LEFT JOIN counts USING (source, bin)
"""


def _build_distance_ctes(group_expr: str) -> str:
    """Build CTEs for per-group KS and Wasserstein distances between the two empirical CDFs."""
    return f"""{_SOURCES_CTES},
merged AS (
    SELECT set_name, {group_expr} AS part, power_kw, 0 AS is_real FROM trials
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT set_name) FROM trials)), {group_expr}, power_kw, 1 FROM readings
),
steps AS (
    SELECT set_name, part, lead(power_kw) OVER upwards - power_kw AS width,
           (sum(sum(is_real)) OVER both_sides)::BIGINT AS n_real,
           (sum(sum(1 - is_real)) OVER both_sides)::BIGINT AS n_trial,
           abs(sum(sum(is_real)) OVER upwards / n_real
               - sum(sum(1 - is_real)) OVER upwards / n_trial) AS gap
    FROM merged
    GROUP BY set_name, part, power_kw
    WINDOW both_sides AS (PARTITION BY set_name, part),
           upwards AS (PARTITION BY set_name, part ORDER BY power_kw)
),
distances AS (
    SELECT set_name, part, n_real, n_trial, max(gap) AS ks_statistic,
           coalesce(sum(gap * width), 0) AS wasserstein
    FROM steps
    WHERE n_real > 0 AND n_trial > 0
    GROUP BY ALL
)"""


SIMILARITY_BY_HOUR = f"""
WITH {_build_distance_ctes("hour(read_at)")}
SELECT set_name, part::INT AS hour_of_day, n_real, n_trial, ks_statistic, wasserstein FROM distances
"""

SIMILARITY_REPORT = f"""
WITH {_build_distance_ctes("0")},
sides AS (
    SELECT source, avg(power_kw) AS mean, stddev_pop(power_kw) AS deviation,
           quantile_cont(power_kw, [0.25, 0.5, 0.75]) AS q
    FROM sources
    GROUP BY source
),
tests AS (
    SELECT *, ks_statistic * sqrt(n_real::DOUBLE * n_trial / (n_real + n_trial)) AS scaled
    FROM distances
)
SELECT set_name, n_real, n_trial, abs(ours.mean - theirs.mean) AS mean_diff,
       abs(ours.deviation - theirs.deviation) AS std_diff, ks_statistic,
       if(scaled < 0.2, 1, 2 * list_sum(list_transform(
           range(1, 101), lambda k: if(k % 2 = 1, 1, -1) * exp(-2 * (k * scaled) ** 2)
       ))) AS ks_pvalue,
       wasserstein, ks_pvalue > 0.05 AS good_match,
       ours.q[1] AS real_q25, ours.q[2] AS real_q50, ours.q[3] AS real_q75,
       theirs.q[1] AS trial_q25, theirs.q[2] AS trial_q50, theirs.q[3] AS trial_q75
FROM tests
JOIN sides AS theirs ON theirs.source = 'trial:' || set_name
JOIN sides AS ours ON ours.source = 'real'
"""
