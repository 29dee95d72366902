"""DuckDB SQL for fitting daily load profiles."""

from loadloom.plans.inputs_sql import READINGS_CTE

LEARN_PROFILE = f"""
WITH {READINGS_CTE},
classed AS (
    SELECT 'all' AS profile_class, customer_id, hour(read_at) AS hour, power_kw FROM readings
    UNION ALL
    SELECT residence_type, customer_id, hour(read_at), power_kw
    FROM readings JOIN known_residences USING (customer_id)
    WHERE residence_type IN ('RS', 'RP')
),
covered AS (
    SELECT profile_class FROM classed
    GROUP BY profile_class, customer_id
    HAVING count(DISTINCT hour) >= 12
),
measured AS (
    SELECT profile_class, avg(power_kw) AS mean_power, stddev_pop(power_kw) AS std_power,
           min(power_kw) AS min_power, max(power_kw) AS max_power,
           quantile_cont(power_kw, 0.1) AS base_mean,
           coalesce(avg(power_kw) FILTER (hour BETWEEN 6 AND 9), mean_power) AS morning,
           coalesce(avg(power_kw) FILTER (hour BETWEEN 18 AND 21), mean_power) AS evening
    FROM classed SEMI JOIN covered USING (profile_class)
    GROUP BY profile_class
)
SELECT profile_class, true AS learned, base_mean, 0.3 * std_power AS base_std,
       if(mean_power > 0, morning / mean_power, 1) AS morning_intensity, 2::DOUBLE AS morning_width,
       if(mean_power > 0, evening / mean_power, 0.9) AS evening_intensity,
       3::DOUBLE AS evening_width, 0.3::DOUBLE AS night_min, 0.4::DOUBLE AS night_max,
       0.15 * std_power AS noise_std, mean_power, std_power, min_power, max_power
FROM measured
UNION ALL
SELECT *, NULL, NULL, NULL, NULL
FROM (
    VALUES ('RS', false, 0.25, 0.05, 1.0, 2.0, 0.9, 3.0, 0.3, 0.4, 0.10),
           ('RP', false, 0.50, 0.10, 1.8, 2.5, 1.5, 3.5, 0.3, 0.4, 0.12),
           ('all', false, 0.50, 0.10, 1.8, 2.5, 1.5, 3.5, 0.3, 0.4, 0.12)
) AS presets (profile_class)
WHERE profile_class NOT IN (SELECT profile_class FROM measured)
"""
