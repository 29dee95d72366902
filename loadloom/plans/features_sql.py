"""DuckDB SQL queries for computing per-customer features from meter readings."""

from loadloom.plans.inputs_sql import READINGS_CTE

_CURRENT_READINGS_CTES = f"""{READINGS_CTE},
current_readings AS (
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, read_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
)"""


def _build_daily_energy_cte(source_table: str) -> str:
    return f"""
days AS (
    SELECT customer_id, read_at::DATE AS day, count(*) AS n_readings,
           sum(energy_kwh) AS daily_energy_kwh, isodow(day) >= 6 AS is_weekend,
           round(daily_energy_kwh, 6) <= 0.5 AS is_low_day
    FROM {source_table}
    GROUP BY customer_id, day
)"""


def _build_amplitude_expr(period: int) -> str:
    frequency_bin = f"greatest(1, least(round_even(n / {period}, 0)::BIGINT, n // 2))"
    angle = f"2 * pi() * ({frequency_bin} * i % n) / n"
    magnitude = (
        f"sqrt(sum(centred * cos({angle})) ** 2 + sum(centred * sin({angle})) ** 2)"
    )
    return f"if(n < 4, 0, 2 * {magnitude} / n)"


def _build_periodicity_ctes(source_table: str) -> str:
    return f"""
numbered AS (
    SELECT customer_id, energy_kwh - avg(energy_kwh) OVER home AS centred, count(*) OVER home AS n,
           row_number() OVER (home ORDER BY read_at, reading_id) - 1 AS i
    FROM {source_table}
    WINDOW home AS (PARTITION BY customer_id)
),
rhythms AS (
    SELECT customer_id, n AS n_readings,
           {_build_amplitude_expr(48)} AS fft_daily_amp, {_build_amplitude_expr(336)} AS fft_weekly_amp
    FROM numbered
    GROUP BY customer_id, n
)"""


def _build_behavior_ctes(source_table: str) -> str:
    return f"""{_build_daily_energy_cte(source_table)}, {_build_periodicity_ctes(source_table)},
occupancy AS (
    SELECT customer_id, count(*) AS total_days, avg(daily_energy_kwh) AS mean_daily_kwh,
           coalesce(stddev_samp(daily_energy_kwh), 0) AS std_daily_kwh,
           avg(is_low_day::INT) AS low_consumption_day_ratio,
           1 - low_consumption_day_ratio AS occupancy_rate,
           coalesce(avg(daily_energy_kwh) FILTER (NOT is_weekend), 0) AS weekday_mean_kwh,
           coalesce(avg(daily_energy_kwh) FILTER (is_weekend), 0) AS weekend_mean_kwh,
           weekend_mean_kwh / (weekday_mean_kwh + 1e-9) AS weekend_weekday_ratio
    FROM days
    GROUP BY customer_id
),
behavior AS (
    SELECT customer_id, n_readings, occupancy.* EXCLUDE (customer_id), fft_daily_amp, fft_weekly_amp
    FROM occupancy JOIN rhythms USING (customer_id)
)"""


DAILY_ENERGY = (
    f"WITH {READINGS_CTE}, {_build_daily_energy_cte('readings')} SELECT * FROM days"
)

PERIODIC_AMPLITUDE = (
    f"WITH {READINGS_CTE}, {_build_periodicity_ctes('readings')} SELECT * FROM rhythms"
)

BEHAVIORAL_FEATURES = f"""
WITH {READINGS_CTE}, {_build_behavior_ctes("readings")}
SELECT * EXCLUDE (n_readings) FROM behavior
"""

MERGE_READING_CORRECTIONS = f"""
WITH {_CURRENT_READINGS_CTES}
SELECT customer_id, read_at, reading_id, power_kw, energy_kwh, received_at FROM current_readings
"""

REFRESH_BEHAVIORAL_FEATURES = f"""
WITH {_CURRENT_READINGS_CTES}, {_build_behavior_ctes("current_readings")}
SELECT * FROM behavior
"""

# Compute the discrete Fourier transform directly, with one sum per frequency bin.
_SPECTRUM_CTES = f"""{READINGS_CTE},
levels AS (
    SELECT customer_id, avg(power_kw) AS mean_power, stddev_pop(power_kw) AS std_power,
           min(power_kw) AS min_power, max(power_kw) AS max_power,
           list_sort(list(power_kw))[(count(*) - 1) // 4 + 1] AS idle_power,
           coalesce(avg(power_kw) FILTER (hour(read_at) BETWEEN 6 AND 8), 0) AS morning_peak,
           coalesce(avg(power_kw) FILTER (hour(read_at) BETWEEN 18 AND 20), 0) AS evening_peak
    FROM readings
    GROUP BY customer_id
    HAVING count(*) >= 24
),
points AS (
    SELECT customer_id, avg(power_kw) - avg(avg(power_kw)) OVER home AS centred,
           count(*) OVER home AS n, row_number() OVER (home ORDER BY read_at) - 1 AS i
    FROM readings SEMI JOIN levels USING (customer_id)
    GROUP BY customer_id, read_at
    WINDOW home AS (PARTITION BY customer_id)
),
bins AS (
    SELECT customer_id, sqrt(sum(centred * cos(2 * pi() * (k * i % n) / n)) ** 2
                           + sum(centred * sin(2 * pi() * (k * i % n) / n)) ** 2) AS magnitude
    FROM (SELECT *, unnest(range(n // 2 + 1)) AS k FROM points)
    GROUP BY customer_id, k
),
spectra AS (
    SELECT customer_id, list_resize(max(magnitude, 5), 5, 0) AS peaks FROM bins GROUP BY customer_id
)"""

SPECTRUM_TOPK = f"""
WITH {_SPECTRUM_CTES}
SELECT customer_id, unnest(range(5))::INT AS place, unnest(peaks) AS magnitude FROM spectra
"""

CONSUMPTION_FEATURES = f"""
WITH {_SPECTRUM_CTES},
activity AS (
    SELECT customer_id, avg((power_kw > idle_power)::INT) AS active_share
    FROM readings JOIN levels USING (customer_id)
    GROUP BY customer_id
)
SELECT customer_id, mean_power, std_power, min_power, max_power, active_share, morning_peak,
       evening_peak, peaks[1] AS fourier_0, peaks[2] AS fourier_1, peaks[3] AS fourier_2,
       peaks[4] AS fourier_3, peaks[5] AS fourier_4
FROM levels JOIN activity USING (customer_id) JOIN spectra USING (customer_id)
"""

CUSTOMER_DAY_PROFILE = f"""
WITH {READINGS_CTE},
observed AS (
    SELECT customer_id, hour(read_at) AS hour_of_day, count(*) AS n, avg(power_kw) AS power
    FROM readings
    GROUP BY ALL
),
clock AS (
    SELECT customer_id, avg(power) AS usual, unnest(range(24))::INT AS hour_of_day
    FROM observed
    GROUP BY customer_id
    HAVING count(*) >= 12
)
SELECT customer_id, hour_of_day, coalesce(n, 0) AS n_readings, coalesce(power, usual) AS power_kw
FROM clock LEFT JOIN observed USING (customer_id, hour_of_day)
"""

SEGMENT_SUMMARY = f"""
WITH {READINGS_CTE}, {_build_behavior_ctes("readings")}
SELECT if(residence_type IN ('RS', 'RP'), residence_type, 'unknown') AS segment,
       count(*) AS n_customers, avg(occupancy_rate) AS mean_occupancy,
       avg(mean_daily_kwh) AS mean_daily_kwh
FROM occupancy LEFT JOIN known_residences USING (customer_id)
GROUP BY segment
"""
