"""DuckDB SQL fragments shared across reference queries."""

from loadloom.sources.tables import SAMPLE_FEATURES

READINGS_CTE = """
readings AS (
    SELECT *, power_kw * 0.5::DOUBLE AS energy_kwh
    FROM meter_readings
    WHERE customer_id IS NOT NULL AND read_at IS NOT NULL AND isfinite(power_kw)
)"""

HOURLY_MEANS_CTES = f"""{READINGS_CTE},
hours AS (
    SELECT customer_id, date_trunc('hour', read_at) AS hour_at,
           count(*) AS n_readings, avg(power_kw) AS power_kw
    FROM readings
    GROUP BY ALL
)"""

IS_COMPLETE = " AND ".join(f"isfinite({feature})" for feature in SAMPLE_FEATURES)


def render_per_feature(template: str, separator: str = ", ") -> str:
    """Render the template with each sample feature substituted for `{0}` and join the results."""
    return separator.join(template.format(feature) for feature in SAMPLE_FEATURES)
