"""The canonical readings schema: `customer_id`, `read_at`, `power_kw` and `energy_kwh`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from loadloom.domain import INTERVAL_HOURS
from loadloom.errors import require_columns
from loadloom.functions.numbers import is_finite


def has_customer_and_timestamp() -> Column:
    """Return a predicate that `customer_id` and `read_at` are both non-null."""
    return col("customer_id").isNotNull() & col("read_at").isNotNull()


def is_valid_reading() -> Column:
    return has_customer_and_timestamp() & is_finite("power_kw")


def with_energy(
    readings_df: DataFrame, interval_hours: float = INTERVAL_HOURS
) -> DataFrame:
    """Derive `energy_kwh` from power. Source energy values are not trusted and are overwritten."""
    return readings_df.withColumn("energy_kwh", col("power_kw") * interval_hours)


def normalize_readings(
    df: DataFrame,
    *,
    customer_col: str = "customer_id",
    time_col: str = "read_at",
    power_col: str = "power_kw",
    interval_hours: float = INTERVAL_HOURS,
) -> DataFrame:
    """Map typed rows to the canonical schema, keeping those with customer, time and finite power."""
    require_columns(df, customer_col, time_col, power_col)
    canonical_df = df.withColumns(
        {
            "customer_id": col(customer_col),
            "read_at": col(time_col),
            "power_kw": col(power_col).cast("double"),
        }
    )
    return with_energy(canonical_df.filter(is_valid_reading()), interval_hours)
