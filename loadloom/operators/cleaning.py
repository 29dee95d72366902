"""Lenient and strict parsing of raw text lines into canonical readings, without a shuffle."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    concat_ws,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from loadloom.domain import INTERVAL_HOURS
from loadloom.errors import InvalidDataError, MissingColumnsError
from loadloom.functions import parsing
from loadloom.operators.headers import ID_NAMES, POWER_NAMES, TIME_NAMES, find_header
from loadloom.operators.readings import is_valid_reading, with_energy

READING_COLUMNS = ("customer_id", "read_at", "power_kw", "energy_kwh")
READING = "reading"
QUARANTINE = "quarantine"
_ERROR_REASON_COLUMNS = {
    "bad_id": "customer_id",
    "bad_time": "read_at",
    "bad_power": "power_kw",
}


@dataclass(frozen=True)
class Roles:
    """Source column names for time, power and customer. None auto-detects the column by name."""

    time: str | None = None
    power: str | None = None
    customer: str | None = None

    def resolve(self, df: DataFrame, *, needs_customer: bool) -> Self:
        candidates = {
            "time": [self.time] if self.time else [*TIME_NAMES, "read_at"],
            "power": [self.power] if self.power else POWER_NAMES,
            "customer": [self.customer] if self.customer else ID_NAMES,
        }
        resolved = {
            role: find_header(df.columns, names) for role, names in candidates.items()
        }
        required = [
            role
            for role in resolved
            if role != "customer" or needs_customer or self.customer
        ]
        missing = [
            " or ".join(candidates[role]) for role in required if resolved[role] is None
        ]
        if missing:
            raise MissingColumnsError(missing, df.columns)
        return type(self)(**resolved)


def parse_cells(
    df: DataFrame,
    *,
    customer: Column,
    time: Column,
    power: Column,
    repair_dates: bool,
    numeric_ids: bool = False,
    interval_hours: float = INTERVAL_HOURS,
) -> DataFrame:
    """Parse three string columns into the canonical reading columns; invalid values become null."""
    raw_cols = {"_customer": customer, "_time": time, "_power": power}
    stripped_df = df.withColumns(
        {name: parsing.strip(col) for name, col in raw_cols.items()}
    )
    customer, time, power = map(F.col, raw_cols)
    if repair_dates:
        stripped_df = stripped_df.withColumn("_time", parsing.repair_short_date(time))
    if numeric_ids:
        customer = when(parsing.parse_number(customer).isNotNull(), customer)
    parsed = struct(
        parsing.parse_id(customer).alias("customer_id"),
        parsing.parse_time(time).alias("read_at"),
        parsing.parse_number(power).alias("power_kw"),
    )
    # Inline a struct: with plain columns, predicate pushdown would copy the parsing expressions
    # into downstream filters and evaluate them twice.
    base_df = stripped_df.drop(*READING_COLUMNS)
    return with_energy(
        base_df.select("*", inline(array(parsed))).drop(*raw_cols), interval_hours
    )


def parse_lines(
    lines: DataFrame,
    roles: Roles = Roles(),
    *,
    strict: bool = False,
    numeric_ids: bool = False,
    interval_hours: float = INTERVAL_HOURS,
) -> DataFrame:
    """Add the canonical reading columns to every line, with null for invalid values.

    Lenient mode requires a customer column and repairs one-digit days; strict mode does neither.
    """
    roles = roles.resolve(lines, needs_customer=not strict)
    return parse_cells(
        lines,
        customer=_cell_as_string(roles.customer),
        time=_cell_as_string(roles.time),
        power=_cell_as_string(roles.power),
        repair_dates=not strict,
        numeric_ids=numeric_ids,
        interval_hours=interval_hours,
    )


def _cell_as_string(header: str | None) -> Column:
    column = (
        lit(None) if header is None else F.col("`" + header.replace("`", "``") + "`")
    )
    return column.cast("string")


def clean_lines(lines: DataFrame, roles: Roles = Roles(), **options) -> DataFrame:
    """Parse leniently, dropping lines without a valid id, time and power.

    `options` are passed to `parse_lines`.
    """
    return parse_lines(lines, roles, **options).filter(is_valid_reading())


def load_strict(
    lines: DataFrame, roles: Roles = Roles(), *, interval_hours: float = INTERVAL_HOURS
) -> DataFrame:
    """Parse all lines, keeping the source columns. Raise if any time or power value is invalid."""
    roles = roles.resolve(lines, needs_customer=False)
    parsed_df = parse_lines(lines, roles, strict=True, interval_hours=interval_hours)
    counts = parsed_df.agg(*build_error_count_aggs()).first()
    for column, n_invalid in (
        (roles.time, counts.bad_times),
        (roles.power, counts.bad_powers),
    ):
        if n_invalid:
            raise InvalidDataError(
                f"column {column!r} is unreadable in {n_invalid} of {counts.n_lines} lines"
            )
    return parsed_df


def parse_and_validate_lines(lines: DataFrame, id_col: str) -> DataFrame:
    """Parse leniently and tag every line with an `outcome`: `READING` or `QUARANTINE`.

    Only quarantined lines keep their raw values, in `line`, with the error reasons in `faults`.
    """
    raw_line = struct(
        *(
            _cell_as_string(header).alias(header)
            for header in lines.drop(id_col).columns
        )
    )
    parsed_df = parse_lines(lines.withColumn("line", raw_line))
    errors = (
        when(F.col(column).isNull(), reason)
        for reason, column in _ERROR_REASON_COLUMNS.items()
    )
    is_invalid = ~coalesce(is_valid_reading(), lit(False))
    return parsed_df.select(
        id_col,
        *READING_COLUMNS,
        when(is_invalid, F.col("line")).alias("line"),
        when(is_invalid, concat_ws(",", *errors)).alias("faults"),
        when(is_invalid, QUARANTINE).otherwise(READING).alias("outcome"),
    )


def get_valid_readings(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("outcome") == READING).drop(
        "line", "faults", "outcome"
    )


def get_quarantined_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("outcome") == QUARANTINE).drop(
        *READING_COLUMNS, "outcome"
    )


def build_error_count_aggs() -> list[Column]:
    """Build aggregates that count total lines, lines per error reason, and valid lines."""
    errors = {
        f"{reason}s": F.col(column).isNull()
        for reason, column in _ERROR_REASON_COLUMNS.items()
    }
    conditions = {"n_lines": lit(True), **errors, "n_kept": is_valid_reading()}
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def cleaning_report(parsed_df: DataFrame, by: str) -> DataFrame:
    """Report rejected line counts by reason per source file, and whether a strict load passes."""
    return (
        parsed_df.groupBy(by)
        .agg(
            *build_error_count_aggs(),
            count_distinct(when(is_valid_reading(), F.col("customer_id"))).alias(
                "n_customers"
            ),
            avg(when(is_valid_reading(), F.col("power_kw"))).alias("mean_power"),
        )
        .withColumn("strict_ok", F.col("bad_times") + F.col("bad_powers") == 0)
    )
