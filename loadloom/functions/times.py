"""Date and time arithmetic on UTC values stored as `timestamp_ntz`.

`date_trunc` and `unix_timestamp` use the session time zone and shift values around daylight saving
transitions. These expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    make_dt_interval,
    minute,
    second,
    unix_date,
    weekday,
)

from loadloom.domain import HOURS_PER_DAY
from loadloom.functions.numbers import as_column

_SATURDAY = 5


def timestamp_literal(text: str) -> Column:
    return lit(text).cast("timestamp_ntz")


def day_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= _SATURDAY


def epoch_hours(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch, for use as a compact hourly bucket key."""
    return unix_date(day_of(timestamp)) * HOURS_PER_DAY + hour(timestamp)


def add_hours(timestamp: Column | str, hours: Column | str) -> Column:
    return as_column(timestamp) + make_dt_interval(hours=as_column(hours).cast("int"))


def hour_start(epoch_hour: Column | str) -> Column:
    """Convert an `epoch_hours` value to the timestamp at the start of that hour."""
    return add_hours(timestamp_literal("1970-01-01"), epoch_hour)


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return whole seconds since the Unix epoch."""
    return (
        epoch_hours(timestamp).cast("long") * 3600
        + minute(timestamp) * 60
        + second(timestamp)
    )
