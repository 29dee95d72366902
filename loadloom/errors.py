"""Exceptions and validation helpers for job inputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class LoadloomError(Exception):
    """Base class for this library's data and saved-model errors."""


class MissingColumnsError(LoadloomError, ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, missing: Iterable[str], available: Iterable[str]):
        self.missing = list(missing)
        super().__init__(
            f"missing columns {self.missing}; the table has {list(available)}"
        )


class InvalidDataError(LoadloomError, ValueError):
    """Raised when a table contains invalid values."""


class NotEnoughDataError(LoadloomError, ValueError):
    """Raised when too few valid rows remain to run the job."""


class ModelNotFoundError(LoadloomError, LookupError):
    """Raised when no saved model exists with the given name or path."""


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise `MissingColumnsError` if any required columns are missing, listing all of them."""
    available = df.columns
    missing = [name for name in columns if name not in available]
    if missing:
        raise MissingColumnsError(missing, available)
