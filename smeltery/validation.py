"""Fail-fast validation that runs before a job reads any data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class JobError(RuntimeError):
    """Base class for job failures with a self-explanatory message."""


class MissingSettingError(JobError):
    """Raised when a required setting is missing or blank."""


class MissingColumnsError(JobError):
    """Raised when a table is missing required columns."""


def require_settings(**settings: object) -> None:
    """Raise `MissingSettingError` listing any None or blank settings. Values never appear in the message."""
    missing = sorted(
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    )
    if missing:
        raise MissingSettingError(f"missing or blank settings: {', '.join(missing)}")


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise `MissingColumnsError` listing any missing columns in sorted order."""
    existing_columns = df.columns
    missing = sorted({column for column in columns if column not in existing_columns})
    if missing:
        raise MissingColumnsError(f"{table_name} lacks the columns {missing}")
