"""The six ingestion metadata columns that record when, and by which run, a row was ingested."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from smeltery.functions.times import as_utc, timestamp_literal
from smeltery.validation import require_settings

METADATA_FIELDS = (
    StructField("ingestion_date", DateType()),
    StructField("ingestion_timestamp", TimestampNTZType()),
    StructField("run_id", StringType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("day", IntegerType()),
)
METADATA_COLUMNS = tuple(field.name for field in METADATA_FIELDS)
DAY_COLUMNS = ("year", "month", "day")


@dataclass(frozen=True)
class Run:
    """A pipeline run. Its ID and timestamp are fixed up front, so all tables and retries share them."""

    run_id: str
    run_time: datetime

    def __post_init__(self) -> None:
        require_settings(run_id=self.run_id, run_time=self.run_time)

    @classmethod
    def now(cls) -> Run:
        """Create a run with a random ID and the current UTC time."""
        return cls(str(uuid.uuid4()), datetime.now(timezone.utc))

    @property
    def day(self) -> date:
        """The UTC date of the run, which determines its partition."""
        return as_utc(self.run_time).date()


def with_ingestion_metadata(df: DataFrame, run: Run) -> DataFrame:
    """Add the run's ingestion metadata as literal columns, leaving other columns unchanged."""
    return df.withColumns(
        {
            "ingestion_date": F.lit(run.day),
            "ingestion_timestamp": timestamp_literal(run.run_time),
            "run_id": F.lit(run.run_id),
            "year": F.lit(run.day.year),
            "month": F.lit(run.day.month),
            "day": F.lit(run.day.day),
        }
    )


def schema_with_metadata(source_schema: StructType) -> StructType:
    """Return the source schema with the ingestion metadata fields appended."""
    return StructType([*source_schema, *METADATA_FIELDS])


def source_columns(df: DataFrame) -> list[str]:
    """Return the names of the non-metadata columns, in schema order."""
    return [column for column in df.columns if column not in METADATA_COLUMNS]


def move_metadata_last(df: DataFrame) -> DataFrame:
    """Restore the column order after a schema merge: source columns first, then metadata columns."""
    existing_columns = df.columns
    return df.select(
        *source_columns(df),
        *[column for column in METADATA_COLUMNS if column in existing_columns],
    )


def ingested_before(cutoff_date: date) -> Column:
    """Return a predicate matching rows ingested before `cutoff_date`."""
    return F.col("ingestion_date") < F.lit(cutoff_date)


def get_ingestion_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct ingestion dates. Safe to collect, as there is at most one row per day."""
    return sorted(day for (day,) in df.select("ingestion_date").distinct().collect())
