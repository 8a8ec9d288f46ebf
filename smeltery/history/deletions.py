"""Detect source deletes using only full snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.times import date_array_literal
from smeltery.operators.distinct import distinct_subtotals
from smeltery.operators.search import with_count_below


def deleted_ids(
    landed: DataFrame, key: str, least_misses: int = 2, least_percent: int = 90
) -> DataFrame:
    """Return ids that no longer appear in full loads, and so are stale in Silver and the marts.

    Absence from a partial load doesn't imply a delete, so only dates from `find_full_load_days` count. Nor does one
    miss, because rows are sometimes ingested with a null id. `missing_since` is the first full-load date without the id.
    """
    full_load_dates = find_full_load_days(landed, key, least_percent)
    last_seen_df = (
        landed.dropna(subset=[key])
        .groupBy(F.col(key).alias("record_id"))
        .agg(F.max("ingestion_date").alias("last_landed"))
        .withColumn("days", date_array_literal(full_load_dates))
    )
    return (
        with_count_below(
            last_seen_df,
            "passed",
            "days",
            "last_landed",
            len(full_load_dates),
            or_equal=True,
        )
        .select(
            "record_id",
            "last_landed",
            F.get("days", "passed").alias("missing_since"),
            (len(full_load_dates) - F.col("passed")).alias("missed_landings"),
        )
        .filter(F.col("missed_landings") >= least_misses)
    )


def find_full_load_days(landed: DataFrame, key: str, least_percent: int) -> list[date]:
    """Return the ingestion dates whose distinct id count is at least `least_percent` percent of the running maximum."""
    # The unpartitioned window and the collect handle at most one row per ingestion date.
    running_max = F.max("ids").over(Window.orderBy("ingestion_date"))
    full_loads_df = (
        distinct_subtotals(landed.dropna(subset=[key]), key, ["ingestion_date"])
        .groupBy("ingestion_date")
        .agg(F.sum("distinct_count").alias("ids"))
        .withColumn("expected", running_max)
        .filter(F.col("ids") * 100 >= F.col("expected") * least_percent)
    )
    return sorted(row.ingestion_date for row in full_loads_df.collect())


def find_ids_missing_from_loads(
    landed: DataFrame, key: str, least_misses: int = 2, least_percent: int = 90
) -> DataFrame:
    """Return ids last seen before the latest `least_misses` full loads.

    Unlike `deleted_ids`, this counts same-day runs separately. A load is a set of rows with the same ingestion
    metadata. It is full if its distinct id count is at least `least_percent` percent of the running maximum.
    """
    metadata_cols = [
        column
        for column in ("ingestion_date", "ingestion_timestamp", "run_id")
        if column in landed.columns
    ]
    load_time = F.struct(*[column for column in metadata_cols if column != "run_id"])
    # The unpartitioned window handles only one row per load.
    full_loads_df = (
        distinct_subtotals(landed, key, metadata_cols)
        .groupBy(*metadata_cols)
        .agg(F.sum("distinct_count").alias("ids"))
        .select(
            load_time.alias("time"),
            "ids",
            F.max("ids").over(Window.orderBy(load_time)).alias("expected"),
        )
        .filter(F.col("ids") * 100 >= F.col("expected") * least_percent)
    )
    cutoff = full_loads_df.agg(
        F.get(F.sort_array(F.collect_list("time"), asc=False), least_misses - 1)
    ).scalar()
    last_seen_df = (
        landed.dropna(subset=[key])
        .groupBy(key)
        .agg(F.max(load_time).alias("last_landed"))
    )
    return last_seen_df.filter(F.col("last_landed") < cutoff).select(key)
