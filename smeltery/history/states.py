"""Change data feeds and SCD Type 2 history for any raw table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.times import date_array_literal
from smeltery.operators.latest import latest_by_key
from smeltery.operators.search import with_count_below
from smeltery.operators.skew import HotKeys, repartition_by_key
from smeltery.plans.silver import get_dedup_order_columns
from smeltery.stamps import DAY_COLUMNS, source_columns


def get_daily_snapshots(
    raw_df: DataFrame, key: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the source columns per key and `ingestion_date`, keeping the highest row in deduplication order.

    The result is partitioned by key and sorted by date, so a matching window needs no further shuffle or sort.
    """
    keyed_df = raw_df.dropna(subset=[key]).drop(*DAY_COLUMNS)

    def deduplicate_daily(df: DataFrame) -> DataFrame:
        return latest_by_key(
            df, [key, "ingestion_date"], get_dedup_order_columns(keyed_df, key)
        )

    return deduplicate_daily(
        repartition_by_key(keyed_df, key, deduplicate_daily, hot_keys)
    ).select(*source_columns(keyed_df), "ingestion_date")


def build_change_feed(raw_df: DataFrame, key: str) -> DataFrame:
    """Derive inserts, updates and deletes from the full snapshots of consecutive ingestion dates.

    A delete carries the last known values. Replaying the feed reproduces the latest snapshot.
    """
    value_columns = [column for column in source_columns(raw_df) if column != key]
    ingestion_date = F.col("ingestion_date")
    hot_keys, ingestion_dates = HotKeys.and_values(
        raw_df.dropna(subset=[key]), [key], "ingestion_date"
    )
    key_window = Window.partitionBy(key).orderBy(ingestion_date)
    snapshots = get_daily_snapshots(raw_df, key, hot_keys).withColumns(
        {
            "seen_before": F.lag(ingestion_date).over(key_window),
            "seen_after": F.lead(ingestion_date).over(key_window),
            "values_before": F.lag(F.struct(*value_columns)).over(key_window),
        }
    )
    snapshots = snapshots.withColumn("days", date_array_literal(ingestion_dates))
    snapshots = with_count_below(
        snapshots, "landing", "days", "ingestion_date", len(ingestion_dates)
    )
    previous_date, next_date = (
        F.get("days", F.col("landing") + offset) for offset in (-1, 1)
    )
    is_insert = F.col("seen_before").isNull() | (F.col("seen_before") != previous_date)
    is_deleted_next = ~F.col("seen_after").eqNullSafe(next_date)
    upsert_type = F.when(is_insert, "insert").when(
        F.struct(*value_columns) != F.col("values_before"), "update"
    )
    changes = F.array(
        F.struct(ingestion_date.alias("change_date"), upsert_type.alias("change_type")),
        F.struct(
            next_date.alias("change_date"),
            F.when(is_deleted_next, "delete").alias("change_type"),
        ),
    )
    return snapshots.select(key, F.inline(changes), *value_columns).filter(
        "change_type IS NOT NULL"
    )


def build_scd2_history(raw_df: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 table with one row per version of each key, bounded by `valid_from` and `valid_to`.

    A version stays open until different values are ingested, even older ones. Absence from a snapshot does not close it.
    """
    value_columns = [column for column in source_columns(raw_df) if column != key]
    key_window = Window.partitionBy(key).orderBy("ingestion_date")
    is_unchanged = F.struct(*value_columns).eqNullSafe(
        F.lag(F.struct(*value_columns)).over(key_window)
    )
    return (
        get_daily_snapshots(raw_df, key)
        .withColumn("unchanged", is_unchanged)
        .filter("NOT unchanged")
        .select(
            key,
            F.row_number().over(key_window).alias("version_no"),
            *value_columns,
            F.col("ingestion_date").alias("valid_from"),
            F.lead("ingestion_date").over(key_window).alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )
