"""Sessionization of a stream of single-product orders."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.concurrency import run_concurrently
from smeltery.functions.money import money_sum
from smeltery.operators.joins import join_dimension
from smeltery.operators.spans import merge_intervals
from smeltery.sources.scratch import temporarily_stored
from smeltery.sources.versioned import CommitMetadata, Part, VersionedTable
from smeltery.streaming.runner import StreamConfig, commit_each_batch

SESSION_GAP = timedelta(minutes=30)


def keep_sessions(
    orders: DataFrame,
    sessions: VersionedTable,
    progress: StreamConfig,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain a sessions table that groups each customer's consecutive orders within `gap` of each other.

    Each micro-batch's sessions are merged with existing sessions within `gap`, so a late order can extend a
    session or merge two. Without a watermark, Spark's session window would emit the full session history
    on every batch and keep all of a customer's sessions in one partition.
    """

    def process_batch(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        base_version = sessions.latest()
        new_df = _merge_sessions(batch_df, gap)
        parts = (
            _merge_batch_into_parts(sessions, base_version.parts, new_df, gap)
            if base_version
            else [sessions.write(new_df)]
        )
        sessions.commit(base_version, "merge", parts, notes=commit_metadata)

    single_order_sessions = orders.dropna(subset=["customer_id", "order_date"]).select(
        "customer_id",
        F.col("order_date").alias("session_start"),
        F.col("order_date").alias("session_end"),
        F.lit(1).alias("order_count"),
        F.col("total_amount").alias("amount_sum"),
    )
    return commit_each_batch(single_order_sessions, progress, sessions, process_batch)


def _merge_batch_into_parts(
    sessions: VersionedTable, parts: list[Part], new_df: DataFrame, gap: timedelta
) -> list[Part]:
    """Merge a batch's sessions into `parts` and return the updated list. The merge skips unaffected parts."""
    with temporarily_stored(new_df, "sessions") as new_df:
        bounds_df = new_df.groupBy("customer_id").agg(
            (F.min("session_start") - gap).alias("_from"),
            (F.max("session_end") + gap).alias("_until"),
        )
        existing_df = join_dimension(sessions.scan(parts), bounds_df, ["customer_id"])
        overlapping_df = existing_df.filter(
            "session_end >= _from AND session_start <= _until"
        ).select(*new_df.columns)
        with temporarily_stored(overlapping_df, "reached") as overlapping_df:
            remaining_parts, merged_part = run_concurrently(
                new_df.sparkSession,
                lambda: sessions.without(
                    parts, overlapping_df.select("customer_id", "session_start")
                ),
                lambda: sessions.write(
                    _merge_sessions(new_df.unionByName(overlapping_df), gap)
                ),
            )
    return [*sessions.consolidated(remaining_parts), merged_part]


def _merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    aggregations = [
        F.sum("order_count").alias("order_count"),
        money_sum("amount_sum").alias("amount_sum"),
    ]
    return merge_intervals(
        sessions, "customer_id", "session_start", "session_end", gap, aggregations
    )
