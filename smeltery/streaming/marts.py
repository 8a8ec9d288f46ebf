"""Marts maintained incrementally from a stream of orders."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.times import truncate_to_day
from smeltery.plans.incremental import (
    LEADERBOARD_RANKS,
    refresh_leaderboard,
    refresh_status_summary,
)
from smeltery.plans.marts import (
    roll_up_totals,
    completed,
    order_totals,
    to_revenue_metrics,
    totals_by_category,
)
from smeltery.shop import Source
from smeltery.sources.versioned import CommitMetadata, VersionedTable
from smeltery.streaming.runner import StreamConfig, commit_each_batch


def keep_status_summary(
    landed_orders: DataFrame, mart: VersionedTable, progress: StreamConfig
) -> StreamingQuery:
    """Maintain the order summary by status. An order moves to its new status when a newer record arrives."""

    def process_batch(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        refresh_status_summary(mart, batch_df, commit_metadata)

    return commit_each_batch(landed_orders, progress, mart, process_batch)


def keep_leaderboard(
    landed_orders: DataFrame,
    current: Source,
    mart: VersionedTable,
    progress: StreamConfig,
    last_rank: int = LEADERBOARD_RANKS,
) -> StreamingQuery:
    """Maintain the leaderboard of top customers by spend as orders are inserted, updated and reassigned.

    The customers table is reloaded from `current` for every micro-batch.
    """

    def process_batch(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        refresh_leaderboard(
            mart, batch_df, current("customers"), last_rank, commit_metadata
        )

    return commit_each_batch(landed_orders, progress, mart, process_batch)


def keep_daily_category_revenue(
    orders: DataFrame, current: Source, mart: VersionedTable, progress: StreamConfig
) -> StreamingQuery:
    """Maintain completed-order revenue by order day and category. Each order must appear only once in the stream.

    Each micro-batch is pre-aggregated by product, then joined to products freshly loaded from `current`.
    A stream-static join would allow neither. The state holds one row per day and category.
    """

    def process_batch(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        product_totals = order_totals(
            batch_df, truncate_to_day("order_date").alias("order_day"), "product_id"
        )
        totals = totals_by_category(
            product_totals, current("products"), by=["order_day"]
        )
        base_version = mart.latest()
        if base_version:
            totals = roll_up_totals(
                totals.unionByName(mart.scan(base_version.state["totals"])),
                "order_day",
                "category",
            )
        state_parts = [mart.write(totals)]
        mart.commit(
            base_version,
            "refresh",
            [mart.write(to_revenue_metrics(mart.scan(state_parts)))],
            {"totals": state_parts},
            commit_metadata,
        )

    dated_orders = completed(orders).filter("order_date IS NOT NULL")
    return commit_each_batch(
        dated_orders.select("order_id", "product_id", "total_amount", "order_date"),
        progress,
        mart,
        process_batch,
    )
