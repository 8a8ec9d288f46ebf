"""Backfill snapshots of revenue per category as of each ingestion date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.times import date_array_literal
from smeltery.operators.unions import union_all
from smeltery.plans.changes import (
    BALANCE_COLUMNS,
    filter_effective_changes,
    balance_sums,
    build_order_deltas,
    changes_by_day,
    running_balances,
    totals_from_balances,
)
from smeltery.plans.marts import completed, to_revenue_metrics
from smeltery.plans.silver import prune_columns
from smeltery.sources.versioned import Version, VersionedTable
from smeltery.stamps import get_ingestion_dates


def open_backfill_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the target table for `backfill_category_revenue`, partitioned by `as_of_date`."""
    return VersionedTable(spark, path, partition_by=["as_of_date"])


def backfill_category_revenue(
    table: VersionedTable,
    orders_df: DataFrame,
    products_df: DataFrame,
    dates: Sequence[date] | None = None,
) -> Version:
    """Publish mart snapshots for `dates`, which defaults to all ingestion dates of the orders.

    Existing rows for these dates are overwritten; other dates are preserved.
    """
    dates = get_ingestion_dates(orders_df) if dates is None else dates
    revenue_df = category_revenue_by_day(orders_df, products_df, dates)
    if table.latest():
        revenue_df = revenue_df.unionByName(
            table.read().filter(
                ~F.array_contains(date_array_literal(dates), F.col("as_of_date"))
            )
        )
    return table.publish(revenue_df)


def category_revenue_by_day(
    orders_df: DataFrame, products_df: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute revenue per category from the rows ingested up to each date (`as_of_date`).

    Rebuilding the mart for each date would scan the history once per date. Instead, the changes are
    extracted once, and their running totals give the metrics for every date.
    """
    order_changes_df = changes_by_day(
        prune_columns(orders_df, "order_id", ["product_id", "total_amount", "status"]),
        "order_id",
    )
    product_changes_df = changes_by_day(
        prune_columns(products_df, "product_id", ["category"]), "product_id"
    )
    deltas_df = _category_deltas(
        completed(build_order_deltas(order_changes_df)),
        filter_effective_changes(product_changes_df),
    )

    window = Window.partitionBy("category").orderBy("booked_on")
    periods_df = deltas_df.select(
        "category",
        "booked_on",
        F.lead("booked_on").over(window).alias("until"),
        *running_balances(window),
    )

    def is_in_period(as_of_date: Column) -> Column:
        return (as_of_date >= F.col("booked_on")) & (
            F.col("until").isNull() | (as_of_date < F.col("until"))
        )

    daily_df = periods_df.withColumn(
        "as_of_date", F.explode(F.filter(date_array_literal(dates), is_in_period))
    )
    return to_revenue_metrics(
        totals_from_balances(daily_df, ["as_of_date", "category"])
    )


def _category_deltas(
    order_deltas_df: DataFrame, product_changes_df: DataFrame
) -> DataFrame:
    """Compute the net balance change per category and date.

    Whenever a product or its orders change, its previous balance is subtracted from its previous category
    and its new balance is added to its current one. The category is wrapped in a struct to distinguish a
    null category from a product that has not been ingested yet.
    """
    category_assignments_df = product_changes_df.select(
        "product_id",
        F.col("ingestion_date").alias("booked_on"),
        F.struct("category").alias("filing"),
    )
    events_df = (
        union_all([order_deltas_df, category_assignments_df])
        .filter("product_id IS NOT NULL")
        .groupBy("product_id", "booked_on")
        .agg(*balance_sums(), F.max("filing").alias("filing"))
    )
    window = Window.partitionBy("product_id").orderBy("booked_on")
    product_state = F.struct(
        F.last("filing", ignorenulls=True).over(window).alias("filing"),
        *running_balances(window),
    )
    signed_states = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("side")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("side")),
    )
    return (
        events_df.withColumn("now", product_state)
        .withColumn("before", F.lag("now").over(window))
        .select("booked_on", F.inline(signed_states))
        .filter("side.filing IS NOT NULL")
        .select(
            "side.filing.category",
            "booked_on",
            *[
                (F.col("sign") * F.col("side")[name]).alias(name)
                for name in BALANCE_COLUMNS
            ],
        )
        .groupBy("category", "booked_on")
        .agg(*balance_sums())
    )
