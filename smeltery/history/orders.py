"""Order analyses that require the Bronze ingestion history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.money import MONEY_TOTAL_TYPE, money_sum
from smeltery.functions.times import (
    date_array_literal,
    truncate_to_day,
    truncate_to_month,
)
from smeltery.history.states import get_daily_snapshots
from smeltery.operators.asof import join_as_of_day
from smeltery.operators.search import with_count_below
from smeltery.plans.changes import balance_sums, build_order_deltas, changes_by_day
from smeltery.plans.marts import completed
from smeltery.plans.silver import prune_columns
from smeltery.stamps import get_ingestion_dates


def status_transitions(bronze_orders: DataFrame) -> DataFrame:
    """Return the counts, total amount and average days between snapshots for each order status transition."""
    order_window = Window.partitionBy("order_id").orderBy("ingestion_date")
    transitions_df = get_daily_snapshots(
        prune_columns(bronze_orders, "order_id", ["total_amount", "status"]), "order_id"
    ).select(
        "order_id",
        "total_amount",
        F.lag("status").over(order_window).alias("from_status"),
        F.col("status").alias("to_status"),
        F.datediff("ingestion_date", F.lag("ingestion_date").over(order_window)).alias(
            "days"
        ),
    )
    # The window has already partitioned by order_id, so pre-aggregating per order needs no extra shuffle.
    per_order_df = (
        transitions_df.filter(
            "days IS NOT NULL AND from_status IS DISTINCT FROM to_status"
        )
        .groupBy("order_id", "from_status", "to_status")
        .agg(
            F.count("*").alias("times"),
            F.sum("total_amount").alias("amount"),
            F.sum("days").alias("days"),
        )
    )
    return per_order_df.groupBy("from_status", "to_status").agg(
        F.sum("times").alias("transition_count"),
        F.count("*").alias("order_count"),
        money_sum("amount").alias("amount_sum"),
        (F.sum("days") / F.sum("times")).alias("avg_days"),
    )


def late_orders(bronze_orders: DataFrame) -> DataFrame:
    """Return late-arriving orders that earlier runs should have ingested. They change figures already reported."""
    orders = bronze_orders.dropna(subset=["order_id"]).select(
        "order_id", "ingestion_date", "order_date"
    )
    ingestion_dates = get_ingestion_dates(orders)
    order_window = Window.partitionBy("order_id").orderBy(
        "ingestion_date", F.asc_nulls_last("order_date")
    )
    first_seen_df = (
        orders.withColumn("place", F.row_number().over(order_window))
        .filter(
            (F.col("place") == 1)
            & (truncate_to_day("order_date") < F.col("ingestion_date"))
        )
        .withColumns(
            {
                "ordered_on": truncate_to_day("order_date"),
                "days": date_array_literal(ingestion_dates),
            }
        )
    )
    first_seen_df = with_count_below(
        first_seen_df,
        "until_ordered",
        "days",
        "ordered_on",
        len(ingestion_dates),
        or_equal=True,
    )
    first_seen_df = with_count_below(
        first_seen_df, "until_landed", "days", "ingestion_date", len(ingestion_dates)
    )
    return first_seen_df.select(
        "order_id",
        "order_date",
        F.col("ingestion_date").alias("first_landed"),
        (F.col("until_landed") - F.col("until_ordered")).alias("missed_landings"),
        F.datediff("ingestion_date", "ordered_on").alias("lag_days"),
    ).filter("missed_landings > 0")


def revenue_restatements(bronze_orders: DataFrame) -> DataFrame:
    """Compute how each daily load restated the completed-order revenue of closed months.

    Late-arriving orders, refunds and corrections change a month's revenue after it is reported. Returns one row per
    month and later ingestion date that changed it, with the net change and the `restated_revenue` as of that date.
    `is_first_load` flags the load with a month's first completed orders, which is not a true restatement.
    """
    changes_df = changes_by_day(
        prune_columns(
            bronze_orders, "order_id", ["total_amount", "status", "order_date"]
        ),
        "order_id",
    )
    deltas_df = completed(build_order_deltas(changes_df)).dropna(subset=["order_date"])
    month_window = Window.partitionBy("order_month").orderBy("booked_on")
    return (
        deltas_df.groupBy(
            truncate_to_month("order_date").alias("order_month"), "booked_on"
        )
        .agg(*balance_sums())
        .select(
            "order_month",
            F.col("booked_on").alias("ingestion_date"),
            F.col("order_count").alias("order_change"),
            F.col("amount_sum").alias("revenue_change"),
            F.sum("amount_sum")
            .over(month_window)
            .cast(MONEY_TOTAL_TYPE)
            .alias("restated_revenue"),
            (F.row_number().over(month_window) == 1).alias("is_first_load"),
        )
        .filter(
            "ingestion_date > last_day(order_month) AND (order_change <> 0 OR revenue_change <> 0)"
        )
    )


def join_prices_as_of(orders: DataFrame, bronze_products: DataFrame) -> DataFrame:
    """Join each order to its product's latest known price and category as of the order date."""
    price_history_df = get_daily_snapshots(bronze_products, "product_id").select(
        "product_id", F.col("ingestion_date").alias("price_date"), "price", "category"
    )
    priced_df = join_as_of_day(
        orders.select(
            "order_id", "product_id", "order_date", "total_amount", "quantity"
        ),
        price_history_df,
        "product_id",
        truncate_to_day("order_date"),
        "price_date",
        len(get_ingestion_dates(bronze_products)),
    )
    return priced_df.withColumn(
        "list_amount", (F.col("price") * F.col("quantity")).cast(MONEY_TOTAL_TYPE)
    ).drop("quantity")
