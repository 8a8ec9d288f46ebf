"""Approximate aggregations. Every row is scanned, but only fixed-size sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.times import truncate_to_month
from smeltery.operators.search import with_count_below
from smeltery.plans.marts import completed, customer_spend
from smeltery.reports.revenue import with_category
from smeltery.sources.scratch import materialize

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5000
_PERCENTILE_STEPS = 250
# Per-task frequency sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 512


def distinct_buyers(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct buyers of completed orders per category and month, plus category totals with a null month.

    The totals are unions of the monthly sketches, which avoids rescanning the orders.
    """
    completed_orders = completed(orders).select(
        "order_id", "customer_id", "product_id", "order_date"
    )
    monthly_sketches = (
        with_category(
            completed_orders.dropna(subset=["customer_id", "order_date"]), products
        )
        .groupBy("category", truncate_to_month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"),
        )
    )
    return monthly_sketches.groupingSets(
        [["category", "order_month"], ["category"]], "category", "order_month"
    ).agg(
        F.sum("orders").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"),
    )


def order_value_quantiles(
    orders: DataFrame, products: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of completed order values per category, alongside the exact minimum and maximum."""
    order_amounts = (
        completed(orders)
        .select("order_id", "product_id", "total_amount")
        .dropna(subset=["total_amount"])
    )
    quantiles = F.percentile_approx(
        "total_amount",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        with_category(order_amounts, products)
        .groupBy("category")
        .agg(
            F.count("*").alias("order_count"),
            F.min("total_amount").alias("min_amount"),
            *[
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
            F.max("total_amount").alias("max_amount"),
        )
    )


def spend_percentiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the fraction of customers at or below each customer's spend, without a global sort."""
    spend = (
        customer_spend(orders, customers).select("customer_id", "total_spent").dropna()
    )
    spend = materialize(spend, "spend").withColumn(
        "level", F.col("total_spent").cast("double")
    )
    probabilities = [
        (step + 1) / _PERCENTILE_STEPS for step in range(_PERCENTILE_STEPS)
    ]
    boundaries = spend.agg(
        F.percentile_approx("level", probabilities, _QUANTILE_ACCURACY)
    ).scalar()
    binned_spend = with_count_below(
        spend.withColumn("marks", boundaries),
        "passed",
        "marks",
        "level",
        _PERCENTILE_STEPS,
        or_equal=True,
    )
    return binned_spend.select(
        "customer_id",
        "total_spent",
        (F.col("passed") / _PERCENTILE_STEPS).alias("spend_percentile"),
    )


def ids_seen_by_day(landed: DataFrame, key: str) -> DataFrame:
    """Estimate daily and cumulative distinct keys by ingestion date. The cumulative count tracks Silver's growth."""
    daily_sketches = landed.groupBy("ingestion_date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(key, _SKETCH_BITS).alias("ids"),
    )
    # The unpartitioned window is safe because there is only one row per ingestion date.
    cumulative_sketch = F.hll_union_agg("ids").over(Window.orderBy("ingestion_date"))
    return daily_sketches.select(
        "ingestion_date",
        "row_count",
        F.hll_sketch_estimate("ids").alias("day_ids_estimate"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_ids_estimate"),
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Find the frequent non-null values (heavy hitters) in each of several columns of the same type.

    Every value with a relative frequency of at least `support` is reported, and none below half of that.
    """
    # A sketch that tracks n items has an error of at most 3.5/n of the rows; keep that below support/4.
    max_items_tracked = F.lit(math.ceil(20 / support))
    support_threshold = 0.75 * support
    partial_sketches = (
        df.unpivot([], list(columns), "key_column", "key_value")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("key_column", "merge_group")
        .agg(
            _call_approx_top_k(
                "accumulate", F.col("key_value"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_sketches = partial_sketches.groupBy("key_column").agg(
        _call_approx_top_k("combine", F.col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_items = _call_approx_top_k(
        "estimate", F.col("sketch"), F.lit(math.ceil(2 / support))
    )
    return (
        merged_sketches.select(
            "key_column",
            F.inline(top_items).alias("key_value", "count_estimate"),
            "total_rows",
        )
        .dropna(subset=["key_value"])
        .filter(F.col("count_estimate") >= F.col("total_rows") * support_threshold)
    )


def _call_approx_top_k(operation: str, *args: Column) -> Column:
    return F.call_function(f"approx_top_k_{operation}", *args)
