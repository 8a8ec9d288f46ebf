"""Merge overlapping or nearby time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.times import time_bucket


def merge_intervals(
    df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    sum_exprs: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart.

    `sum_exprs` are aggregates aliased to the columns they sum. The result can be merged again with more
    intervals. Intervals starting in the same `max_gap`-wide time bucket always merge, so they are
    pre-aggregated before the shuffle, reducing even the hottest key to one row per time bucket.
    """
    if max_gap <= timedelta(0):
        raise ValueError("the gap must be positive")
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *sum_exprs,
    ]
    bucketed_df = df.groupBy(key, time_bucket(start_col, max_gap).alias("_slot")).agg(
        *agg_exprs
    )

    window = Window.partitionBy(key).orderBy("_slot")
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = bucketed_df.withColumn(
        "_apart", F.col(start_col) - max_previous_end > F.lit(max_gap)
    ).withColumn("_span", F.count_if("_apart").over(window))
    return numbered_df.groupBy(key, "_span").agg(*agg_exprs).drop("_span")
