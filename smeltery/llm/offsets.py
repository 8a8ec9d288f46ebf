"""Compute prefix sums within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.sizing import get_shuffle_partitions

_RANGES_PER_TASK = 16


def with_offset(
    df: DataFrame,
    output_col: str,
    group_col: str,
    key_cols: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `amount` within each non-null `group_col` value.

    Rows are ordered by a hash of `key_cols`. Each group is split evenly into hash ranges, which are summed
    independently and offset by the total of the preceding ranges. The number of ranges scales with the
    session's shuffle partition count and doesn't affect the result. `df` is read twice.
    """
    range_bits = (
        _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    key_hash = F.xxhash64(*key_cols)
    bucketed = df.withColumns(
        {
            "_range": F.shiftright(key_hash, 64 - range_bits),
            "_amount": amount.cast("long"),
        }
    )
    total = F.col("_total")
    group_window = Window.partitionBy(group_col).orderBy("_range")
    range_offsets = (
        bucketed.groupBy(group_col, "_range")
        .agg(F.sum("_amount").alias("_total"))
        .select(
            group_col,
            "_range",
            (F.sum(total).over(group_window) - total).alias("_base"),
        )
    )
    range_window = (
        Window.partitionBy(group_col, "_range")
        .orderBy(key_hash, *key_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumn(
            "_within", F.sum("_amount").over(range_window) - F.col("_amount")
        )
        .join(range_offsets, [group_col, "_range"])
        .select(*df.columns, (F.col("_base") + F.col("_within")).alias(output_col))
    )
