"""Exact distinct counts and set difference."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def distinct_subtotals(
    df: DataFrame, column: str, group_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return subtotal rows whose `distinct_count` sums to each group's number of distinct non-null `column` values.

    Any extra `aggregates` are also partial, and the caller combines them in the same final aggregation.

    Integers are packed into bitmaps, with one long per 64 consecutive values. Database-generated IDs are
    dense, so this shuffles up to 64 times fewer rows than `count_distinct`, and never more.
    """
    value = F.col(column)
    if isinstance(df.schema[column].dataType, IntegralType):
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
        )
        block = F.shiftright(value, 6)
        distinct_count = F.zeroifnull(F.bit_count(F.bit_or(bit)))
    else:
        block = value
        distinct_count = F.max(value.isNotNull().cast("int"))
    return (
        df.groupBy(*group_by, block.alias("_block"))
        .agg(distinct_count.alias("distinct_count"), *aggregates)
        .drop("_block")
    )


def distinct_anti_join(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `existing_df`, using null-safe equality.

    `subtract` gives the same result, but joins before deduplicating, which sends all copies of a row to one task.
    """
    combined = df.withColumn("_new", F.lit(True)).unionByName(
        existing_df.withColumn("_new", F.lit(False))
    )
    return (
        combined.groupBy(*df.columns)
        .agg(F.bool_and("_new").alias("_new"))
        .filter("_new")
        .drop("_new")
    )
