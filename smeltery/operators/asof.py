"""As-of joins that match each row to the nearest row of another table without a per-key cross join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.joins import join_dimension
from smeltery.operators.search import with_count_below
from smeltery.sources.scratch import materialize_with_metrics


def join_as_of_day(
    facts: DataFrame,
    states: DataFrame,
    key: str,
    fact_day: Column,
    state_day: str,
    day_count: int,
) -> DataFrame:
    """Join each fact to its key's latest state on or before `fact_day`. State columns are null if there is none.

    `states` must have at most one row per key and day, across `day_count` distinct days. This bounds the size
    of each key's timeline, which is joined as a single row and binary searched.
    """
    state = F.struct(state_day, *states.drop(key, state_day).columns)
    timelines = states.groupBy(key).agg(
        F.sort_array(F.collect_list(state)).alias("_states")
    )
    timelines = timelines.withColumn("_days", F.col("_states")[state_day])
    size_bytes = F.zeroifnull(F.sum(F.octet_length(F.to_json("_states"))))
    timelines, metrics = materialize_with_metrics(
        timelines, "timelines", bytes=size_bytes
    )
    joined = join_dimension(
        facts, timelines, [key], "left", dimension_bytes=metrics["bytes"]
    ).withColumn("_day", fact_day)
    indexed = with_count_below(
        joined, "_known", "_days", "_day", day_count, or_equal=True
    )
    return indexed.withColumn("_state", F.get("_states", F.col("_known") - 1)).select(
        *facts.columns, "_state.*"
    )


def join_nearest_positions(
    facts: DataFrame, reference_df: DataFrame, key: str, position: str
) -> DataFrame:
    """Add the nearest `position` values in `reference_df` `below` and `above` each fact's position, within its key.

    An exact match fills both columns, and each is null if there is no match on that side. Only distinct
    positions are sorted, so a key with many facts or duplicate reference rows doesn't overload a single task.
    """
    positions = (
        facts.select(key, position, F.lit(False).alias("_marked"))
        .unionByName(reference_df.select(key, position, F.lit(True).alias("_marked")))
        .dropna()
        .groupBy(key, position)
        .agg(F.bool_or("_marked").alias("_marked"))
    )
    nearest = F.last(F.when(F.col("_marked"), F.col(position)), ignorenulls=True)
    neighbours = positions.select(
        key,
        position,
        nearest.over(Window.partitionBy(key).orderBy(position)).alias("below"),
        nearest.over(Window.partitionBy(key).orderBy(F.desc(position))).alias("above"),
    )
    return join_dimension(facts, neighbours, [key, position], "left")
