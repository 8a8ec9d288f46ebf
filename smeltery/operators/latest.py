"""Deduplicate to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from smeltery.validation import require_columns


def get_ordering_columns(
    columns: Sequence[str], keys: Sequence[str], recency_cols: Sequence[str]
) -> list[str]:
    """Return the non-key columns to sort by: `recency_cols`, then the rest in table order as tiebreakers."""
    return [
        column
        for column in dict.fromkeys([*recency_cols, *columns])
        if column not in keys
    ]


def descending_window(keys: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by `order_cols` descending, nulls last."""
    return Window.partitionBy(*keys).orderBy(
        *[F.desc_nulls_last(column) for column in order_cols]
    )


def latest_by_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `get_ordering_columns` descending, nulls last.

    Null keys are treated like any other key. All non-key columns take part in the ordering, so the result
    doesn't depend on row order or partitioning. Spark applies a window group limit before the shuffle:
    each task emits one row per key, so even a key with a third of all rows causes no skew.
    """
    require_columns(df, [*keys, *recency_cols])
    row_number = F.row_number().over(
        descending_window(
            keys, get_ordering_columns(df.columns, keys, recency_cols) or keys
        )
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
