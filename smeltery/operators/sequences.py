"""Ordered window operations that scale to groups too large for one task.

A window sends a whole group to one task. Here a bounded number of rows, sampled uniformly from the table,
act as boundaries that split their groups into slices. A large group gets many boundaries and most groups get
none, so all slices are small. Each boundary row ends its slice and is duplicated at the start of the next.
Every row therefore has its predecessor in its own slice, and the table is shuffled once.

In all functions, `keys` must not be null, and `order_cols` must be unique within a group. `df` is scanned
two extra times to sample the boundaries, so it should be cheap to read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from smeltery.operators.search import with_count_below
from smeltery.operators.sizing import get_shuffle_partitions
from smeltery.sources.scratch import materialize

_SLICES_PER_TASK = 8
_MAX_BOUNDARIES = 2**17


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous_<column>` from the preceding row in the group; null for a group's first row."""
    return _slice_with_lag_columns(df, keys, order_cols, columns).drop(
        "_slice", "_is_fence"
    )


def get_chain_continuations(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    continues_chain: Column,
    column: str,
) -> DataFrame:
    """Split each group into chains of consecutive rows (gaps and islands) and drop each chain's first row.

    `continues_chain` is true when a row continues the previous row's chain; null counts as false. It can
    reference the previous row's `order_cols` as `previous_<column>`. The added `chain_start` column holds
    the value of `column` in the chain's first row.
    """
    flagged_df = _slice_with_lag_columns(df, keys, order_cols, order_cols).withColumn(
        "_follows", continues_chain.eqNullSafe(True)
    )
    running_window = _slice_window(keys, order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    chain_start = F.last(
        F.when(~F.col("_follows"), F.struct(column)), ignorenulls=True
    ).over(running_window)
    chains_df = materialize(
        flagged_df.withColumn("_start", chain_start).filter("_follows OR _is_fence"),
        "chains",
    )

    # A chain may begin in an earlier slice. Forward-fill its start via the boundary rows, whose count is bounded.
    last_start = F.last("_start", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    carryover_df = (
        chains_df.filter("_is_fence")
        .select(*keys, "_slice", last_start.alias("_earlier_start"))
        .withColumn("_slice", F.col("_slice") + 1)
    )
    return (
        chains_df.filter("_follows")
        .join(F.broadcast(carryover_df), [*keys, "_slice"], "left")
        .select(
            *df.columns,
            F.coalesce("_start", "_earlier_start")[column].alias("chain_start"),
        )
    )


def with_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number: the row number within the slice plus the sizes of all earlier slices."""
    sliced_df = _assign_slices(
        df.withColumn("_all", F.lit(True)), ["_all"], order_cols
    ).select(*df.columns, "_home")
    slice_size = F.col("count")
    offsets_df = (
        sliced_df.groupBy("_home")
        .count()
        .select(
            "_home",
            (F.sum(slice_size).over(Window.orderBy("_home")) - slice_size).alias(
                "_offset"
            ),
        )
    )
    row_number = F.col("_offset") + F.row_number().over(
        Window.partitionBy("_home").orderBy(*order_cols)
    )
    return sliced_df.join(F.broadcast(offsets_df), "_home").select(
        *df.columns, row_number.alias(output_col)
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's sort key (`_position`), group boundaries (`_fences`) and slice index (`_home`)."""
    max_boundaries = min(
        _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_BOUNDARIES
    )
    boundaries_df = F.broadcast(
        _sample_boundaries(df, keys, order_cols, max_boundaries)
    )
    joined_df = df.withColumn("_position", F.struct(*order_cols)).join(
        boundaries_df, list(keys), "left"
    )
    return with_count_below(joined_df, "_home", "_fences", "_position", max_boundaries)


def _slice_with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    is_boundary = F.get("_fences", "_home").eqNullSafe(F.col("_position"))
    slice_ids = F.sequence("_home", F.col("_home") + is_boundary.cast("int"))
    sliced_df = _assign_slices(df, keys, order_cols).select(
        *df.columns,
        is_boundary.alias("_is_fence"),
        F.posexplode(slice_ids).alias("_copy", "_slice"),
    )
    lag_exprs = {
        f"previous_{column}": F.lag(column).over(_slice_window(keys, order_cols))
        for column in columns
    }
    return sliced_df.withColumns(lag_exprs).filter("_copy = 0").drop("_copy")


def _sample_boundaries(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Sample up to `max_boundaries` sort keys in total, sorted per group. Hashing makes the sample deterministic."""
    hashed_df = df.select(
        *keys,
        F.struct(*order_cols).alias("_position"),
        F.xxhash64(*keys, *order_cols).alias("_lot"),
    )
    fraction = 2 * max_boundaries / df.agg(F.greatest(F.count("*"), F.lit(1))).scalar()
    sampled_df = (
        hashed_df.filter(F.col("_lot") / 2.0**64 + 0.5 <= fraction)
        .orderBy("_lot", *keys, "_position")
        .limit(max_boundaries)
    )
    return sampled_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_position")).alias("_fences")
    )


def _slice_window(keys: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
