"""Global ranks and running totals without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.bounded import run_with_bounded_shuffles
from smeltery.operators.joins import join_dimension
from smeltery.sources.scratch import materialize

# A band's width is about 1% of its values' magnitude, so 16,200 bands cover all 38-digit decimals.
_BANDS_PER_DOUBLING = 64
_NULL_BAND = -(2**62)


def with_running_totals_desc(
    df: DataFrame,
    value_col: str,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals ordered by `value_col` descending, nulls last.

    `value_col` holds integers or monetary amounts, and the non-null `by` columns define a few independent
    groups. Each measure is an aggregate over the rows sharing a value. Its output column is the sum over
    all values at or above the row's, and `<measure>_overall` is the sum over all values.

    Equal values are aggregated first, so ties can't cause skew. The distinct values are then summed
    in parallel within narrow bands. Only the band totals, whose count is bounded by the data type, are
    processed in a single task and broadcast back.
    """
    return run_with_bounded_shuffles(
        lambda materialized_df: _running_totals_by_band(
            materialized_df, value_col, measures, by
        ),
        materialize(df, "ranked"),
    )


def _running_totals_by_band(
    df: DataFrame, value_col: str, measures: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    df = df.withColumns(
        {"_level": F.struct(value_col), "_band": _value_band(value_col)}
    )
    value_totals_df = df.groupBy(*by, "_band", "_level").agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )

    band_window = Window.partitionBy(*by, "_band").orderBy(F.desc("_level"))
    running_totals_df = value_totals_df.select(
        *by, "_level", *[F.sum(name).over(band_window).alias(name) for name in measures]
    )

    all_bands_window = Window.partitionBy(*by)
    higher_bands_window = all_bands_window.orderBy(F.desc("_band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    band_offsets_df = (
        value_totals_df.groupBy(*by, "_band")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            *by,
            "_band",
            *[
                F.sum(name).over(higher_bands_window).alias(f"_{name}_above")
                for name in measures
            ],
            *[
                F.sum(name).over(all_bands_window).alias(f"{name}_overall")
                for name in measures
            ],
        )
    )

    return (
        join_dimension(df, running_totals_df, [*by, "_level"])
        .join(F.broadcast(band_offsets_df), [*by, "_band"])
        .select(
            *df.drop("_level", "_band").columns,
            *[
                (F.col(name) + F.coalesce(f"_{name}_above", F.lit(0))).alias(name)
                for name in measures
            ],
            *[f"{name}_overall" for name in measures],
        )
    )


def with_dense_rank(df: DataFrame, value_col: str) -> DataFrame:
    """Add a 1-based dense `rank` ordered by `value_col` descending, nulls last."""
    ranked_df = with_running_totals_desc(df, value_col, {"rank": F.lit(1)})
    return ranked_df.select(*df.columns, F.col("rank").cast("int"))


def filter_top_ranks(
    df: DataFrame, value_col: str, max_rank: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a dense `rank` by `value_col` descending within each `by` group, and keep ranks up to `max_rank`.

    Spark drops the lower ranks in each task before the shuffle, so even a large group shuffles little
    more than the rows that are kept.
    """
    rank = F.dense_rank().over(
        Window.partitionBy(*by).orderBy(F.desc_nulls_last(value_col))
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= max_rank)


def _value_band(value_col: str) -> Column:
    """Return a logarithmic band index that is monotonically non-decreasing in the value."""
    value = F.col(value_col).cast("double")
    band = F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * _BANDS_PER_DOUBLING)
    return F.coalesce(band, F.lit(_NULL_BAND))
