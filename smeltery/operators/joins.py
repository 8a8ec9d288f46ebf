"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.sizing import get_broadcast_threshold, estimate_size_bytes
from smeltery.operators.skew import SALT, HotKeys


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    dimension_bytes: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join `facts` (many rows per key) to `dimension` (one or a few rows per key).

    A dimension within the broadcast threshold is broadcast to avoid shuffling the facts. Otherwise, only
    the hot keys are salted, which requires a column in `facts` that distinguishes its rows.
    Detecting hot keys takes an extra scan of `facts`; pass `like` to scan a cheaper table with the same keys.
    The planner underestimates array sizes, so pass a measured `dimension_bytes` if the dimension contains arrays.
    Shuffle joins use the session's partition count unless `tasks` overrides it.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup is led by its facts and can't be a {how!r} join")
    size_bytes = (
        estimate_size_bytes(dimension) if dimension_bytes is None else dimension_bytes
    )
    if size_bytes <= get_broadcast_threshold(facts.sparkSession):
        return facts.join(F.broadcast(dimension), list(on), how)
    hot_keys = HotKeys.of(facts if like is None else like, on, tasks)
    if hot_keys.pieces:
        facts = hot_keys.spread(facts)
        dimension = hot_keys.replicate(dimension)
        on = [*on, SALT]
    if tasks:
        facts = facts.repartition(tasks, *on)
        dimension = dimension.repartition(tasks, *on)
    if dimension_bytes is not None:
        dimension = dimension.hint("merge")
    return facts.join(dimension, list(on), how).drop(SALT)


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` that match a row of `keys` on all key columns, using null-safe equality."""
    return _null_safe_join(df, keys, "left_semi")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` with no null-safe match in `keys` (the complement of `semi_join_keys`)."""
    return _null_safe_join(df, keys, "left_anti")


def _null_safe_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    aliased_keys = keys.toDF(*[f"_wanted_{name}" for name in keys.columns])
    return df.join(
        aliased_keys,
        [F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys.columns],
        how,
    )
