"""Detect hot keys, which have too many rows for one task, so that only they incur the cost of skew handling."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.sizing import get_shuffle_partitions

SALT = "_salt"

# A key is hot if it exceeds a quarter of the average rows per task, which is four times an average bucket.
_SPLITS_PER_TASK = 4
_BUCKETS_PER_TASK = 16
# Above this many tasks, the counting itself gets expensive. Any remaining skew is left to adaptive query execution.
_MAX_TASKS = 8192


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets containing a table's hot keys. `pieces` maps each bucket ID to its number of splits.

    The few other keys that share a `bucket` with a hot key are also treated as hot, which is harmless.
    """

    bucket: Column
    pieces: dict[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
    ) -> HotKeys:
        """Detect hot keys by counting rows per bucket. This reads only the key columns and never misses a hot key.

        The bucket count bounds both the shuffle output per task and the rows collected. Skew is measured for a
        shuffle into `num_partitions`, which defaults to the session's shuffle partitions.
        """
        bucket, num_partitions = _hash_bucket(df, keys, num_partitions)
        return cls._by_sizes(
            bucket, num_partitions, dict(df.groupBy(bucket).count().collect())
        )

    @classmethod
    def and_values(
        cls, df: DataFrame, keys: Sequence[str], column: str
    ) -> tuple[HotKeys, list]:
        """Like `of`, but also collect a non-null, low-cardinality column's sorted distinct values in the same pass."""
        bucket, num_partitions = _hash_bucket(df, keys)
        bucketed_df = df.select(bucket.alias("_bucket"), column)
        counts = (
            bucketed_df.groupingSets([["_bucket"], [column]], "_bucket", column)
            .count()
            .collect()
        )
        bucket_sizes = {
            bucket_id: size for bucket_id, _, size in counts if bucket_id is not None
        }
        return cls._by_sizes(bucket, num_partitions, bucket_sizes), sorted(
            value for bucket_id, value, _ in counts if bucket_id is None
        )

    @classmethod
    def _by_sizes(
        cls, bucket: Column, num_partitions: int, bucket_sizes: dict[int, int]
    ) -> HotKeys:
        split_size = sum(bucket_sizes.values()) / (_SPLITS_PER_TASK * num_partitions)
        splits_by_bucket = {
            bucket_id: math.ceil(size / split_size)
            for bucket_id, size in bucket_sizes.items()
            if size > split_size
        }
        return cls(bucket, splits_by_bucket)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the hot-key rows and the remaining rows. With no hot keys, Spark skips the scan for the former."""
        is_hot = self.bucket.isin(list(self.pieces)) if self.pieces else F.lit(False)
        return df.filter(is_hot), df.filter(~is_hot)

    def spread(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its splits.

        The salt is a hash of the row, so a retried task sends each row to the same partition.
        """
        return df.withColumn(SALT, F.pmod(F.hash(*df.columns), self._pieces()))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate hot-key rows on the other side of a join once per salt value."""
        return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), self._pieces() - 1)))

    def _pieces(self) -> Column:
        """Return the split count for the row's key, rounded up to a power of two.

        Rounding keeps the number of set lookups small regardless of how many keys are hot.
        """
        buckets_by_splits = defaultdict(list)
        for bucket_id, num_splits in sorted(self.pieces.items()):
            buckets_by_splits[1 << (num_splits - 1).bit_length()].append(bucket_id)
        cases = [
            F.when(self.bucket.isin(bucket_ids), num_splits)
            for num_splits, bucket_ids in buckets_by_splits.items()
        ]
        return F.coalesce(*cases, F.lit(1))


def repartition_by_key(
    df: DataFrame,
    key: str,
    reduce_hot_rows: Callable[[DataFrame], DataFrame],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Repartition by `key` so that downstream windows and aggregations on it share one shuffle.

    Hot-key rows first pass through `reduce_hot_rows`, which must leave few rows per key and may drop
    only rows that can't affect downstream results.
    """
    hot_df, remaining_df = (hot_keys or HotKeys.of(df, [key])).split(df)
    return remaining_df.unionByName(reduce_hot_rows(hot_df)).repartition(key)


def _hash_bucket(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> tuple[Column, int]:
    """Return the hash bucket expression for `keys` and the partition count the buckets are sized for."""
    num_partitions = min(
        num_partitions or get_shuffle_partitions(df.sparkSession), _MAX_TASKS
    )
    # The other side of a join may have narrower or wider key types, which must still hash identically.
    typed_keys = [F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    return (
        F.pmod(F.xxhash64(*typed_keys), F.lit(_BUCKETS_PER_TASK * num_partitions)),
        num_partitions,
    )
