"""Operators that bound the rows per task in sorts, aggregations and joins, regardless of input file layout."""

import math
import re
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.latest import latest_by_key
from smeltery.operators.side_sessions import rebind_to_session, clone_session
from smeltery.operators.sizing import get_broadcast_threshold, estimate_size_bytes
from smeltery.sources.scratch import materialize
from smeltery.validation import require_columns

ROWS_PER_TASK = 1_000_000
# Tables up to this size aren't worth the cost of a row count.
SMALL_BYTES = 16 * 1024 * 1024

_BUCKETS = 4096
_ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b(?!:)")


def repartition_for_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition `df` if needed, so that each task sorts at most about `ROWS_PER_TASK` rows by `keys`.

    An input split can't be smaller than a row group, which can hold many millions of rows. For large scans, this
    counts the rows per partition and, if any partition is too large, repartitions based on the total row count.
    Unless a key is too skewed for one task, a window over `keys` then needs no further shuffle.
    """
    if not _should_count_rows(df):
        return df
    if (
        df.groupBy(F.spark_partition_id())
        .count()
        .filter(F.col("count") > ROWS_PER_TASK)
        .isEmpty()
    ):
        return df
    bucket, bucket_sizes = _compute_hash_buckets(df, keys)
    if _find_skewed_buckets(bucket_sizes):
        return _repartition_evenly(df, bucket, bucket_sizes)
    return df.repartition(
        _partition_count(df.sparkSession, sum(bucket_sizes.values())), *keys
    )


def latest_by_key_bounded(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Run `latest_by_key` with each task sorting at most about `ROWS_PER_TASK` rows.

    Regardless of input split size, a window shuffles into the session's fixed number of partitions, which grow
    with the table. Large tables are therefore counted and repartitioned based on their row count. Keys that
    are too skewed for one task are first deduplicated to their latest row.
    """
    require_columns(df, [*keys, *order_by])
    if not _should_count_rows(df):
        return latest_by_key(df, keys, order_by)
    bucket, bucket_sizes = _compute_hash_buckets(df, keys)
    num_partitions = plan_shuffle_partitions(
        df.sparkSession, sum(bucket_sizes.values())
    )
    if num_partitions is None:
        return latest_by_key(df, keys, order_by)
    if skewed_buckets := _find_skewed_buckets(bucket_sizes):
        is_skewed = bucket.isin(list(skewed_buckets))
        deduplicated = latest_by_key(
            _repartition_evenly(df.filter(is_skewed), bucket, skewed_buckets),
            keys,
            order_by,
        )
        df = df.filter(~is_skewed).unionByName(deduplicated)
    return latest_by_key(df.repartition(num_partitions, *keys), keys, order_by)


def run_with_bounded_shuffles(
    transform: Callable[..., DataFrame], *tables: DataFrame
) -> DataFrame:
    """Run `transform(*tables)` with one shuffle partition per `ROWS_PER_TASK` input rows in each aggregation and join.

    An explicit repartition would prevent map-side partial aggregation, which is what mitigates hot keys. For large
    tables, the transform instead runs eagerly in a cloned session, and its result is read back from scratch storage.
    That session broadcasts based on runtime size only, because millions of IDs can take just a few MB on disk.
    """
    spark = tables[0].sparkSession
    num_partitions = plan_shuffle_partitions(
        spark, sum(df.count() for df in tables if _should_count_rows(df))
    )
    if num_partitions is None:
        return transform(*tables)
    tuned_session = clone_session(
        spark,
        {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            _ADAPTIVE_BROADCAST_THRESHOLD_KEY: spark.conf.get(
                _ADAPTIVE_BROADCAST_THRESHOLD_KEY, None
            )
            or get_broadcast_threshold(spark),
        },
    )
    return rebind_to_session(
        spark,
        materialize(
            transform(*[rebind_to_session(tuned_session, df) for df in tables]),
            "bounded",
        ),
    )


def plan_shuffle_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of shuffle partitions for `row_count` rows, or None if they fit in a single task."""
    return _partition_count(spark, row_count) if row_count > ROWS_PER_TASK else None


def _partition_count(spark: SparkSession, row_count: int) -> int:
    return max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def _should_count_rows(df: DataFrame) -> bool:
    return estimate_size_bytes(df) > SMALL_BYTES and bool(df.inputFiles())


def _compute_hash_buckets(
    df: DataFrame, keys: Sequence[str]
) -> tuple[Column, dict[int, int]]:
    """Return the hash bucket expression for `keys` and the row count of each bucket."""
    bucket = F.pmod(F.xxhash64(*keys), _BUCKETS).cast("int")
    return bucket, dict(df.groupBy(bucket).count().collect())


def _find_skewed_buckets(bucket_sizes: dict[int, int]) -> dict[int, int]:
    """Return the sizes of the buckets that exceed the average by more than a quarter of `ROWS_PER_TASK`."""
    average = sum(bucket_sizes.values()) / _BUCKETS
    return {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size - average > ROWS_PER_TASK / 4
    }


def _repartition_evenly(
    df: DataFrame, bucket: Column, bucket_sizes: dict[int, int]
) -> DataFrame:
    """Repartition into equal-sized partitions, with each bucket spanning as few of them as possible."""
    row_count = sum(bucket_sizes.values())
    num_partitions = _partition_count(df.sparkSession, row_count)
    partition_id = _place(df, bucket, bucket_sizes) / math.ceil(
        row_count / num_partitions
    )
    return df.repartitionById(num_partitions, partition_id.cast("int"))


def _place(df: DataFrame, bucket: Column, bucket_sizes: dict[int, int]) -> Column:
    """Return a row's global position: the total size of all earlier buckets plus an offset within its own.

    The offset comes from a hash of the row, so partition assignment is deterministic across task retries.
    """
    bounds = accumulate(
        (bucket_sizes.get(bucket_id, 0) for bucket_id in range(_BUCKETS)), initial=0
    )
    starts = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    hashable_columns = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in df.dtypes
        if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    ]
    bucket_size = F.greatest(starts[bucket + 1] - starts[bucket], F.lit(1))
    return starts[bucket] + F.pmod(F.xxhash64(*hashable_columns), bucket_size)
