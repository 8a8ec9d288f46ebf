"""Reading large tables in small input splits to limit per-task memory for sorts and aggregations."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from smeltery.operators.side_sessions import rebind_to_session, clone_session
from smeltery.operators.sizing import estimate_size_bytes, get_max_partition_bytes

SPLIT_BYTES = 32 * 1024 * 1024


def read_in_small_splits(
    spark: SparkSession, load: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Return `load(spark.read)` with each input split capped at `SPLIT_BYTES`, or one row group if that is larger.

    A task buffers all its input rows when it selects the latest record per key, deduplicates or writes day
    partitions. Bronze rows are over ten times as large in memory as in Parquet, so a default 128 MB split
    expands to gigabytes.

    Split size is determined by the session that created the scan. Large tables are therefore loaded in a cloned
    session and exposed as a view, so the cap applies whenever the DataFrame is evaluated and `spark` is unchanged.
    """
    df = load(spark.read)
    if (
        get_max_partition_bytes(spark) <= SPLIT_BYTES
        or estimate_size_bytes(df) <= SPLIT_BYTES
    ):
        return df
    scan_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": SPLIT_BYTES}
    )
    return rebind_to_session(spark, load(scan_session.read))
