"""Streaming deduplication that emits each distinct version of a row once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.session import session_defaults
from smeltery.sources.versioned import VersionedTable
from smeltery.stamps import source_columns
from smeltery.streaming.runner import StreamConfig, commit_each_batch

# The state holds one entry per row version ever seen, which is too large for the default on-heap state store.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the micro-batch where it first appears. Requires update output mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation combines them
    map-side first. A row is new if and only if all its occurrences so far arrived in the same batch.
    """
    batch_time_column = "_batch_time"
    return (
        stream_df.withColumn(batch_time_column, F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min(batch_time_column) == F.max(batch_time_column)).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def keep_distinct_versions(
    landed: DataFrame, table: VersionedTable, progress: StreamConfig
) -> StreamingQuery:
    """Append each distinct combination of source values once, dropping duplicates from repeated full loads."""
    deduplicated_df = deduplicate_stream(landed.select(*source_columns(landed)))
    with session_defaults(landed.sparkSession, _ROCKSDB_STATE_CONFIG):
        return commit_each_batch(deduplicated_df, progress, table, table.append)
