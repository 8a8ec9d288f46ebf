"""Helpers for starting streaming queries and committing each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from smeltery.sources.storage import Location
from smeltery.sources.versioned import CommitMetadata, VersionedTable
from smeltery.validation import require_settings


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location, trigger interval and version retention for a streaming query.

    Without an `interval` (such as "1 minute"), the query processes all available data and then stops. With
    `keep_versions` set to N, it expires all but the latest N table versions every N micro-batches.
    """

    folder: str
    interval: str | None = None
    keep_versions: int | None = None

    def __post_init__(self) -> None:
        require_settings(folder=self.folder)

    def expire_versions(self, table: VersionedTable, batch_id: int) -> None:
        """Expire old table versions if `keep_versions` is set and `batch_id` is a multiple of it."""
        if self.keep_versions and batch_id % self.keep_versions == 0:
            table.expire(self.keep_versions)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, including its partition subdirectories."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    config: StreamConfig,
    batch_fn: Callable[[DataFrame, str, int], object],
) -> StreamingQuery:
    """Start a streaming query that calls `batch_fn(batch_df, stream_id, batch_id)` for each micro-batch.

    After a restart, the last batch may be replayed with the same stream ID and batch ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = (
            Location(batch_df.sparkSession, config.folder) / "metadata"
        ).read_record()["id"]
        batch_fn(batch_df, stream_id, batch_id)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", config.folder
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def commit_each_batch(
    stream_df: DataFrame,
    config: StreamConfig,
    table: VersionedTable,
    commit_fn: Callable[[DataFrame, CommitMetadata], object],
) -> StreamingQuery:
    """Start a streaming query in which `commit_fn(batch_df, commit_metadata)` commits one version per micro-batch.

    The commit metadata identifies the batch and is stored with the version, so a replayed batch is skipped.
    """

    def commit_once(batch_df: DataFrame, stream_id: str, batch_id: int) -> None:
        commit_metadata = {"stream": stream_id, "batch": batch_id}
        latest = table.latest()
        if latest and latest.notes == commit_metadata:
            # Spark commits the state of stateful operators only if their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit_fn(batch_df, commit_metadata)
        config.expire_versions(table, batch_id)

    return for_each_batch(stream_df, config, commit_once)
