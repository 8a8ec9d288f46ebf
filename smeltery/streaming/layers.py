"""Streaming jobs for the Bronze, Silver and Gold layers."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.concurrency import map_concurrently
from smeltery.operators.unions import union_all
from smeltery.plans.bronze import ingest_batch
from smeltery.plans.catch_up import refresh_stale_marts
from smeltery.plans.gold import MARTS, open_gold_table
from smeltery.plans.silver import SilverTable, open_silver_table
from smeltery.shop import PRIMARY_KEYS, Source
from smeltery.sources.landing import BronzeTable
from smeltery.sources.scratch import temporarily_stored
from smeltery.stamps import Run
from smeltery.streaming.runner import (
    StreamConfig,
    commit_each_batch,
    for_each_batch,
    read_parquet_stream,
)
from smeltery.validation import JobError


def land_arrivals(
    arrivals: DataFrame, bronze: BronzeTable, progress: StreamConfig
) -> StreamingQuery:
    """Append each micro-batch of source rows to Bronze as a separate run.

    The run ID is derived from the stream ID and batch ID, so a replayed batch is detected and skipped.
    """

    def process_batch(batch_df: DataFrame, stream_id: str, batch_id: int) -> None:
        run_id = str(uuid.uuid5(uuid.UUID(stream_id), str(batch_id)))
        if bronze.rows_landed(run_id) is None:
            ingest_batch(bronze, batch_df, Run(run_id, datetime.now(timezone.utc)))

    return for_each_batch(arrivals, progress, process_batch)


def read_bronze_stream(
    bronze: BronzeTable, files_per_batch: int | None = None
) -> DataFrame:
    """Stream all existing and new files of a Bronze table. Compaction causes rows to be delivered again."""
    if bronze.attached() or not bronze.days():
        raise JobError(
            f"{bronze.path} can be followed only once it has day folders and no attached history"
        )
    bronze_df = bronze.read()
    return read_parquet_stream(
        bronze_df.sparkSession, bronze.path, bronze_df.schema, files_per_batch
    )


def keep_silver(
    landed: DataFrame, silver: SilverTable, progress: StreamConfig
) -> StreamingQuery:
    """Upsert each micro-batch of Bronze rows into a Silver table."""
    return commit_each_batch(landed, progress, silver, silver.merge)


def stream_to_silver_and_gold(
    landed: Source, silver: str, gold: str, progress: StreamConfig
) -> StreamingQuery:
    """Upsert the three `landed` streams into Silver and refresh the affected marts after each micro-batch.

    An order is counted once its customer or product has also arrived. Both steps are idempotent,
    so a batch that fails at any point can safely be replayed.
    """

    def process_batch(batch_df: DataFrame, _stream_id: str, batch_id: int) -> None:
        spark = batch_df.sparkSession
        tables = {name: open_silver_table(spark, silver, name) for name in PRIMARY_KEYS}

        def upsert_table(name: str) -> None:
            updates_df = tables[name].current_rows(
                batch_df.filter(F.col(name).isNotNull()).select(f"{name}.*")
            )
            with temporarily_stored(updates_df, name) as staged_df:
                if tables[name].latest() is None or not staged_df.isEmpty():
                    tables[name].merge(staged_df)

        map_concurrently(spark, upsert_table, PRIMARY_KEYS)
        refresh_stale_marts(spark, silver, gold)
        for table in (
            *tables.values(),
            *(open_gold_table(spark, gold, mart) for mart in MARTS),
        ):
            progress.expire_versions(table, batch_id)

    # Multiplex the three tables into one stream, with a struct column per table, so the marts have a single writer.
    multiplexed_df = union_all(
        landed(name).select(F.struct("*").alias(name)) for name in PRIMARY_KEYS
    )
    return for_each_batch(multiplexed_df, progress, process_batch)
