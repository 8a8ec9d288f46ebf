"""Bronze layer: an append-only history of source snapshots with ingestion metadata."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from smeltery.concurrency import DEFAULT_WORKERS, map_concurrently
from smeltery.plans.metrics import TableCount, report
from smeltery.shop import PRIMARY_KEYS, Source
from smeltery.sources.files import resolve_table_path
from smeltery.sources.landing import BronzeTable
from smeltery.stamps import Run, with_ingestion_metadata
from smeltery.validation import require_settings

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class ChangeCounts:
    """Row counts from comparing a source table with its previously ingested state."""

    new: int
    changed: int
    unchanged: int


def open_bronze_table(spark: SparkSession, bronze: str, name: str) -> BronzeTable:
    """Open the named table under the `bronze` path."""
    return BronzeTable(spark, f"{bronze}/{name}")


def bronze_source(spark: SparkSession, bronze: str) -> Source:
    """Return a `Source` that reads a Bronze table's full history by name."""
    return lambda name: open_bronze_table(spark, bronze, name).read()


def ingest_batch(table: BronzeTable, source_df: DataFrame, run: Run) -> int:
    """Append `source_df` as the batch for `run` and return its row count. Retries are idempotent."""
    return table.append(
        with_ingestion_metadata(source_df, run), run.run_id, run.run_time
    )


def read_batch(table: BronzeTable, run: Run) -> DataFrame:
    """Read the batch ingested by `run`, scanning only its date partition."""
    return table.read_between(run.day, run.day).filter(F.col("run_id") == run.run_id)


def ingest(
    spark: SparkSession,
    source: Source,
    bronze: str,
    run: Run,
    preview: bool = False,
    workers: int = DEFAULT_WORKERS,
) -> list[TableCount]:
    """Ingest a full snapshot of each source table under the `bronze` path.

    Each table is read once: rows are counted during the write, and previews are read from storage.
    Rerunning with the same `run` reads only the tables not yet ingested. A run ID already ingested with
    a different run time is rejected, since skipping its tables would lose a day of data.
    """
    require_settings(source=source, bronze=bronze, run=run)

    def ingest_table(name: str) -> TableCount:
        table = open_bronze_table(spark, bronze, name)
        row_count = table.rows_landed(run.run_id, run.run_time)
        if row_count is None:
            row_count = ingest_batch(table, source(name), run)
        return report("bronze", name, row_count, row_count)

    counts = map_concurrently(spark, ingest_table, PRIMARY_KEYS, workers)
    if preview:
        for name in PRIMARY_KEYS:
            read_batch(open_bronze_table(spark, bronze, name), run).show(PREVIEW_ROWS)
    return counts


def import_history(spark: SparkSession, history: Source, bronze: str) -> None:
    """Copy externally ingested rows, which already have ingestion metadata, into the Bronze layer."""
    require_settings(history=history, bronze=bronze)
    map_concurrently(
        spark,
        lambda name: open_bronze_table(spark, bronze, name).append(
            history(name), "history"
        ),
        PRIMARY_KEYS,
    )


def attach_history(spark: SparkSession, paths: str, bronze: str) -> None:
    """Like `import_history`, but register Parquet data in place. `paths` is a template with a `{table}` placeholder."""
    require_settings(paths=paths, bronze=bronze)
    map_concurrently(
        spark,
        lambda name: open_bronze_table(spark, bronze, name).attach(
            resolve_table_path(paths, name)
        ),
        PRIMARY_KEYS,
    )


def ingest_changes(
    spark: SparkSession, source: Source, known: Source, bronze: str, run: Run
) -> None:
    """Run `ingest_table_changes` for each source table against its current rows in `known`."""
    require_settings(source=source, known=known, bronze=bronze, run=run)

    def ingest_table(name: str) -> None:
        ingest_table_changes(
            open_bronze_table(spark, bronze, name),
            source(name),
            known(name),
            PRIMARY_KEYS[name],
            run,
        )

    map_concurrently(spark, ingest_table, PRIMARY_KEYS)


def ingest_table_changes(
    table: BronzeTable, source_df: DataFrame, current_df: DataFrame, key: str, run: Run
) -> ChangeCounts | None:
    """Ingest only the source rows that are new or differ from their row in `current_df`.

    Silver ends up the same as with a full snapshot, except for the ingestion metadata of unchanged rows.
    However, deletes can no longer be detected from Bronze. Returns None if the run was already ingested.
    """
    if table.rows_landed(run.run_id, run.run_time) is not None:
        return None
    row_struct = F.struct(*source_df.columns)
    current_df = current_df.unionByName(
        source_df.limit(0), allowMissingColumns=True
    ).select(key, row_struct.alias("_known"))
    is_new = F.col("_known").isNull()
    is_unchanged = row_struct.eqNullSafe(F.col("_known"))
    observation = Observation()
    joined_df = source_df.join(current_df, key, "left").observe(
        observation,
        F.count_if(is_new).alias("new"),
        F.count_if(is_unchanged).alias("unchanged"),
    )
    ingested_count = ingest_batch(
        table, joined_df.filter(~is_unchanged).select(*source_df.columns), run
    )
    counts = ChangeCounts(
        changed=ingested_count - observation.get["new"], **observation.get
    )
    log.info("compared the source with %s: %s", table.path, counts)
    return counts
