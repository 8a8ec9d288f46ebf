"""Silver layer: Bronze deduplicated to one current row per id.

An id's current row is the one that sorts highest by `ingestion_timestamp`, `run_id`, `ingestion_date` and then all
other columns, with nulls lowest. Legacy rows without ingestion metadata therefore rank last, and ties are broken
deterministically. Bronze has no tombstones: an id that stops arriving keeps its last row until `repairs` removes it.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from smeltery.concurrency import DEFAULT_WORKERS, map_concurrently
from smeltery.functions.times import timestamp_literal
from smeltery.operators.bounded import latest_by_key_bounded
from smeltery.operators.latest import get_ordering_columns
from smeltery.operators.unions import union_all
from smeltery.plans.bronze import open_bronze_table
from smeltery.plans.metrics import TableCount, published_by, report
from smeltery.shop import PRIMARY_KEYS, Source
from smeltery.sources.landing import BronzeTable
from smeltery.sources.storage import Location
from smeltery.sources.versioned import CommitMetadata, Version, VersionedTable
from smeltery.stamps import DAY_COLUMNS, move_metadata_last
from smeltery.validation import require_columns, require_settings

PREVIEW_ROWS = 5

_RECENCY_COLUMNS = ("ingestion_timestamp", "run_id", "ingestion_date")


def get_dedup_order_columns(bronze_df: DataFrame, key: str) -> list[str]:
    """Return the columns that order rows with the same id for deduplication, highest priority first."""
    require_columns(
        bronze_df, [key, "ingestion_timestamp"], f"the Bronze table keyed by {key}"
    )
    columns = bronze_df.columns
    return get_ordering_columns(
        columns, [key], [column for column in _RECENCY_COLUMNS if column in columns]
    )


def current_rows(bronze_df: DataFrame, key: str) -> DataFrame:
    """Return the current row for each id, with all columns. Null ids are treated as a single id."""
    return latest_by_key_bounded(
        bronze_df, [key], get_dedup_order_columns(bronze_df, key)
    )


def prune_columns(bronze_df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Drop the columns that can't affect the current values of `columns`.

    These are the tiebreakers that come after all requested columns in the deduplication order.
    """
    order_columns = get_dedup_order_columns(bronze_df, key)
    return bronze_df.drop(
        *order_columns[max(order_columns.index(column) for column in columns) + 1 :]
    )


def get_current_values(
    bronze_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the id and `columns` of the current rows, pruning first to minimize the data read and shuffled."""
    return current_rows(prune_columns(bronze_df, key, columns), key).select(
        key, *columns
    )


def current_rows_as_of(bronze_df: DataFrame, key: str, as_of: datetime) -> DataFrame:
    """Return the rows that were current at `as_of`. A null ingestion timestamp counts as older than any time."""
    ingested_at = F.col("ingestion_timestamp")
    return current_rows(
        bronze_df.filter(
            ingested_at.isNull() | (ingested_at <= timestamp_literal(as_of))
        ),
        key,
    )


class SilverTable(VersionedTable):
    """A stored Silver table. Every version holds exactly one row per id."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, file_format: str | None = None
    ) -> None:
        super().__init__(spark, path, DAY_COLUMNS, file_format)
        self.key = key
        self._barred = Location(spark, path) / "_withdrawn"

    def merge(
        self, bronze_df: DataFrame, notes: CommitMetadata | None = None
    ) -> Version:
        """Upsert Bronze rows. A row replaces the existing one only if it sorts higher, so late or duplicate data is safe.

        Upserted rows are written as a new part, and only the parts that contain a replaced row are
        rewritten. A stale, duplicate or empty batch upserts nothing and leaves all parts unchanged.
        """
        base = self.latest()
        if base is None:
            return self.commit(
                base, "merge", [self.write(self.current_rows(bronze_df))], notes=notes
            )
        existing, parts, observation = (
            self.scan_numbered(base.parts),
            base.parts,
            Observation(),
        )
        count_exprs = [
            F.count_if(F.col("_part") == index).alias(str(index))
            for index in range(len(parts))
        ]
        new_part = self.write(
            _get_rows_to_upsert(self._admitted(bronze_df), existing, self.key)
            .observe(observation, *count_exprs)
            .drop("_part")
        )
        upserts = self.scan([new_part])
        if new_part.rows:
            replaced_counts = observation.get
            retained_parts = self.without(
                parts,
                upserts.select(self.key),
                [replaced_counts[str(index)] for index in range(len(parts))],
            )
            parts = self.consolidated([part for part in retained_parts if part.rows])
        if new_part.rows or upserts.dtypes != existing.drop("_part").dtypes:
            parts = [*parts, new_part]
        return self.commit(base, "merge", parts, notes=notes)

    def current_rows(self, bronze_df: DataFrame) -> DataFrame:
        """Return the rows this table would contain if built from `bronze_df` alone."""
        return current_rows(move_metadata_last(self._admitted(bronze_df)), self.key)

    def bar_run(self, run_id: str) -> None:
        """Exclude a run's rows from all future loads. Rows already stored are not affected."""
        if run_id not in self.barred_runs():
            (self._barred / f"{uuid.uuid4().hex}.json").create_record(run_id)

    def barred_runs(self) -> list[str]:
        """Return the run ids excluded by `bar_run`."""
        return [
            (self._barred / filename).read_record()
            for filename in self._barred.find("*.json")
        ]

    def _admitted(self, bronze_df: DataFrame) -> DataFrame:
        excluded_runs = self.barred_runs()
        if not excluded_runs or "run_id" not in bronze_df.columns:
            return bronze_df
        return bronze_df.filter(
            F.col("run_id").isNull() | ~F.col("run_id").isin(excluded_runs)
        )


def open_silver_table(
    spark: SparkSession, silver: str, name: str, file_format: str | None = None
) -> SilverTable:
    """Open the named table under the `silver` location."""
    return SilverTable(spark, f"{silver}/{name}", PRIMARY_KEYS[name], file_format)


def silver_source(spark: SparkSession, silver: str) -> Source:
    """The latest version of each Silver table, by name."""
    return lambda name: open_silver_table(spark, silver, name).read()


def refine(
    spark: SparkSession,
    bronze: str,
    silver: str,
    incremental: bool = False,
    run_id: str | None = None,
    preview: bool = False,
    workers: int = DEFAULT_WORKERS,
    file_format: str | None = None,
    tables: Sequence[str] = tuple(PRIMARY_KEYS),
) -> list[TableCount]:
    """Publish the current rows of each Bronze table as a new version of its Silver table, in `file_format`.

    An `incremental` run produces the same rows, but reads only the existing Silver table and the daily Bronze
    partitions that have changed since it was built. Tables already published by `run_id` are skipped.
    Omit externally managed tables from `tables`.
    """
    require_settings(bronze=bronze, silver=silver)

    def refine_table(name: str) -> TableCount:
        table = open_silver_table(spark, silver, name, file_format)
        version = published_by(table, run_id)
        if version is None:
            version = _publish(
                open_bronze_table(spark, bronze, name), table, incremental, run_id
            )
        return report("silver", name, version.notes["rows_in"], version.rows)

    counts = map_concurrently(spark, refine_table, tables, workers)
    if preview:
        for name in tables:
            open_silver_table(spark, silver, name).read().show(PREVIEW_ROWS)
    return counts


def _publish(
    bronze: BronzeTable, silver: SilverTable, incremental: bool, run_id: str | None
) -> Version:
    # Take fingerprints before reading so that data arriving in between is reread on the next run rather than missed.
    fingerprints = bronze.fingerprints()
    base = silver.latest() if incremental else None
    processed = base.notes.get("bronze", {}) if base else {}
    bronze_df = bronze.read(
        {
            path
            for path, fingerprint in fingerprints.items()
            if processed.get(path) != fingerprint
        }
    )
    # A merge fills missing columns with null, so a batch without the key column would collapse to a single row.
    require_columns(
        bronze_df,
        [silver.key] if base else [silver.key, "ingestion_timestamp"],
        bronze.path,
    )
    # This count comes from the Parquet footers and, unlike an accumulator, stays exact when tasks are retried.
    notes = {"run_id": run_id, "rows_in": bronze_df.count(), "bronze": fingerprints}
    return (
        silver.merge(bronze_df, notes)
        if base
        else silver.publish(silver.current_rows(bronze_df), notes)
    )


def _get_rows_to_upsert(
    incoming: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return the incoming rows that become current, each with the `_part` of the row it replaces, if any.

    Only existing rows whose ids appear in `incoming` are compared.
    """
    incoming, existing = union_all(
        [incoming, existing.drop("_part").limit(0)]
    ), union_all([incoming.limit(0), existing])
    aligned = move_metadata_last(incoming)
    order_columns = get_dedup_order_columns(aligned, key)
    # Wrapping the key in a struct makes it null-safe and lets the window and both joins share one partitioning.
    incoming, existing = (
        df.withColumn("_id", F.struct(key)) for df in (aligned, existing)
    )
    targets = existing.select("_id", "_part", F.struct(*order_columns).alias("_rival"))
    targets = targets.join(incoming.select("_id").distinct(), "_id", "left_semi")
    candidates = latest_by_key_bounded(incoming, ["_id"], order_columns).join(
        targets, "_id", "left"
    )
    should_upsert = F.col("_rival").isNull() | (
        F.struct(*order_columns) > F.col("_rival")
    )
    return candidates.filter(should_upsert).select(*aligned.columns, "_part")
