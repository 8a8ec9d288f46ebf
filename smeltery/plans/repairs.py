"""Delete propagation and run rollback for Silver. Removed rows remain in Bronze and in earlier Silver versions."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.concurrency import map_concurrently, run_concurrently
from smeltery.history.deletions import find_ids_missing_from_loads
from smeltery.operators.joins import semi_join_keys
from smeltery.operators.sizing import get_broadcast_threshold, estimate_size_bytes
from smeltery.operators.unions import union_with_label
from smeltery.plans.bronze import open_bronze_table
from smeltery.plans.silver import SilverTable, open_silver_table
from smeltery.shop import PRIMARY_KEYS
from smeltery.sources.scratch import materialize, materialize_with_metrics
from smeltery.stamps import DAY_COLUMNS, METADATA_COLUMNS, source_columns
from smeltery.validation import require_columns, require_settings

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeletionResult:
    """Result of `propagate_deletes` for one table."""

    table_name: str
    ids_removed: int
    rows_kept: int


def propagate_deletes(
    spark: SparkSession, bronze: str, silver: str
) -> list[DeletionResult]:
    """Commit a version of each Silver table without the ids that were deleted at the source.

    An id counts as deleted if it is missing from the last two full loads. Deletes don't cascade: a deleted
    customer's orders are retained. An id reappears if it is ingested again, and rebuilding Silver restores all ids.
    """
    require_settings(bronze=bronze, silver=silver)

    def apply_deletes(name: str) -> DeletionResult:
        table = open_silver_table(spark, silver, name)
        base = table.version()
        deleted_ids = materialize(
            find_ids_missing_from_loads(
                open_bronze_table(spark, bronze, name).read(), table.key
            ),
            "deleted",
        )
        version = table.commit(
            base, "delete", table.without(base.parts, deleted_ids), notes=base.notes
        )
        result = DeletionResult(name, base.rows - version.rows, version.rows)
        log.info(
            "silver %s: %d ids removed, %d rows kept",
            name,
            result.ids_removed,
            result.rows_kept,
        )
        return result

    return map_concurrently(spark, apply_deletes, PRIMARY_KEYS)


def roll_back_run(
    spark: SparkSession, bronze: str, silver: str, run_id: str | None
) -> DataFrame:
    """Roll back a bad run in Silver as if it had never been ingested, and exclude it from future versions.

    Returns one row per `table_name` and `record_id` whose row came from the run, with the ingestion metadata of its
    replacement. `outcome` is "removed" if no other run ingested the id, "changed" if the replacement has different
    values, and "restamped" otherwise. Rerunning completes an interrupted rollback and is otherwise a no-op.
    Rows with a null run id belong to no run, so passing None rolls back nothing.
    """
    require_settings(bronze=bronze, silver=silver)

    def roll_back(name: str) -> DataFrame:
        return _roll_back_table(
            open_silver_table(spark, silver, name),
            open_bronze_table(spark, bronze, name).read(),
            run_id,
        )

    return union_with_label(
        dict(zip(PRIMARY_KEYS, map_concurrently(spark, roll_back, PRIMARY_KEYS))),
        "table_name",
    )


def _roll_back_table(
    table: SilverTable, bronze_df: DataFrame, run_id: str | None
) -> DataFrame:
    """Roll back a run in one table, replacing only the current rows that came from it."""
    base = table.version()
    existing = table.scan(base.parts)
    require_columns(existing, METADATA_COLUMNS, table.path)
    if run_id is not None:
        table.bar_run(run_id)
    affected, metrics = materialize_with_metrics(
        existing.filter(F.col("run_id") == run_id), "withdrawn"
    )
    restored = affected
    if metrics["rows"]:
        ids = affected.select(table.key)
        retained_parts, replacement_part = run_concurrently(
            bronze_df.sparkSession,
            lambda: table.without(base.parts, ids),
            lambda: table.write(_get_current_rows_for_ids(table, bronze_df, ids)),
        )
        table.commit(
            base,
            f"withdraw {run_id}",
            [*retained_parts, replacement_part],
            notes=base.notes,
        )
        restored = table.scan([replacement_part])

    affected = affected.unionByName(restored.limit(0), allowMissingColumns=True)
    values = F.struct(*source_columns(restored))
    metadata_columns = [
        column for column in METADATA_COLUMNS if column not in DAY_COLUMNS
    ]
    before = affected.select(
        F.col(table.key).alias("record_id"), values.alias("before")
    )
    after = restored.select(table.key, values.alias("after"), *metadata_columns)
    outcome = F.when(F.col("after").isNull(), "removed").when(
        F.col("after") != F.col("before"), "changed"
    )
    return before.join(
        after, F.col("record_id").eqNullSafe(F.col(table.key)), "left"
    ).select(
        "record_id", outcome.otherwise("restamped").alias("outcome"), *metadata_columns
    )


def _get_current_rows_for_ids(
    table: SilverTable, bronze_df: DataFrame, ids: DataFrame
) -> DataFrame:
    """Return the current rows for `ids`. If `ids` is small enough to broadcast, only their history is shuffled.

    Otherwise the join would shuffle and sort the full history anyway, so it is deduplicated by id first.
    """
    if estimate_size_bytes(ids) <= get_broadcast_threshold(bronze_df.sparkSession):
        return table.current_rows(semi_join_keys(bronze_df, ids))
    return semi_join_keys(table.current_rows(bronze_df), ids)
