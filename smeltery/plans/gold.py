"""Gold layer: reporting marts, fully refreshed on every run."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from smeltery.concurrency import DEFAULT_WORKERS, map_concurrently
from smeltery.plans.marts import category_revenue, customer_ranking, status_summary
from smeltery.plans.metrics import TableCount, published_by, report
from smeltery.plans.silver import open_silver_table
from smeltery.shop import PRIMARY_KEYS, Source
from smeltery.sources.splits import read_in_small_splits
from smeltery.sources.versioned import VersionedTable
from smeltery.validation import require_settings

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20

MARTS: dict[str, Callable[[Source], DataFrame]] = {
    "revenue_by_category": lambda read_table: category_revenue(
        read_table("orders"), read_table("products")
    ),
    "orders_summary_by_status": lambda read_table: status_summary(read_table("orders")),
    "top_customers": lambda read_table: customer_ranking(
        read_table("orders"), read_table("customers")
    ),
}


@dataclass(frozen=True)
class SilverInputs:
    """Silver DataFrames, row counts and version numbers by table name. Externally managed tables have no version."""

    tables: dict[str, DataFrame]
    sizes: dict[str, int]
    versions: dict[str, int | None]


def open_silver(
    spark: SparkSession, silver: str, file_format: str | None = None
) -> SilverInputs:
    """The latest version of each Silver table or, where another program keeps it, its plain `file_format` folder."""
    inputs = SilverInputs({}, {}, {})
    for name in PRIMARY_KEYS:
        table = open_silver_table(spark, silver, name)
        if table.is_foreign():
            df = read_in_small_splits(
                spark, lambda reader, path=table.path: reader.load(path, file_format)
            )
            row_count, version_number = df.count(), None
        else:
            version = table.version()
            df = table.scan(version.parts)
            row_count = version.rows
            version_number = version.number
        inputs.tables[name], inputs.sizes[name], inputs.versions[name] = (
            df,
            row_count,
            version_number,
        )
        log.info(
            "gold reads version %s of silver %s: %d rows",
            version_number,
            name,
            row_count,
        )
    return inputs


def open_gold_table(
    spark: SparkSession, gold: str, mart_name: str, file_format: str | None = None
) -> VersionedTable:
    """Open the named mart under the `gold` path."""
    return VersionedTable(spark, f"{gold}/{mart_name}", file_format=file_format)


def gold_source(spark: SparkSession, gold: str) -> Source:
    """The latest version of each mart, by name."""
    return lambda mart_name: open_gold_table(spark, gold, mart_name).read()


def build_marts(
    spark: SparkSession,
    silver: str,
    gold: str,
    run_id: str | None = None,
    preview: bool = False,
    workers: int = DEFAULT_WORKERS,
    file_format: str | None = None,
) -> list[TableCount]:
    """Publish a new version of each mart, in `file_format`, from the latest Silver versions.

    The Silver versions are pinned once and recorded with every mart, so the marts stay consistent even
    if Silver is updated concurrently. Marts already published by `run_id` are skipped.
    """
    require_settings(silver=silver, gold=gold)
    inputs = open_silver(spark, silver, file_format)
    metadata = {
        "run_id": run_id,
        "rows_in": inputs.sizes["orders"],
        "silver_versions": inputs.versions,
    }

    def build_mart(mart_name: str) -> TableCount:
        target = open_gold_table(spark, gold, mart_name, file_format)
        version = published_by(target, run_id) or target.publish(
            MARTS[mart_name](inputs.tables.get), metadata
        )
        return report("gold", mart_name, version.notes["rows_in"], version.rows)

    counts = map_concurrently(spark, build_mart, MARTS, workers)
    if preview:
        for mart_name in MARTS:
            open_gold_table(spark, gold, mart_name).read().show(PREVIEW_ROWS)
    return counts
