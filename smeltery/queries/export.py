"""Helpers for reading an export of the shop database."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.concurrency import map_concurrently
from smeltery.operators.unions import union_with_label
from smeltery.shop import Source
from smeltery.sources.files import file_source
from smeltery.stamps import Run, move_metadata_last

# The run that ingests the export's source tables. All queries use its timestamp as the current time.
EXPORT_RUN = Run("00000000-0000-4000-8000-000000000001", datetime(2026, 2, 1))
MIDDAY_RUN = Run("00000000-0000-4000-8000-000000000002", datetime(2026, 2, 1, 12))

# The orders table has all three id columns, so listing it first makes them the leading columns of the union.
UNION_ORDER = ("orders", "customers", "products")


def open_source(spark: SparkSession, data_dir: str) -> Source:
    """Return a reader that loads the export's source tables by name."""
    return file_source(spark, f"{data_dir}/src_{{table}}.parquet")


def history_paths(data_dir: str) -> str:
    """Return the path template for the export's Bronze history, with a `{table}` placeholder."""
    return f"{data_dir}/bronze_{{table}}.parquet"


def open_history(spark: SparkSession, data_dir: str) -> Source:
    """Return a reader that loads the export's Bronze history by table name."""
    return file_source(spark, history_paths(data_dir))


def read_source_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the given source tables concurrently."""
    return map_concurrently(spark, open_source(spark, data_dir), table_names)


def read_history_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the Bronze history of the given tables concurrently."""
    return map_concurrently(spark, open_history(spark, data_dir), table_names)


def union_per_table(spark: SparkSession, query_fn: Source) -> DataFrame:
    """Call `query_fn` for each shop table and union the results, labeled with a `table_name` column."""
    return union_with_label(
        dict(zip(UNION_ORDER, map_concurrently(spark, query_fn, UNION_ORDER))),
        "table_name",
    )


def union_shop_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Union the three shop tables by column name, placing any metadata columns last."""
    return move_metadata_last(union_per_table(spark, source))
