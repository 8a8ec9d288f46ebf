"""Queries that run the end-to-end daily pipeline on top of the existing Bronze history."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.bronze import attach_history
from smeltery.plans.daily import LayerPaths, run_daily_pipeline
from smeltery.queries.export import EXPORT_RUN, history_paths, open_source
from smeltery.queries.gold import read_stored_marts
from smeltery.queries.sql import all_marts_sql, current_after_run_sql
from smeltery.retries import AT_ONCE
from smeltery.shop import PRIMARY_KEYS
from smeltery.sources.scratch import create_scratch_folder
from smeltery.sources.versioned import VersionedTable


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline from source to Gold, and return the three marts."""
    return read_stored_marts(spark, _run_pipeline_on_export(spark, data_dir).gold)


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline, and read input and output row counts per stage and table from the metrics table."""
    return VersionedTable(
        spark, _run_pipeline_on_export(spark, data_dir).metrics
    ).read()


def _run_pipeline_on_export(spark: SparkSession, data_dir: str) -> LayerPaths:
    layer_paths = LayerPaths.under(create_scratch_folder(spark, "layers"))
    attach_history(spark, history_paths(data_dir), layer_paths.bronze)
    run_daily_pipeline(
        spark, open_source(spark, data_dir), layer_paths, EXPORT_RUN, AT_ONCE
    )
    return layer_paths


MARTS_AFTER_RUN_SQL = f"SELECT * FROM {all_marts_sql(current_after_run_sql)}"

_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT 'bronze', '{table}', count(*), count(*) FROM src_{table}
        UNION ALL
        SELECT 'silver', '{table}',
               (SELECT count(*) FROM bronze_{table}) + (SELECT count(*) FROM src_{table}), count(*)
        FROM {current_after_run_sql(table)}""" for table in PRIMARY_KEYS
)

STAGE_COUNTS_SQL = f"""
    SELECT '{EXPORT_RUN.run_id}' AS run_id, *
    FROM (
        SELECT 'gold' AS stage, table_name,
               (SELECT count(*) FROM {current_after_run_sql("orders")}) AS rows_in, count(mart) AS rows_out
        FROM (VALUES ('revenue_by_category'), ('orders_summary_by_status'), ('top_customers')) m(table_name)
        LEFT JOIN ({MARTS_AFTER_RUN_SQL}) ON mart = table_name
        GROUP BY table_name
        UNION ALL {_TABLE_COUNTS_SQL})"""
