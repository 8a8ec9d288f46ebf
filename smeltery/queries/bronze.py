"""Queries that ingest into and read from the Bronze layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.bronze import (
    read_batch,
    bronze_source,
    open_bronze_table,
    ingest,
    ingest_batch,
    ingest_table_changes,
)
from smeltery.plans.silver import get_current_values
from smeltery.quality.landings import batch_totals
from smeltery.queries.export import (
    EXPORT_RUN,
    MIDDAY_RUN,
    open_history,
    open_source,
    union_shop_tables,
)
from smeltery.queries.sql import (
    current_sql,
    source_column_list,
    with_metadata_sql,
    union_shop_tables_sql,
)
from smeltery.sources.scratch import create_scratch_folder


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three source tables as one batch with ingestion metadata, and read them back."""
    bronze_path = create_scratch_folder(spark, "bronze")
    ingest(spark, open_source(spark, data_dir), bronze_path, EXPORT_RUN)
    return union_shop_tables(spark, bronze_source(spark, bronze_path))


SOURCE_WITH_METADATA_SQL = f"SELECT * FROM {union_shop_tables_sql(lambda table: with_metadata_sql(table, EXPORT_RUN))}"


def bronze_append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two same-day runs to the Bronze order history, and return control totals for every batch."""
    table = open_bronze_table(spark, create_scratch_folder(spark, "bronze"), "orders")
    table.append(open_history(spark, data_dir)("orders"))
    orders = open_source(spark, data_dir)("orders")
    for run in (EXPORT_RUN, MIDDAY_RUN):
        ingest_batch(table, orders, run)
    return batch_totals(table.read())


BATCH_TOTALS_SQL = f"""
    SELECT run_id, ingestion_timestamp, year, month, day,
           count(*) AS row_count, sum(total_amount)::DECIMAL(22,2) AS amount_sum
    FROM (SELECT * FROM bronze_orders
          UNION ALL {with_metadata_sql("orders", EXPORT_RUN)} UNION ALL {with_metadata_sql("orders", MIDDAY_RUN)})
    GROUP BY ALL"""


def bronze_read_days(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 12, 1),
    last: date = date(2026, 1, 2),
) -> DataFrame:
    """Write the order history partitioned by day, and read an inclusive date range with partition pruning."""
    table = open_bronze_table(spark, create_scratch_folder(spark, "bronze"), "orders")
    table.append(open_history(spark, data_dir)("orders"))
    return table.read_between(first, last)


DAY_RANGE_SQL = """
    SELECT * FROM bronze_orders WHERE year * 10000 + month * 100 + day BETWEEN 20251201 AND 20260102"""


def bronze_ingest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the orders that are new or differ from their latest Bronze record, and read them back."""
    table = open_bronze_table(spark, create_scratch_folder(spark, "bronze"), "orders")
    orders = open_source(spark, data_dir)("orders")
    latest_ingested = get_current_values(
        open_history(spark, data_dir)("orders"),
        "order_id",
        orders.drop("order_id").columns,
    )
    ingest_table_changes(table, orders, latest_ingested, "order_id", EXPORT_RUN)
    return read_batch(table, EXPORT_RUN)


CHANGED_ORDERS_SQL = f"""
    SELECT * FROM {with_metadata_sql("orders", EXPORT_RUN)}
    WHERE order_id IN (
        SELECT order_id FROM (
            SELECT * FROM src_orders
            EXCEPT SELECT {source_column_list("orders")} FROM {current_sql("orders")}))"""
