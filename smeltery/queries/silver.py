"""Queries for current records and the persisted Silver tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.concurrency import map_concurrently
from smeltery.operators.bounded import latest_by_key_bounded
from smeltery.plans.bronze import attach_history, ingest
from smeltery.plans.repairs import roll_back_run
from smeltery.plans.silver import (
    current_rows,
    current_rows_as_of,
    refine,
    silver_source,
    open_silver_table,
)
from smeltery.quality.reconciliation import diff_versions
from smeltery.queries.export import (
    EXPORT_RUN,
    open_history,
    history_paths,
    open_source,
    union_shop_tables,
)
from smeltery.queries.sql import (
    current_after_run_sql,
    current_sql,
    differences_sql,
    union_per_table_sql,
    union_shop_tables_sql,
)
from smeltery.shop import PRIMARY_KEYS, SCHEMAS
from smeltery.sources.files import from_records
from smeltery.sources.scratch import create_scratch_folder
from smeltery.sources.versioned import ExpiredVersionError, Version
from smeltery.stamps import ingested_before


def silver_orders_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order."""
    return current_rows(open_history(spark, data_dir)("orders"), "order_id")


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver orders from 2025's rows, then upsert January's batches out of order, replaying one."""
    bronze_df = open_history(spark, data_dir)("orders")
    before_2026 = ingested_before(date(2026, 1, 1))
    before_jan_10 = ingested_before(date(2026, 1, 10))
    table = open_silver_table(spark, create_scratch_folder(spark, "silver"), "orders")
    table.publish(current_rows(bronze_df.filter(before_2026), "order_id"))
    for batch_filter in (
        ~before_jan_10,
        before_jan_10 & ~before_2026,
        before_jan_10 & ~before_2026,
    ):
        table.merge(bronze_df.filter(batch_filter))
    return table.read()


CURRENT_ORDERS_SQL = f"SELECT * FROM {current_sql('orders')}"


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the Bronze history and return the union of its three tables."""
    bronze_path = create_scratch_folder(spark, "bronze")
    silver_path = create_scratch_folder(spark, "silver")
    attach_history(spark, history_paths(data_dir), bronze_path)
    refine(spark, bronze_path, silver_path)
    return union_shop_tables(spark, silver_source(spark, silver_path))


CURRENT_SHOP_SQL = f"SELECT * FROM {union_shop_tables_sql(current_sql)}"


def silver_refine_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the history, ingest another run, and update Silver from only that run's date partitions."""
    bronze_path = create_scratch_folder(spark, "bronze")
    silver_path = create_scratch_folder(spark, "silver")
    attach_history(spark, history_paths(data_dir), bronze_path)
    refine(spark, bronze_path, silver_path)
    ingest(spark, open_source(spark, data_dir), bronze_path, EXPORT_RUN)
    refine(spark, bronze_path, silver_path, incremental=True)
    return union_shop_tables(spark, silver_source(spark, silver_path))


SHOP_AFTER_RUN_SQL = f"SELECT * FROM {union_shop_tables_sql(current_after_run_sql)}"


def silver_version_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customers as of the end of 2025, merge January's rows, and diff the two versions."""
    bronze_df = open_history(spark, data_dir)("customers")
    before_2026 = ingested_before(date(2026, 1, 1))
    table = open_silver_table(
        spark, create_scratch_folder(spark, "silver"), "customers"
    )
    old_version = table.merge(bronze_df.filter(before_2026))
    new_version = table.merge(bronze_df.filter(~before_2026))
    return diff_versions(table, "customer_id", old_version.number, new_version.number)


CUSTOMER_DIFFERENCES_SQL = "SELECT * FROM " + differences_sql(
    "customers",
    current_sql("customers"),
    current_sql("customers", "ingestion_date < '2026-01-01'"),
    "added",
    "removed",
)


def silver_as_of(
    spark: SparkSession, data_dir: str, time: datetime = datetime(2026, 1, 2, 0, 3)
) -> DataFrame:
    """Return a point-in-time view of Silver orders as of `time`."""
    return current_rows_as_of(open_history(spark, data_dir)("orders"), "order_id", time)


PAST_ORDERS_SQL = "SELECT * FROM " + current_sql(
    "orders",
    "ingestion_timestamp IS NULL OR ingestion_timestamp <= TIMESTAMP '2026-01-02 00:03:00'",
)


def latest_order_per_customer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order for each customer and product."""
    orders = open_source(spark, data_dir)("orders")
    key_columns = ["customer_id", "product_id"]
    return latest_by_key_bounded(orders, key_columns, ["order_date", "order_id"])


LAST_ORDER_PER_PAIR_SQL = """
    SELECT * FROM src_orders
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, product_id ORDER BY order_date DESC NULLS LAST, order_id DESC) = 1"""


def silver_expire_versions(
    spark: SparkSession, data_dir: str, keep: int = 2
) -> DataFrame:
    """Publish four customer snapshots, expire all but the latest `keep`, and report which are still readable."""
    bronze_df = open_history(spark, data_dir)("customers")
    table = open_silver_table(
        spark, create_scratch_folder(spark, "silver"), "customers"
    )
    as_of_dfs = [
        bronze_df.filter(ingested_before(day))
        for day in (date(2025, 9, 1), date(2026, 1, 1), date(2026, 1, 15))
    ]
    versions = table.publish_each(
        current_rows(df, "customer_id") for df in (*as_of_dfs, bronze_df)
    )
    table.expire(keep)

    def get_version_status(version: Version) -> dict:
        version_info = {"version": version.number, "rows_published": version.rows}
        try:
            return {
                **version_info,
                "readable": True,
                "rows_read": table.read(version.number).count(),
            }
        except ExpiredVersionError:
            return {**version_info, "readable": False}

    schema = "version bigint, rows_published bigint, readable boolean, rows_read bigint"
    return from_records(
        spark, [get_version_status(version) for version in versions], schema
    )


VERSION_SIZES_SQL = """
    SELECT version::BIGINT AS version, rows_published, version >= 2 AS readable,
           CASE WHEN version >= 2 THEN rows_published END AS rows_read
    FROM (
        SELECT version, (
            SELECT count(*) FROM (SELECT DISTINCT customer_id FROM bronze_customers WHERE ingestion_date < cut)
        ) AS rows_published
        FROM (VALUES (0, DATE '2025-09-01'), (1, DATE '2026-01-01'), (2, DATE '2026-01-15'),
                     (3, DATE 'infinity')) cuts(version, cut))"""


def silver_withdraw_run(
    spark: SparkSession, data_dir: str, day: date = date(2026, 1, 24)
) -> DataFrame:
    """Roll back the run with the highest ID among those that ingested orders on `day`, and return the outcomes."""
    bronze_path = create_scratch_folder(spark, "bronze")
    silver_path = build_silver_from_history(spark, data_dir)
    attach_history(spark, history_paths(data_dir), bronze_path)
    (run_id,) = (
        open_history(spark, data_dir)("orders")
        .filter(F.col("ingestion_date") == day)
        .agg(F.max("run_id"))
        .first()
    )
    return roll_back_run(spark, bronze_path, silver_path, run_id)


_ROLLED_BACK_RUN_SQL = (
    "(SELECT max(run_id) FROM bronze_orders WHERE ingestion_date = '2026-01-24')"
)

ROLLBACK_OUTCOMES_SQL = "SELECT * FROM " + union_per_table_sql(lambda table: f"""
    SELECT a.{PRIMARY_KEYS[table]} AS record_id,
           CASE WHEN b.ingestion_date IS NULL THEN 'removed'
                WHEN {" OR ".join(f"a.{name} IS DISTINCT FROM b.{name}" for name in SCHEMAS[table].names)}
                    THEN 'changed'
                ELSE 'restamped' END AS outcome,
           b.ingestion_date, b.ingestion_timestamp, b.run_id
    FROM {current_sql(table)} a
    LEFT JOIN {current_sql(table, f"run_id IS DISTINCT FROM {_ROLLED_BACK_RUN_SQL}")} b
        ON a.{PRIMARY_KEYS[table]} IS NOT DISTINCT FROM b.{PRIMARY_KEYS[table]}
    WHERE a.run_id = {_ROLLED_BACK_RUN_SQL}""")


def build_silver_from_history(spark: SparkSession, data_dir: str) -> str:
    """Build a new Silver layer from the latest records in the export's history and return its path."""
    silver_path = create_scratch_folder(spark, "silver")
    read_history = open_history(spark, data_dir)
    map_concurrently(
        spark,
        lambda name: open_silver_table(spark, silver_path, name).merge(
            read_history(name)
        ),
        PRIMARY_KEYS,
    )
    return silver_path
