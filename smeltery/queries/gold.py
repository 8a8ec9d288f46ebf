"""Gold mart queries: full builds, versioning, incremental refreshes and backfills."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.unions import union_with_label
from smeltery.plans.backfill import backfill_category_revenue, open_backfill_table
from smeltery.plans.bronze import attach_history
from smeltery.plans.facts import ORDER_FACTS, build_order_facts
from smeltery.plans.gold import MARTS, build_marts, gold_source, open_gold_table
from smeltery.plans.incremental import refresh_category_revenue
from smeltery.plans.marts import status_summary
from smeltery.plans.repairs import propagate_deletes
from smeltery.plans.silver import get_current_values, silver_source
from smeltery.quality.reconciliation import reconcile_marts
from smeltery.queries.export import (
    open_history,
    history_paths,
    read_history_tables,
    open_source,
)
from smeltery.queries.silver import build_silver_from_history
from smeltery.queries.sql import (
    REVENUE_METRICS_SQL,
    all_marts_sql,
    category_revenue_sql,
    current_sql,
    customer_ranking_sql,
    source_column_list,
    status_summary_sql,
)
from smeltery.shop import PRIMARY_KEYS
from smeltery.sources.scratch import create_scratch_folder
from smeltery.stamps import ingested_before


def gold_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mart of completed-order revenue per product category."""
    return _build_mart_from_source(spark, data_dir, "revenue_by_category")


CATEGORY_REVENUE_SQL = (
    f"SELECT * FROM {category_revenue_sql('src_orders', 'src_products')}"
)


def gold_orders_summary_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mart of order count, revenue and share per status."""
    return _build_mart_from_source(spark, data_dir, "orders_summary_by_status")


STATUS_SUMMARY_SQL = f"SELECT * FROM {status_summary_sql('src_orders')}"


def gold_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mart that ranks all customers by lifetime spend."""
    return _build_mart_from_source(spark, data_dir, "top_customers")


CUSTOMER_RANKING_SQL = (
    f"SELECT * FROM {customer_ranking_sql('src_orders', 'src_customers')}"
)


def gold_build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the Bronze history, run the Gold job, and return the three marts."""
    _, gold_path = _build_silver_and_gold(spark, data_dir)
    return read_stored_marts(spark, gold_path)


ALL_MARTS_SQL = f"SELECT * FROM {all_marts_sql(current_sql)}"


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and reconcile each against Silver."""
    silver_path, gold_path = _build_silver_and_gold(spark, data_dir)
    return reconcile_marts(
        silver_source(spark, silver_path), gold_source(spark, gold_path)
    )


MART_LEDGER_SQL = f"""
    WITH o AS {current_sql("orders")},
    kinds AS (
        SELECT 'revenue_by_category' AS mart, order_id, total_amount,
               CASE WHEN status IS DISTINCT FROM 'completed' THEN 'filtered'
                    WHEN product_id IN (SELECT product_id FROM bronze_products) THEN 'included'
                    ELSE 'unmatched' END AS kind
        FROM o
        UNION ALL SELECT 'orders_summary_by_status', order_id, total_amount, 'included' FROM o
        UNION ALL SELECT 'top_customers', order_id, total_amount,
               CASE WHEN customer_id IN (SELECT customer_id FROM bronze_customers) THEN 'included'
                    ELSE 'unmatched' END
        FROM o)
    SELECT mart, count(order_id) AS silver_orders, coalesce(sum(total_amount), 0) AS silver_amount,
           count(order_id) FILTER (kind = 'included') AS included_orders,
           coalesce(sum(total_amount) FILTER (kind = 'included'), 0) AS included_amount,
           count(order_id) FILTER (kind = 'filtered') AS filtered_orders,
           coalesce(sum(total_amount) FILTER (kind = 'filtered'), 0) AS filtered_amount,
           count(order_id) FILTER (kind = 'unmatched') AS unmatched_orders,
           coalesce(sum(total_amount) FILTER (kind = 'unmatched'), 0) AS unmatched_amount
    FROM (VALUES ('revenue_by_category'), ('orders_summary_by_status'), ('top_customers')) marts(mart)
    LEFT JOIN kinds USING (mart) GROUP BY mart"""


def gold_version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the status mart as of three dates, and read each snapshot by version number."""
    order_history = open_history(spark, data_dir)("orders")
    mart = open_gold_table(
        spark, create_scratch_folder(spark, "gold"), "orders_summary_by_status"
    )
    partial_histories = [
        order_history.filter(ingested_before(cutoff))
        for cutoff in (date(2025, 11, 1), date(2026, 1, 5))
    ]
    snapshots = [
        get_current_values(df, "order_id", ["total_amount", "status"])
        for df in (*partial_histories, order_history)
    ]
    mart.publish_each(map(status_summary, snapshots))
    return mart.read_versions(version.number for version in mart.history())


STATUS_SUMMARY_VERSIONS_SQL = " UNION ALL ".join(
    f"SELECT {version}::BIGINT AS version, * FROM {status_summary_sql(current_sql('orders', ingestion_filter))}"
    for version, ingestion_filter in enumerate(
        ["ingestion_date < '2025-11-01'", "ingestion_date < '2026-01-05'", "true"]
    )
)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build category revenue from rows ingested through 2025, then refresh it incrementally for each half of January."""
    orders, products = read_history_tables(spark, data_dir, "orders", "products")
    mart = open_gold_table(
        spark, create_scratch_folder(spark, "gold"), "revenue_by_category"
    )
    before_january = ingested_before(date(2026, 1, 1))
    before_mid_january = ingested_before(date(2026, 1, 15))
    for ingestion_filter in (
        before_january,
        before_mid_january & ~before_january,
        ~before_mid_january,
    ):
        refresh_category_revenue(
            mart, orders.filter(ingestion_filter), products.filter(ingestion_filter)
        )
    return mart.read()


CURRENT_CATEGORY_REVENUE_SQL = f"""
    SELECT * FROM {category_revenue_sql(current_sql("orders"), current_sql("products"))}"""


def gold_backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill revenue per category as of each ingestion date, and read it back."""
    table = open_backfill_table(spark, create_scratch_folder(spark, "backfill"))
    backfill_category_revenue(
        table, *read_history_tables(spark, data_dir, "orders", "products")
    )
    return table.read()


CATEGORY_REVENUE_BY_DAY_SQL = f"""
    WITH days AS (SELECT DISTINCT ingestion_date AS as_of_date FROM bronze_orders),
    orders_by AS (SELECT * FROM days JOIN bronze_orders ON ingestion_date <= as_of_date),
    products_by AS (SELECT * FROM days JOIN bronze_products ON ingestion_date <= as_of_date)
    SELECT as_of_date, category, {REVENUE_METRICS_SQL}
    FROM {current_sql("orders", landed="orders_by", per="as_of_date, order_id")} o
    JOIN {current_sql("products", landed="products_by", per="as_of_date, product_id")} p
        USING (as_of_date, product_id)
    WHERE status = 'completed' GROUP BY as_of_date, category"""


def gold_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the fact table of current orders enriched with customer and product attributes."""
    gold_path = create_scratch_folder(spark, "gold")
    build_order_facts(spark, build_silver_from_history(spark, data_dir), gold_path)
    return open_gold_table(spark, gold_path, ORDER_FACTS).read()


ORDER_FACTS_SQL = f"""
    SELECT {source_column_list("orders")}, date_trunc('month', order_date)::DATE AS order_month,
           c.customer_id IS NOT NULL AS customer_known, first_name || ' ' || last_name AS full_name, country,
           p.product_id IS NOT NULL AS product_known, name AS product_name, category, price
    FROM {current_sql("orders")} o
    LEFT JOIN {current_sql("customers")} c USING (customer_id)
    LEFT JOIN {current_sql("products")} p USING (product_id)"""


def propagate_source_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate source deletes to Silver, build the marts, and return their order counts and amounts."""
    bronze_path = create_scratch_folder(spark, "bronze")
    gold_path = create_scratch_folder(spark, "gold")
    silver_path = build_silver_from_history(spark, data_dir)
    attach_history(spark, history_paths(data_dir), bronze_path)
    propagate_deletes(spark, bronze_path, silver_path)
    build_marts(spark, silver_path, gold_path)
    amount_sum = F.coalesce("total_revenue", "total_spent").alias("amount_sum")
    return read_stored_marts(spark, gold_path).select(
        "mart", "category", "status", "customer_id", "order_count", amount_sum
    )


def _exclude_deleted_sql(table: str) -> str:
    key = PRIMARY_KEYS[table]
    ingestion_time_sql = (
        "[ingestion_date::TIMESTAMP, coalesce(ingestion_timestamp, '-infinity')]"
    )
    return f"""(
        SELECT * FROM {current_sql(table)} ANTI JOIN (
            SELECT {key}
            FROM (SELECT {key}, max({ingestion_time_sql}) AS last_seen FROM bronze_{table} GROUP BY ALL)
            JOIN (SELECT {ingestion_time_sql} AS landed, run_id, count(DISTINCT {key}) AS ids FROM bronze_{table}
                  GROUP BY landed, run_id QUALIFY ids >= 0.9 * max(ids) OVER (ORDER BY landed))
                ON landed > last_seen
            GROUP BY ALL HAVING count(*) >= 2) USING ({key}))"""


MARTS_WITHOUT_DELETED_SQL = f"""
    SELECT mart, category, status, customer_id, order_count, coalesce(total_revenue, total_spent) AS amount_sum
    FROM {all_marts_sql(_exclude_deleted_sql)}"""


def read_stored_marts(spark: SparkSession, gold_path: str) -> DataFrame:
    """The latest versions of the three marts, stacked under `mart`."""
    return union_with_label(
        {mart: open_gold_table(spark, gold_path, mart).read() for mart in MARTS}, "mart"
    )


def _build_mart_from_source(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    table = open_gold_table(spark, create_scratch_folder(spark, "gold"), mart)
    table.publish(MARTS[mart](open_source(spark, data_dir)))
    return table.read()


def _build_silver_and_gold(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    silver_path = build_silver_from_history(spark, data_dir)
    gold_path = create_scratch_folder(spark, "gold")
    build_marts(spark, silver_path, gold_path)
    return silver_path, gold_path
