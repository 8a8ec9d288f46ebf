"""Data quality queries: Bronze history audits and order validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.unions import union_all
from smeltery.plans.silver import get_current_values
from smeltery.quality.labels import LABEL_COLUMNS, all_spellings
from smeltery.quality.landings import (
    batch_audit,
    column_profile,
    run_completeness,
    tie_conflicts,
)
from smeltery.quality.orders import (
    find_amount_mismatches,
    quarantine_orders,
    find_duplicate_orders,
)
from smeltery.quality.reconciliation import find_missing_references, diff_against_source
from smeltery.queries.export import (
    EXPORT_RUN,
    open_history,
    read_history_tables,
    union_per_table,
    open_source,
    read_source_tables,
)
from smeltery.queries.sql import (
    current_sql,
    differences_sql,
    union_per_table_sql,
    source_column_list,
    spellings_sql,
)
from smeltery.shop import PRIMARY_KEYS, SCHEMAS
from smeltery.sources.scratch import create_scratch_folder
from smeltery.sources.versioned import VersionedTable


def bronze_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, id and duplicate counts and ingestion timestamp statistics for each Bronze batch."""
    history = open_history(spark, data_dir)
    return union_per_table(
        spark, lambda name: batch_audit(history(name), PRIMARY_KEYS[name])
    )


BATCH_AUDIT_SQL = "SELECT * FROM " + union_per_table_sql(lambda table: f"""
    SELECT run_id, ingestion_date, count(*) AS row_count, count(ingestion_timestamp) AS stamped_rows,
           count(DISTINCT {PRIMARY_KEYS[table]}) AS id_count, count(*) - count({PRIMARY_KEYS[table]}) AS null_id_rows,
           count(*) - count(DISTINCT whole_row) AS repeated_rows,
           min(ingestion_timestamp) AS first_stamp, max(ingestion_timestamp) AS last_stamp
    FROM bronze_{table} whole_row GROUP BY run_id, ingestion_date""")


def bronze_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs that skipped a table or ingested far fewer ids than earlier runs."""
    return run_completeness(
        dict(zip(PRIMARY_KEYS, read_history_tables(spark, data_dir, *PRIMARY_KEYS)))
    )


_LANDED_IDS_SQL = union_per_table_sql(
    lambda table: f"SELECT run_id, ingestion_timestamp, {PRIMARY_KEYS[table]} AS id FROM bronze_{table}"
)

RUN_COMPLETENESS_SQL = f"""
    WITH ids AS (SELECT * FROM {_LANDED_IDS_SQL} WHERE run_id IS NOT NULL AND ingestion_timestamp IS NOT NULL),
    slots AS (
        SELECT run_id, unnest(['customers', 'orders', 'products']) AS table_name,
               min(ingestion_timestamp) AS started_at
        FROM ids GROUP BY run_id),
    counts AS (
        SELECT run_id, table_name, started_at, count(DISTINCT id) AS id_count
        FROM slots LEFT JOIN ids USING (run_id, table_name) GROUP BY ALL),
    expected AS (
        SELECT *, (SELECT max(id_count) FROM counts earlier
                   WHERE earlier.table_name = c.table_name AND earlier.started_at <= c.started_at
                  ) AS expected_count
        FROM counts c)
    SELECT *, CASE WHEN id_count = 0 THEN 'missing' WHEN id_count < 0.9 * expected_count THEN 'short'
                   ELSE 'ok' END AS verdict
    FROM expected"""


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column per ingestion date: null, distinct and blank counts, and maximum length."""
    history = open_history(spark, data_dir)
    return union_per_table(spark, lambda name: column_profile(history(name)))


def _column_profile_sql(table: str, column: str, is_string: bool) -> str:
    blank_count_sql = (
        f"count(*) FILTER (regexp_full_match({column}, ' *'))" if is_string else "NULL"
    )
    max_length_sql = f"max(length({column}))" if is_string else "NULL"
    return f"""
        SELECT '{table}' AS table_name, ingestion_date, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               ({blank_count_sql})::BIGINT AS blank_count, {max_length_sql}::INT AS max_length
        FROM bronze_{table} GROUP BY ingestion_date"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(table, field.name, field.dataType.typeName() == "string")
    for table, schema in SCHEMAS.items()
    for field in schema
)


def bronze_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids with conflicting rows at their latest timestamp, where the tie-breaker picks the Silver record."""
    history = open_history(spark, data_dir)
    return union_per_table(
        spark, lambda name: tie_conflicts(history(name), PRIMARY_KEYS[name])
    )


TIE_CONFLICTS_SQL = "SELECT * FROM " + union_per_table_sql(lambda table: f"""
    SELECT {PRIMARY_KEYS[table]} AS record_id, ingestion_timestamp, count(*) AS tied_rows,
           count(DISTINCT ({source_column_list(table)})) AS variant_count
    FROM (SELECT * FROM bronze_{table} WHERE {PRIMARY_KEYS[table]} IS NOT NULL
          QUALIFY rank() OVER (PARTITION BY {PRIMARY_KEYS[table]} ORDER BY ingestion_timestamp DESC NULLS LAST) = 1)
    GROUP BY ALL HAVING variant_count > 1""")


def source_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that are new, changed or deleted at the source compared with Silver."""

    def diff_table(name: str) -> DataFrame:
        source_df = open_source(spark, data_dir)(name)
        key = PRIMARY_KEYS[name]
        silver_df = get_current_values(
            open_history(spark, data_dir)(name), key, source_df.drop(key).columns
        )
        return diff_against_source(source_df, silver_df, key)

    return union_per_table(spark, diff_table)


SOURCE_DIFFERENCES_SQL = "SELECT * FROM " + union_per_table_sql(
    lambda table: differences_sql(
        table, f"src_{table}", current_sql(table), "only_source", "only_silver"
    )
)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and product ids that are referenced by current orders but missing from Silver."""
    orders, customers, products = read_history_tables(
        spark, data_dir, "orders", "customers", "products"
    )
    current_orders = get_current_values(
        orders, "order_id", ["customer_id", "product_id", "total_amount"]
    )
    # Every ingested id has a current row, so customer and product ids can be read directly from Bronze.
    return find_missing_references(current_orders, customers, products)


MISSING_REFERENCES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS reference, {name}_id AS missing_id, count(order_id) AS order_count,
           sum(total_amount)::DECIMAL(22,2) AS amount_sum
    FROM {current_sql("orders")} o ANTI JOIN {current_sql(name + "s")} known USING ({name}_id)
    GROUP BY {name}_id""" for name in ("customer", "product"))


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source orders, split them into accepted and quarantine tables, and read both back."""
    accepted_table = VersionedTable(spark, create_scratch_folder(spark, "accepted"))
    quarantine_table = VersionedTable(spark, create_scratch_folder(spark, "quarantine"))
    source_tables = read_source_tables(
        spark, data_dir, "orders", "customers", "products"
    )
    quarantine_orders(
        *source_tables, EXPORT_RUN.run_time, accepted_table, quarantine_table
    )
    return union_all(
        table.read().withColumn("accepted", F.lit(table is accepted_table))
        for table in (accepted_table, quarantine_table)
    )


RULE_VIOLATIONS_SQL = """
    SELECT * EXCLUDE (broken), broken = '' AS accepted, nullif(broken, '') AS reasons
    FROM (
        SELECT *, concat_ws(',',
            if(customer_id IN (SELECT customer_id FROM src_customers), NULL, 'customer'),
            if(product_id IN (SELECT product_id FROM src_products), NULL, 'product'),
            if(quantity BETWEEN 1 AND 5, NULL, 'quantity'),
            if(total_amount > 0, NULL, 'amount'),
            if(status IN ('completed', 'pending', 'cancelled', 'refunded'), NULL, 'status'),
            if(order_date BETWEEN TIMESTAMP '2025-02-01' AND TIMESTAMP '2026-02-01', NULL, 'date')) AS broken
        FROM src_orders)"""


def order_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total does not equal the quantity times any current or historical price of the product."""
    orders, products = read_source_tables(spark, data_dir, "orders", "products")
    return find_amount_mismatches(
        orders, union_all([products, open_history(spark, data_dir)("products")])
    )


AMOUNT_MISMATCHES_SQL = """
    WITH prices AS (
        SELECT product_id, price FROM src_products UNION SELECT product_id, price FROM bronze_products)
    SELECT *, (total_amount - expected_amount)::DECIMAL(22,2) AS difference
    FROM (
        SELECT order_id, product_id, quantity, total_amount,
               (price::DECIMAL(22,2) * quantity)::DECIMAL(22,2) AS expected_amount
        FROM src_orders JOIN prices USING (product_id)
        WHERE total_amount - expected_amount IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY abs(total_amount - expected_amount), expected_amount) = 1)
    WHERE total_amount <> expected_amount"""


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate orders that were resubmitted within one minute under a different id."""
    return find_duplicate_orders(open_source(spark, data_dir)("orders"))


DUPLICATE_ORDERS_SQL = """
    WITH marked AS (
        SELECT *, coalesce(order_date <= lag(order_date) OVER alike + INTERVAL 60 SECOND, false) AS resent
        FROM src_orders
        WHERE COLUMNS(['customer_id', 'product_id', 'quantity', 'total_amount', 'order_date']) IS NOT NULL
        WINDOW alike AS (
            PARTITION BY customer_id, product_id, quantity, total_amount ORDER BY order_date, order_id))
    SELECT order_id, last_value(if(resent, NULL, order_id) IGNORE NULLS) OVER alike AS original_order_id,
           customer_id, product_id, total_amount, order_date
    FROM marked
    WINDOW alike AS (
        PARTITION BY customer_id, product_id, quantity, total_amount ORDER BY order_date, order_id)
    QUALIFY resent"""


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spelling variant of a country, status or category, with its frequency and canonical form."""
    return all_spellings(open_source(spark, data_dir))


SPELLINGS_SQL = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, * FROM {spellings_sql(table, column)}"
    for table, column in LABEL_COLUMNS.items()
)
