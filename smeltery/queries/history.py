"""Change tracking and point-in-time queries over the Bronze history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.concurrency import map_concurrently
from smeltery.functions.money import money_sum
from smeltery.history.deletions import deleted_ids
from smeltery.history.orders import (
    late_orders,
    join_prices_as_of,
    revenue_restatements,
    status_transitions,
)
from smeltery.history.states import build_change_feed, build_scd2_history
from smeltery.operators.ranking import with_dense_rank
from smeltery.plans.silver import get_current_values
from smeltery.queries.export import (
    open_history,
    read_history_tables,
    union_per_table,
    open_source,
)
from smeltery.queries.sql import (
    current_sql,
    customer_ranking_sql,
    daily_states_sql,
    union_per_table_sql,
)
from smeltery.reports.customers import rank_movement
from smeltery.shop import PRIMARY_KEYS
from smeltery.stamps import ingested_before


def order_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order inserts, updates and deletes between consecutive ingestion dates."""
    return build_change_feed(open_history(spark, data_dir)("orders"), "order_id")


CHANGE_FEED_SQL = f"""
    WITH states AS (
        SELECT order_id, ingestion_date, dense_rank() OVER (ORDER BY ingestion_date) AS landing,
               struct_pack(customer_id, product_id, quantity, total_amount, status, order_date) AS state
        FROM {daily_states_sql("orders")}),
    changes AS (
        SELECT coalesce(b.order_id, a.order_id) AS order_id, coalesce(b.landing, a.landing + 1) AS landing,
               CASE WHEN a.order_id IS NULL THEN 'insert' WHEN b.order_id IS NULL THEN 'delete'
                    ELSE 'update' END AS change_type,
               coalesce(b.state, a.state) AS state
        FROM states a FULL JOIN states b ON a.order_id = b.order_id AND a.landing + 1 = b.landing
        WHERE a.state IS DISTINCT FROM b.state)
    SELECT order_id, ingestion_date AS change_date, change_type, state.*
    FROM changes JOIN (SELECT DISTINCT landing, ingestion_date FROM states) USING (landing)"""


def customer_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history, with the validity period of each version."""
    return build_scd2_history(open_history(spark, data_dir)("customers"), "customer_id")


CUSTOMER_VERSIONS_SQL = f"""
    SELECT customer_id, row_number() OVER by_day::INT AS version_no, first_name, last_name, email, country,
           ingestion_date AS valid_from, lead(ingestion_date) OVER by_day AS valid_to,
           lead(ingestion_date) OVER by_day IS NULL AS is_current
    FROM (SELECT * FROM {daily_states_sql("customers")}
          QUALIFY [first_name, last_name, email, country] IS DISTINCT FROM
              lag([first_name, last_name, email, country])
              OVER (PARTITION BY customer_id ORDER BY ingestion_date))
    WINDOW by_day AS (PARTITION BY customer_id ORDER BY ingestion_date)"""


def orders_priced_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its product's latest ingested price and category as of the order date."""
    return join_prices_as_of(
        open_source(spark, data_dir)("orders"),
        open_history(spark, data_dir)("products"),
    )


PRICED_ORDERS_SQL = f"""
    SELECT order_id, o.product_id, order_date, total_amount, ingestion_date AS price_date, price, category,
           (price::DECIMAL(22,2) * quantity)::DECIMAL(22,2) AS list_amount
    FROM src_orders o LEFT JOIN {daily_states_sql("products")} p
        ON o.product_id = p.product_id AND ingestion_date <= order_date::DATE
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1"""


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order status transitions by previous and new status."""
    return status_transitions(open_history(spark, data_dir)("orders"))


STATUS_TRANSITIONS_SQL = f"""
    WITH states AS (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date) AS step
        FROM {daily_states_sql("orders")})
    SELECT a.status AS from_status, b.status AS to_status, count(*) AS transition_count,
           count(DISTINCT a.order_id) AS order_count, sum(b.total_amount)::DECIMAL(22,2) AS amount_sum,
           avg(b.ingestion_date - a.ingestion_date) AS avg_days
    FROM states a JOIN states b ON a.order_id = b.order_id AND a.step + 1 = b.step
    WHERE a.status IS DISTINCT FROM b.status GROUP BY ALL"""


def late_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving (backdated) orders that earlier runs should have ingested."""
    return late_orders(open_history(spark, data_dir)("orders"))


LATE_ORDERS_SQL = """
    WITH landings AS (
        SELECT order_id, ingestion_date, min(order_date) AS order_date
        FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY order_id, ingestion_date),
    firsts AS (
        SELECT order_id, order_date, ingestion_date AS first_landed FROM landings
        QUALIFY ingestion_date = min(ingestion_date) OVER (PARTITION BY order_id))
    SELECT order_id, order_date, first_landed, count(*)::INT AS missed_landings,
           (first_landed - order_date::DATE)::INT AS lag_days
    FROM firsts JOIN (SELECT DISTINCT ingestion_date FROM landings)
        ON ingestion_date > order_date::DATE AND ingestion_date < first_landed
    GROUP BY order_id, order_date, first_landed"""


def customer_rank_movement(
    spark: SparkSession, data_dir: str, since: date = date(2026, 1, 1)
) -> DataFrame:
    """Return changes in spend rank since the given date, including customers who entered or left the ranking."""
    orders, customers = read_history_tables(spark, data_dir, "orders", "customers")

    def rank_customers(ingestion_filter: Column) -> DataFrame:
        current_orders = get_current_values(
            orders.filter(ingestion_filter), "order_id", ["customer_id", "total_amount"]
        )
        totals = current_orders.groupBy("customer_id").agg(
            money_sum("total_amount").alias("total_spent")
        )
        customer_ids = (
            customers.filter(ingestion_filter).select("customer_id").distinct()
        )
        return with_dense_rank(totals.join(customer_ids, "customer_id"), "total_spent")

    return rank_movement(
        *map_concurrently(spark, rank_customers, [ingested_before(since), F.lit(True)])
    )


def _ranking_sql(ingestion_filter: str) -> str:
    return customer_ranking_sql(
        current_sql("orders", ingestion_filter),
        current_sql("customers", ingestion_filter),
    )


RANK_MOVEMENT_SQL = f"""
    SELECT customer_id, a.total_spent AS old_spent, a.rank AS old_rank,
           b.total_spent AS new_spent, b.rank AS new_rank, a.rank - b.rank AS rank_change
    FROM {_ranking_sql("ingestion_date < '2026-01-01'")} a
    FULL JOIN {_ranking_sql("true")} b USING (customer_id)"""


def bronze_deleted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer source deletes by finding ids that are missing from at least the last two complete snapshots."""
    history = open_history(spark, data_dir)
    return union_per_table(
        spark, lambda name: deleted_ids(history(name), PRIMARY_KEYS[name])
    )


DELETED_IDS_SQL = "SELECT * FROM " + union_per_table_sql(lambda table: f"""
    SELECT record_id, last_landed, min(ingestion_date) AS missing_since, count(*)::INT AS missed_landings
    FROM (SELECT {PRIMARY_KEYS[table]} AS record_id, max(ingestion_date) AS last_landed FROM bronze_{table} GROUP BY ALL)
    JOIN (SELECT ingestion_date, count(DISTINCT {PRIMARY_KEYS[table]}) AS ids FROM bronze_{table} GROUP BY ingestion_date
          QUALIFY ids >= 0.9 * max(ids) OVER (ORDER BY ingestion_date))
        ON ingestion_date > last_landed
    WHERE record_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2""")


def monthly_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restatements of monthly completed-order revenue caused by data ingested after month end."""
    return revenue_restatements(open_history(spark, data_dir)("orders"))


RESTATEMENTS_SQL = f"""
    WITH days AS (SELECT DISTINCT ingestion_date AS as_of_date FROM bronze_orders),
    known AS (SELECT * FROM days JOIN bronze_orders ON ingestion_date <= as_of_date),
    figures AS (
        SELECT date_trunc('month', order_date)::DATE AS order_month, as_of_date,
               count(order_id) AS orders, coalesce(sum(total_amount), 0) AS revenue
        FROM (SELECT * FROM {current_sql("orders", landed="known", per="as_of_date, order_id")}
              WHERE status = 'completed'
              UNION ALL BY NAME SELECT as_of_date, order_date FROM known)
        GROUP BY ALL)
    SELECT order_month, as_of_date AS ingestion_date, orders - lag(orders, 1, 0) OVER by_day AS order_change,
           revenue - lag(revenue, 1, 0) OVER by_day AS revenue_change, revenue AS restated_revenue,
           orders = sum(orders) OVER by_day AS is_first_load
    FROM figures WINDOW by_day AS (PARTITION BY order_month ORDER BY as_of_date)
    QUALIFY as_of_date > last_day(order_month) AND (order_change <> 0 OR revenue_change <> 0)"""
