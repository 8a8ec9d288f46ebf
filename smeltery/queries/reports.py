"""Reports on revenue, customers and products."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.unions import union_all
from smeltery.queries.export import (
    EXPORT_RUN,
    open_history,
    open_source,
    read_source_tables,
)
from smeltery.queries.sql import (
    category_revenue_sql,
    customer_ranking_sql,
    spellings_sql,
)
from smeltery.reports.customers import (
    cohort_retention,
    top_customers_by_country,
    rfm_scores,
    spend_concentration,
)
from smeltery.reports.identity import identity_clusters
from smeltery.reports.products import (
    top_products_by_category,
    product_pagerank,
    next_purchases,
)
from smeltery.reports.revenue import (
    standardized_revenue,
    monthly_revenue,
    sales_cube,
    trailing_revenue,
)


def conformed_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category after standardizing status and category labels."""
    return standardized_revenue(
        *read_source_tables(spark, data_dir, "orders", "products")
    )


def _standardize_labels_sql(table: str, column: str) -> str:
    return f"""(
        SELECT t.* REPLACE (standard AS {column})
        FROM src_{table} t LEFT JOIN {spellings_sql(table, column)} ON {column} = spelling)"""


STANDARDIZED_REVENUE_SQL = "SELECT * FROM " + category_revenue_sql(
    _standardize_labels_sql("orders", "status"),
    _standardize_labels_sql("products", "category"),
)


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed-order revenue per category and month, with month-over-month growth."""
    return monthly_revenue(*read_source_tables(spark, data_dir, "orders", "products"))


MONTHLY_REVENUE_SQL = """
    WITH months AS (
        SELECT category, date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
               sum(total_amount)::DECIMAL(22,2) AS total_revenue
        FROM src_orders JOIN src_products USING (product_id)
        WHERE status = 'completed' AND order_date IS NOT NULL GROUP BY ALL)
    SELECT m.*, p.total_revenue AS previous_revenue,
           (m.total_revenue - p.total_revenue) / nullif(p.total_revenue, 0) AS growth
    FROM months m LEFT JOIN months p
        ON m.category IS NOT DISTINCT FROM p.category AND p.order_month + INTERVAL 1 MONTH = m.order_month"""


def daily_revenue_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily completed-order revenue, with trailing 7-day revenue and 28-day distinct buyers."""
    return trailing_revenue(open_source(spark, data_dir)("orders"))


TRAILING_REVENUE_SQL = """
    WITH sales AS (
        SELECT *, order_date::DATE AS sold_on FROM src_orders
        WHERE status = 'completed' AND order_date IS NOT NULL)
    SELECT order_day, count(*) FILTER (sold_on = order_day) AS order_count,
           (sum(total_amount) FILTER (sold_on = order_day))::DECIMAL(22,2) AS total_revenue,
           (sum(total_amount) FILTER (sold_on > order_day - 7))::DECIMAL(22,2) AS revenue_7d,
           count(DISTINCT customer_id) AS buyers_28d
    FROM (SELECT DISTINCT sold_on AS order_day FROM sales)
    JOIN sales ON sold_on BETWEEN order_day - 27 AND order_day
    GROUP BY order_day"""


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by country, category and status, with all subtotals."""
    return sales_cube(
        *read_source_tables(spark, data_dir, "orders", "customers", "products")
    )


SALES_CUBE_SQL = """
    SELECT country, category, status, grouping(country) = 1 AS all_countries,
           grouping(category) = 1 AS all_categories, grouping(status) = 1 AS all_statuses,
           count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
           sum(total_amount)::DECIMAL(22,2) AS total_revenue
    FROM src_orders JOIN src_customers USING (customer_id) JOIN src_products USING (product_id)
    GROUP BY CUBE (country, category, status) HAVING count(*) > 0"""


def top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in each country's top ten ranks by spend."""
    return top_customers_by_country(
        *read_source_tables(spark, data_dir, "orders", "customers")
    )


TOP_CUSTOMERS_BY_COUNTRY_SQL = f"""
    SELECT * FROM {customer_ranking_sql("src_orders", "src_customers", within="PARTITION BY country")}
    WHERE rank <= 10"""


def customer_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of customers and of total spend at or above each customer's spend."""
    return spend_concentration(
        *read_source_tables(spark, data_dir, "orders", "customers")
    )


SPEND_CONCENTRATION_SQL = """
    SELECT *, count(*) OVER down AS customers_at_or_above,
           sum(total_spent) OVER down::DECIMAL(22,2) AS cumulative_spent,
           cume_dist() OVER down AS customer_share,
           sum(total_spent) OVER down / sum(total_spent) OVER () AS spend_share
    FROM (SELECT customer_id, sum(total_amount)::DECIMAL(22,2) AS total_spent
          FROM src_orders JOIN src_customers USING (customer_id) GROUP BY ALL HAVING total_spent > 0)
    WINDOW down AS (ORDER BY total_spent DESC)"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-by-month customer retention for each monthly cohort."""
    return cohort_retention(open_source(spark, data_dir)("orders"))


COHORT_RETENTION_SQL = """
    WITH sales AS (
        SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
        FROM src_orders WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
    cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, order_date::DATE)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, cohort_size,
           count(DISTINCT customer_id) / cohort_size AS retention,
           sum(total_amount)::DECIMAL(22,2) AS total_revenue
    FROM sales JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores, from 1 to 5."""
    return rfm_scores(open_source(spark, data_dir)("orders"), EXPORT_RUN.day)


RFM_SCORES_SQL = """
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
    FROM (SELECT customer_id, (DATE '2026-02-01' - max(order_date)::DATE)::INT AS recency_days,
                 count(*) AS frequency, sum(total_amount)::DECIMAL(22,2) AS monetary
          FROM src_orders
          WHERE status = 'completed' AND customer_id IS NOT NULL AND total_amount IS NOT NULL
            AND order_date < TIMESTAMP '2026-02-01'
          GROUP BY customer_id)"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in each category's top ten ranks by revenue."""
    return top_products_by_category(
        *read_source_tables(spark, data_dir, "orders", "products")
    )


TOP_PRODUCTS_BY_CATEGORY_SQL = """
    SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST)::INT AS rank,
           total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY category), 0) AS revenue_share
    FROM (SELECT product_id, name, category, sum(total_amount)::DECIMAL(22,2) AS total_revenue,
                 sum(quantity)::BIGINT AS units, count(*) AS order_count
          FROM src_orders JOIN src_products USING (product_id) WHERE status = 'completed' GROUP BY ALL)
    QUALIFY rank <= 10"""


def products_bought_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often ordered next after each product."""
    return next_purchases(open_source(spark, data_dir)("orders"))


_PURCHASE_TRANSITIONS_SQL = """(
    SELECT customer_id, product_id,
           lead(product_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS next_product_id
    FROM src_orders WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY next_product_id <> product_id)"""

NEXT_PURCHASES_SQL = f"""
    SELECT product_id,
           row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, next_product_id)::INT AS position,
           next_product_id, count(*) AS step_count, count(DISTINCT customer_id) AS customer_count
    FROM {_PURCHASE_TRANSITIONS_SQL} GROUP BY product_id, next_product_id QUALIFY position <= 5"""


def product_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank score in the purchase transition graph."""
    return product_pagerank(open_source(spark, data_dir)("orders"))


_PAGERANK_ITERATIONS_SQL = ", ".join(
    f"""scores{iteration + 1} AS MATERIALIZED (
        SELECT product_id, (0.15 + 0.85 * (SELECT coalesce(sum(score), 0) FROM scores{iteration}
                                           ANTI JOIN steps USING (product_id))) / count(*) OVER ()
                           + 0.85 * coalesce(received, 0) AS score
        FROM scores0 LEFT JOIN (
            SELECT next_product_id AS product_id, sum(score / outgoing) AS received
            FROM steps JOIN scores{iteration} USING (product_id) GROUP BY next_product_id) USING (product_id))"""
    for iteration in range(10)
)

PRODUCT_PAGERANK_SQL = f"""
    WITH steps AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS outgoing FROM {_PURCHASE_TRANSITIONS_SQL}),
    scores0 AS MATERIALIZED (
        SELECT product_id, 1 / count(*) OVER () AS score
        FROM (SELECT product_id FROM steps UNION SELECT next_product_id FROM steps)),
    {_PAGERANK_ITERATIONS_SQL}
    SELECT * FROM scores10"""


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer accounts linked by any shared email address, current or historical."""
    tables = [
        open_history(spark, data_dir)("customers"),
        open_source(spark, data_dir)("customers"),
    ]
    return identity_clusters(union_all(tables))


IDENTITY_CLUSTERS_SQL = """
    WITH RECURSIVE held AS (
        SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
        FROM (SELECT * FROM bronze_customers UNION ALL BY NAME SELECT * FROM src_customers)
        WHERE customer_id IS NOT NULL),
    links AS (
        SELECT a.customer_id AS near, b.customer_id AS far FROM held a JOIN held b USING (address)
        WHERE contains(address, '@') AND address <> 'no-address@shop.example'),
    reach(customer_id, reached) AS (
        SELECT customer_id, customer_id FROM held
        UNION SELECT customer_id, far FROM reach JOIN links ON reached = near)
    SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY customer_id"""
