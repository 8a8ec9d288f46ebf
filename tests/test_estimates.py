"""Compare approximate results with exact results from DuckDB. Each query returns the rows outside the error bounds."""

import pytest

from smeltery.queries import estimates
from smeltery.reports.estimates import frequent_values
from smeltery.shop import PRIMARY_KEYS
from tests.support import connect_duckdb


@pytest.fixture(params=["large_export", "odd_export", "empty_export"])
def export(request):
    return request.getfixturevalue(request.param)


def assert_no_rows(export, result_df, sql):
    assert connect_duckdb(export, result=result_df).execute(sql).fetchall() == []


def test_distinct_buyers(spark, export):
    sql = """
        FROM result r FULL JOIN (
            SELECT category, month, count(*) AS orders, count(DISTINCT customer_id) AS buyers
            FROM (SELECT *, date_trunc('month', order_date) AS month FROM src_orders)
            JOIN src_products USING (product_id)
            WHERE status = 'completed' AND customer_id IS NOT NULL AND month IS NOT NULL
            GROUP BY category, ROLLUP (month)
        ) e ON r.category IS NOT DISTINCT FROM e.category AND order_month IS NOT DISTINCT FROM month
        WHERE order_count IS DISTINCT FROM orders OR abs(buyers_estimate - buyers) > greatest(2, 0.05 * buyers)"""
    assert_no_rows(export, estimates.approx_distinct_buyers(spark, export), sql)


def test_order_value_quantiles(spark, export):
    sql = """
        SELECT r.category, q
        FROM (SELECT *, unnest([0.5, 0.9, 0.99]) AS q, unnest([p50, p90, p99]) AS estimate FROM result) r
        FULL JOIN (SELECT category, total_amount AS amount FROM src_orders JOIN src_products USING (product_id)
                   WHERE status = 'completed' AND amount IS NOT NULL) e ON r.category IS NOT DISTINCT FROM e.category
        GROUP BY r.category, q, order_count, min_amount, max_amount
        HAVING (order_count = count(amount) AND min_amount = min(amount) AND max_amount = max(amount)
                AND bool_or(amount = estimate)
                AND count_if(amount < estimate) <= (q + 0.002) * order_count + 1
                AND count_if(amount <= estimate) >= (q - 0.002) * order_count - 1) IS NOT TRUE"""
    assert_no_rows(export, estimates.approx_order_value_quantiles(spark, export), sql)


def test_spend_percentiles(spark, export):
    sql = """
        FROM result FULL JOIN (
            SELECT customer_id, sum(total_amount) AS spent, cume_dist() OVER (ORDER BY sum(total_amount)) AS exact
            FROM src_orders JOIN src_customers USING (customer_id) WHERE total_amount IS NOT NULL GROUP BY customer_id
        ) USING (customer_id)
        QUALIFY total_spent IS DISTINCT FROM spent OR abs(spend_percentile - exact) > 0.01 + 1 / count(*) OVER ()
            OR spend_percentile < max(spend_percentile) OVER (ORDER BY spent)"""
    assert_no_rows(
        export, estimates.approx_customer_spend_percentile(spark, export), sql
    )


def test_hot_keys(spark, export):
    sql = """
        FROM result FULL JOIN (
            SELECT key_column, key_value, count(*) AS exact, (SELECT count(*) FROM bronze_orders) AS n
            FROM (UNPIVOT bronze_orders ON customer_id, product_id INTO NAME key_column VALUE key_value)
            GROUP BY key_column, key_value
        ) USING (key_column, key_value)
        WHERE if(count_estimate IS NULL, exact >= 0.002 * n,
                 (exact >= 0.001 * n AND abs(count_estimate - exact) <= 0.001 * n AND total_rows = n) IS NOT TRUE)"""
    assert_no_rows(export, estimates.approx_hot_keys(spark, export), sql)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    values_df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1002 = 1 THEN -2 WHEN id % 3 > 0 THEN id END AS value"
    )
    ((_, value, count_estimate, total_rows),) = frequent_values(
        values_df, ["value"]
    ).collect()
    assert (value, total_rows) == (-1, 400_000) and abs(count_estimate - 800) <= 400


def test_ids_seen_by_day(spark, export):
    ids_sql = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, ingestion_date AS day, {key} AS id FROM bronze_{table}"
        for table, key in PRIMARY_KEYS.items()
    )
    sql = f"""
        WITH ids AS ({ids_sql})
        FROM result FULL JOIN (
            SELECT table_name, ingestion_date, count_if(day = ingestion_date) AS landed,
                   count(DISTINCT id) FILTER (day = ingestion_date) AS that_day, count(DISTINCT id) AS so_far
            FROM (SELECT DISTINCT table_name, day AS ingestion_date FROM ids) JOIN ids USING (table_name)
            WHERE day <= ingestion_date GROUP BY table_name, ingestion_date
        ) USING (table_name, ingestion_date)
        WHERE (row_count = landed AND abs(day_ids_estimate - that_day) <= greatest(2, 0.05 * that_day)
               AND abs(total_ids_estimate - so_far) <= greatest(2, 0.05 * so_far)) IS NOT TRUE"""
    assert_no_rows(export, estimates.approx_ids_seen_by_day(spark, export), sql)
