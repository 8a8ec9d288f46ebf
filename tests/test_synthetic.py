from datetime import datetime

import pytest

from smeltery.quality.orders import with_rule_violations
from smeltery.queries.export import read_source_tables
from smeltery.queries.synthetic import generated_orders
from smeltery.shop import CATEGORIES, SCHEMAS, STATUSES
from smeltery.sources.synthetic import (
    synthetic_customers,
    synthetic_orders,
    synthetic_products,
)
from tests.support import rows, connect_duckdb

NOW = datetime(2026, 2, 1)


def test_synthetic_tables_match_schemas_and_cover_value_ranges(spark):
    customers = synthetic_customers(spark, 40)
    products = synthetic_products(spark, 60)
    orders = synthetic_orders(customers, products, 2000, NOW)
    for name, df in {
        "customers": customers,
        "products": products,
        "orders": orders,
    }.items():
        assert df.schema.simpleString() == SCHEMAS[name].simpleString()
    assert customers.dropna().select("email").distinct().count() == 40
    assert (
        products.where(
            "price BETWEEN 5 AND 500 AND name RLIKE '^[A-Z][a-z]+ [A-Z][a-z]+$'"
        ).count()
        == 60
    )
    assert {row.category for row in products.collect()} == set(CATEGORIES)

    validated = with_rule_violations(orders, customers, products, NOW).toPandas()
    assert validated.reasons.isna().all() and set(validated.status) == set(STATUSES)
    assert validated[
        ["order_id", "customer_id", "product_id", "quantity"]
    ].nunique().tolist() == [2000, 40, 60, 5]


def test_rows_depend_on_seed_not_partitioning(spark, odd_export):
    customers, products = read_source_tables(spark, odd_export, "customers", "products")
    orders = rows(synthetic_orders(customers, products, 100, NOW, seed=1))
    assert (
        rows(
            synthetic_orders(
                customers.repartition(3), products.repartition(5), 100, NOW, seed=1
            )
        )
        == orders
    )
    assert rows(synthetic_orders(customers, products, 100, NOW, seed=2)) != orders


def test_generated_orders_use_source_ids_and_prices(spark, small_export):
    sql = """
        SELECT count(*), (SELECT count(*) FROM src_orders)
        FROM invented JOIN src_customers USING (customer_id) JOIN src_products USING (product_id)
        WHERE total_amount IS NOT DISTINCT FROM price * quantity"""
    actual, expected = (
        connect_duckdb(small_export, invented=generated_orders(spark, small_export))
        .execute(sql)
        .fetchone()
    )
    assert actual == expected


def test_synthetic_orders_require_at_least_one_customer(spark):
    with pytest.raises(ValueError, match="at least one customer"):
        synthetic_orders(
            synthetic_customers(spark, 0), synthetic_products(spark, 1), 1, NOW
        )
