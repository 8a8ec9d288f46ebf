"""Synthetic load-test data based on a real product catalog."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.queries.export import EXPORT_RUN, read_source_tables
from smeltery.sources.synthetic import synthetic_orders


def generated_orders(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate synthetic orders from real customers, products and prices, matching the source order count."""
    orders, customers, products = read_source_tables(
        spark, data_dir, "orders", "customers", "products"
    )
    return synthetic_orders(
        customers, products, orders.count(), EXPORT_RUN.run_time, seed
    )
