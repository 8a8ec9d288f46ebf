"""Sketch-based approximate queries. The tests check them against exact results within the stated error bounds."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.queries.export import open_history, union_per_table, read_source_tables
from smeltery.reports import estimates
from smeltery.shop import PRIMARY_KEYS


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category and month, and per category overall, to within 5%."""
    return estimates.distinct_buyers(
        *read_source_tables(spark, data_dir, "orders", "products")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of completed order values per category, within 0.2% rank error."""
    return estimates.order_value_quantiles(
        *read_source_tables(spark, data_dir, "orders", "products")
    )


def approx_customer_spend_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's spend percentile to within one percentage point."""
    return estimates.spend_percentiles(
        *read_source_tables(spark, data_dir, "orders", "customers")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: customer and product ids with a disproportionate share of the Bronze order rows."""
    return estimates.frequent_values(
        open_history(spark, data_dir)("orders"), ["customer_id", "product_id"]
    )


def approx_ids_seen_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative counts of distinct ids ingested per table, to within 5%."""
    history = open_history(spark, data_dir)
    return union_per_table(
        spark, lambda name: estimates.ids_seen_by_day(history(name), PRIMARY_KEYS[name])
    )
