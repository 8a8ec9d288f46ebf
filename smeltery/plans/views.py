"""Spark SQL temporary views over the Silver, Gold and metrics tables."""

from pyspark.sql import SparkSession

from smeltery.plans.daily import LayerPaths
from smeltery.plans.gold import open_gold_table
from smeltery.plans.silver import open_silver_table
from smeltery.shop import PRIMARY_KEYS
from smeltery.sources.storage import Location
from smeltery.sources.versioned import VersionedTable

METRICS_TABLE = "metrics"


def open_table(spark: SparkSession, layers: LayerPaths, name: str) -> VersionedTable:
    """Open a Silver, metrics or Gold table by name."""
    if name in PRIMARY_KEYS:
        return open_silver_table(spark, layers.silver, name)
    if name == METRICS_TABLE:
        return VersionedTable(spark, layers.metrics)
    return open_gold_table(spark, layers.gold, name)


def create_views(spark: SparkSession, layers: LayerPaths) -> None:
    """Give the session a temporary view of the latest version of every stored table, under the table's name."""
    for name in (*PRIMARY_KEYS, METRICS_TABLE, *Location(spark, layers.gold).find("*")):
        table = open_table(spark, layers, name)
        if table.latest():
            table.read().createOrReplaceTempView(name)
