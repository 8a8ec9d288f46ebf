"""The order-level fact table, for drill-downs and ad hoc queries that the marts don't cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.text import full_name
from smeltery.functions.times import truncate_to_month
from smeltery.operators.bounded import plan_shuffle_partitions
from smeltery.operators.joins import join_dimension
from smeltery.plans.gold import open_gold_table, open_silver
from smeltery.plans.metrics import TableCount, report
from smeltery.stamps import source_columns
from smeltery.validation import require_settings

ORDER_FACTS = "order_facts"


def order_facts(
    orders_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Enrich each order with its month and its customer and product attributes.

    All orders are kept, so counts and sums reconcile with Silver. `customer_known` and `product_known` distinguish an
    unmatched foreign key from a match with null attributes. Shuffle joins use `num_partitions`, if given.
    """
    orders_df = orders_df.select(
        *source_columns(orders_df), truncate_to_month("order_date").alias("order_month")
    )
    match_flag = F.lit(True)
    customer_dim_df = customers_df.select(
        "customer_id",
        match_flag.alias("customer_known"),
        full_name().alias("full_name"),
        "country",
    )
    product_dim_df = products_df.select(
        "product_id",
        match_flag.alias("product_known"),
        F.col("name").alias("product_name"),
        "category",
        "price",
    )
    with_customers_df = join_dimension(
        orders_df, customer_dim_df, ["customer_id"], "left", tasks=num_partitions
    )
    joined_df = join_dimension(
        with_customers_df,
        product_dim_df,
        ["product_id"],
        "left",
        like=orders_df,
        tasks=num_partitions,
    )
    facts_df = joined_df.select(
        *orders_df.columns, *customer_dim_df.columns[1:], *product_dim_df.columns[1:]
    )
    return facts_df.fillna(False, ["customer_known", "product_known"])


def build_order_facts(
    spark: SparkSession, silver: str, gold: str, file_format: str | None = None
) -> TableCount:
    """Publish a new version of the Gold `order_facts` table from the latest Silver versions."""
    require_settings(silver=silver, gold=gold)
    inputs = open_silver(spark, silver, file_format)
    num_partitions = plan_shuffle_partitions(spark, max(inputs.sizes.values()))
    facts_df = order_facts(
        *map(inputs.tables.get, ("orders", "customers", "products")), num_partitions
    )
    version = open_gold_table(spark, gold, ORDER_FACTS, file_format).publish(
        facts_df, {"silver_versions": inputs.versions}
    )
    return report("gold", ORDER_FACTS, inputs.sizes["orders"], version.rows)
