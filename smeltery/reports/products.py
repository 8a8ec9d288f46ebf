"""Product reports: top sellers and purchase sequences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.money import money_sum, ratio
from smeltery.operators.graphs import page_rank
from smeltery.operators.ranking import filter_top_ranks
from smeltery.operators.sequences import with_lag_columns
from smeltery.plans.marts import completed
from smeltery.sources.scratch import materialize


def top_products_by_category(
    orders: DataFrame, products: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Return each category's top products by completed-order revenue, with their share of the category total."""
    sales = (
        completed(orders)
        .groupBy("product_id")
        .agg(
            money_sum("total_amount").alias("total_revenue"),
            F.sum("quantity").alias("units"),
            F.count("*").alias("order_count"),
        )
    )
    product_sales = materialize(
        products.select("product_id", "name", "category").join(sales, "product_id"),
        "sold",
    )
    category_totals = product_sales.groupBy(F.col("category").alias("whole_of")).agg(
        F.sum("total_revenue").alias("whole")
    )
    return (
        filter_top_ranks(product_sales, "total_revenue", max_rank, by=["category"])
        .join(category_totals, F.col("category").eqNullSafe(F.col("whole_of")))
        .select(
            *product_sales.columns,
            "rank",
            ratio(F.col("total_revenue"), F.col("whole")).alias("revenue_share")
        )
    )


def purchase_transitions(orders: DataFrame) -> DataFrame:
    """Return a (customer, product, next product) row for each pair of consecutive orders for different products."""
    valid_orders = orders.select(
        "customer_id", "order_date", "order_id", "product_id"
    ).dropna(subset=["customer_id", "order_date", "product_id"])
    return (
        with_lag_columns(
            valid_orders, ["customer_id"], ["order_date", "order_id"], ["product_id"]
        )
        .filter("previous_product_id <> product_id")
        .select("customer_id", "previous_product_id", "product_id")
        .toDF("customer_id", "product_id", "next_product_id")
    )


def next_purchases(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """For each product, return the `top_n` products that its buyers most often order next."""
    transition_counts = (
        purchase_transitions(orders)
        .groupBy("product_id", "next_product_id")
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )
    rank_window = Window.partitionBy("product_id").orderBy(
        F.desc("step_count"), "next_product_id"
    )
    return (
        transition_counts.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "product_id", "position", "next_product_id", "step_count", "customer_count"
        )
    )


def product_pagerank(
    orders: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score products with PageRank over the purchase transition graph, weighting edges by transition count."""
    edges = (
        purchase_transitions(orders).groupBy("product_id", "next_product_id").count()
    )
    return page_rank(
        edges.toDF("source", "target", "weight"), iterations, damping
    ).toDF("product_id", "score")
