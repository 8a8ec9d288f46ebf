"""Transformations that build the three Gold marts from tables with one row per id.

Each mart pre-aggregates orders before joining. Partial aggregation runs before the shuffle, so hot keys
such as the guest account or a best-selling product don't cause skew. The `..._from_totals` functions
let incremental jobs build a mart from stored totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.money import money_mean, money_sum, percentage
from smeltery.functions.text import full_name
from smeltery.operators.bounded import run_with_bounded_shuffles
from smeltery.operators.ranking import with_dense_rank
from smeltery.shop import COMPLETED


def completed(orders: DataFrame) -> DataFrame:
    """Filter to completed orders, which count as revenue. The status must match exactly."""
    return orders.filter(F.col("status") == COMPLETED)


def order_totals(orders: DataFrame, *by: Column | str) -> DataFrame:
    """Compute `order_count` (non-null ids), `amount_count` and `amount_sum` (non-null amounts) per group."""
    return orders.groupBy(*by).agg(
        F.count("order_id").alias("order_count"),
        F.count("total_amount").alias("amount_count"),
        money_sum("total_amount").alias("amount_sum"),
    )


def roll_up_totals(totals: DataFrame, *by: Column | str) -> DataFrame:
    """Roll up `order_totals` to a coarser grain."""
    return totals.groupBy(*by).agg(
        F.sum("order_count").alias("order_count"),
        F.sum("amount_count").alias("amount_count"),
        money_sum("amount_sum").alias("amount_sum"),
    )


def totals_by_category(
    product_totals: DataFrame, products: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Roll up product totals by category and any `by` columns. Unknown products are dropped."""
    joined = product_totals.join(
        products.select("product_id", "category"), "product_id"
    )
    return roll_up_totals(joined, *by, "category")


def to_revenue_metrics(totals: DataFrame) -> DataFrame:
    """Convert totals to `total_revenue`, `order_count` and `avg_order_value`."""
    return totals.select(
        *totals.drop("order_count", "amount_count", "amount_sum").columns,
        F.col("amount_sum").alias("total_revenue"),
        "order_count",
        money_mean("amount_sum", "amount_count").alias("avg_order_value"),
    )


def category_revenue(
    orders: DataFrame, products: DataFrame, status: str = COMPLETED
) -> DataFrame:
    """Compute revenue, order count and average order value per category for orders with the given status."""

    def compute_revenue(orders_df: DataFrame, products_df: DataFrame) -> DataFrame:
        totals = order_totals(orders_df.filter(F.col("status") == status), "product_id")
        return category_revenue_from_totals(totals, products_df)

    return run_with_bounded_shuffles(compute_revenue, orders, products)


def category_revenue_from_totals(
    product_totals: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute `category_revenue` from per-product `order_totals` already filtered by status."""
    return to_revenue_metrics(totals_by_category(product_totals, products))


def status_summary(orders: DataFrame) -> DataFrame:
    """Compute order count, revenue and percentage of all orders per status."""
    return status_summary_from_totals(order_totals(orders, "status"))


def status_summary_from_totals(status_totals: DataFrame) -> DataFrame:
    """Compute `status_summary` from per-status `order_totals`."""
    # An unpartitioned window is safe here because there is only one row per status.
    total_order_count = F.sum("order_count").over(Window.partitionBy())
    return status_totals.select(
        "status",
        "order_count",
        F.col("amount_sum").alias("total_revenue"),
        percentage(F.col("order_count"), total_order_count).alias("pct_of_total"),
    )


def customer_ranking(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return every known customer who has orders, with a dense `rank` by lifetime spend."""
    return with_dense_rank(customer_spend(orders, customers), "total_spent")


def customer_spend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's name, country, spend and order count, including cancelled and refunded orders."""

    def compute_spend(orders_df: DataFrame, customers_df: DataFrame) -> DataFrame:
        return customer_spend_from_totals(
            order_totals(orders_df, "customer_id"), customers_df
        )

    return run_with_bounded_shuffles(compute_spend, orders, customers)


def customer_spend_from_totals(
    customer_totals: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute `customer_spend` from per-customer `order_totals`. Unknown customers are dropped."""
    customer_dim = customers.select(
        "customer_id", full_name().alias("full_name"), "country"
    )
    return customer_totals.join(customer_dim, "customer_id").select(
        *customer_dim.columns, F.col("amount_sum").alias("total_spent"), "order_count"
    )
