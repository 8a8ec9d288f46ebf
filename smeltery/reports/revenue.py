"""Revenue reports over time and across dimensions."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.money import MONEY_TOTAL_TYPE, money_sum, ratio
from smeltery.functions.times import truncate_to_day, truncate_to_month
from smeltery.operators.joins import join_dimension
from smeltery.operators.unions import union_all
from smeltery.plans.marts import (
    category_revenue,
    roll_up_totals,
    completed,
    order_totals,
    totals_by_category,
)
from smeltery.quality.labels import standardize_labels


def with_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product `category` to each order. Orders with no matching product are dropped."""
    return join_dimension(
        orders, products.select("product_id", "category"), ["product_id"]
    )


def standardized_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue per category after standardizing status and category labels."""
    return category_revenue(
        standardize_labels(orders, "status"), standardize_labels(products, "category")
    )


def monthly_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute completed-order revenue per category and month, with growth over the previous calendar month."""
    completed_orders = completed(orders).dropna(subset=["order_date"])
    product_totals = order_totals(
        completed_orders,
        truncate_to_month("order_date").alias("order_month"),
        "product_id",
    )
    month_window = Window.partitionBy("category").orderBy("order_month")
    has_previous_month = F.lag("order_month").over(month_window) == F.add_months(
        "order_month", -1
    )
    revenue = F.col("total_revenue")
    previous_revenue = F.col("previous_revenue")
    return (
        totals_by_category(product_totals, products, by=["order_month"])
        .select(
            "category",
            "order_month",
            "order_count",
            F.col("amount_sum").alias("total_revenue"),
        )
        .withColumn(
            "previous_revenue",
            F.when(has_previous_month, F.lag(revenue).over(month_window)),
        )
        .withColumn("growth", ratio(revenue - previous_revenue, previous_revenue))
    )


def trailing_revenue(
    orders: DataFrame, revenue_days: int = 7, buyer_days: int = 28
) -> DataFrame:
    """Compute daily completed-order revenue, with revenue and exact distinct buyers over trailing windows.

    Distinct counts are not additive across days. Instead, each purchase starts an active interval that ends when it
    leaves the window or the buyer purchases again. A running sum of +1 per start and -1 per end gives the count.
    """
    completed_orders = (
        completed(orders)
        .dropna(subset=["order_date"])
        .withColumn("order_day", truncate_to_day("order_date"))
    )
    next_order_day = F.lead("order_day").over(
        Window.partitionBy("customer_id").orderBy("order_day")
    )
    active_intervals = (
        completed_orders.select("customer_id", "order_day")
        .dropna()
        .distinct()
        .withColumn(
            "ends", F.least(next_order_day, F.date_add("order_day", buyer_days))
        )
    )
    buyer_deltas = active_intervals.select(
        F.stack(F.lit(2), "order_day", F.lit(1), "ends", F.lit(-1)).alias(
            "order_day", "buyers"
        )
    )
    daily_totals = (
        union_all([order_totals(completed_orders, "order_day"), buyer_deltas])
        .groupBy("order_day")
        .agg(
            F.sum("order_count").alias("order_count"),
            money_sum("amount_sum").alias("total_revenue"),
            F.zeroifnull(F.sum("buyers")).alias("buyers"),
        )
    )
    # The unpartitioned windows are safe because there is only one row per calendar day.
    day_window = Window.orderBy(F.unix_date("order_day"))
    rolling_revenue = F.sum("total_revenue").over(
        day_window.rangeBetween(1 - revenue_days, 0)
    )
    return daily_totals.select(
        "order_day",
        "order_count",
        "total_revenue",
        rolling_revenue.cast(MONEY_TOTAL_TYPE).alias(f"revenue_{revenue_days}d"),
        F.sum("buyers").over(day_window).alias(f"buyers_{buyer_days}d"),
    ).filter("order_count IS NOT NULL")


def sales_cube(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate orders, exact distinct customers and revenue for every grouping set of country, category and status.

    Each customer has one country, so customer counts are additive across countries. A plain cube would shuffle
    every order eight times; here the subtotals are computed from per-customer totals within their partitions.
    """
    categorized_orders = with_category(
        orders.select(
            "order_id", "customer_id", "product_id", "status", "total_amount"
        ),
        products,
    )
    totals = order_totals(categorized_orders, "customer_id", "category", "status").join(
        customers.select("customer_id", "country"), "customer_id"
    )
    group_columns = ["country", "category", "status", "all_categories", "all_statuses"]
    expanded_totals = _with_subtotals(
        totals, category="all_categories", status="all_statuses"
    )
    customer_totals = roll_up_totals(expanded_totals, "customer_id", *group_columns)
    return (
        _with_subtotals(customer_totals, country="all_countries")
        .groupBy(
            "country",
            "category",
            "status",
            "all_countries",
            "all_categories",
            "all_statuses",
        )
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count("*").alias("customer_count"),
            money_sum("amount_sum").alias("total_revenue"),
        )
    )


def _with_subtotals(df: DataFrame, **flags: str) -> DataFrame:
    """Repeat each row for every grouping set of the named columns, nulling and flagging the rolled-up columns."""

    def build_flag_struct(values: tuple[bool, ...]) -> Column:
        return F.struct(
            *[F.lit(value).alias(flag) for flag, value in zip(flags.values(), values)]
        )

    flag_combinations = F.array(
        *map(build_flag_struct, product((False, True), repeat=len(flags)))
    )
    masked_columns = {
        column: F.when(~F.col(flag), F.col(column)) for column, flag in flags.items()
    }
    return df.select("*", F.inline(flag_combinations)).withColumns(masked_columns)
