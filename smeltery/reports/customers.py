"""Customer reports: spend rankings, spend concentration, cohort retention and RFM scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.money import MONEY_TOTAL_TYPE, money_sum, ratio
from smeltery.functions.times import truncate_to_day, truncate_to_month
from smeltery.operators.ranking import filter_top_ranks, with_running_totals_desc
from smeltery.plans.marts import completed, customer_spend
from smeltery.sources.scratch import materialize

_NUM_SCORE_BINS = 5


def top_customers_by_country(
    orders: DataFrame, customers: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Return the highest-spending customers per country. Ties can yield more than `max_rank` rows per country."""
    return filter_top_ranks(
        customer_spend(orders, customers), "total_spent", max_rank, by=["country"]
    )


def rank_movement(old_ranking: DataFrame, new_ranking: DataFrame) -> DataFrame:
    """Compare two customer rankings, such as two mart versions. A positive `rank_change` means the rank improved."""
    old_df = old_ranking.select("customer_id", "total_spent", "rank").toDF(
        "customer_id", "old_spent", "old_rank"
    )
    new_df = new_ranking.select("customer_id", "total_spent", "rank").toDF(
        "customer_id", "new_spent", "new_rank"
    )
    return old_df.join(new_df, "customer_id", "full").withColumn(
        "rank_change", F.col("old_rank") - F.col("new_rank")
    )


def spend_concentration(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """For each customer with positive spend, return the share of customers and total spend at or above their spend."""
    paying_customers = (
        customer_spend(orders, customers)
        .filter("total_spent > 0")
        .select("customer_id", "total_spent")
    )
    measures = {"customers": F.count("*"), "money": money_sum("total_spent")}
    return with_running_totals_desc(paying_customers, "total_spent", measures).select(
        "customer_id",
        "total_spent",
        F.col("customers").alias("customers_at_or_above"),
        F.col("money").cast(MONEY_TOTAL_TYPE).alias("cumulative_spent"),
        ratio(F.col("customers"), F.col("customers_overall")).alias("customer_share"),
        ratio(F.col("money"), F.col("money_overall")).alias("spend_share"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention, with cohorts defined by the month of each customer's first completed order."""
    active_months = (
        completed(orders)
        .dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", truncate_to_month("order_date").alias("month"))
        .agg(F.sum("total_amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_activity = active_months.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(
        F.count("*").alias("active_customers"),
        money_sum("amount").alias("total_revenue"),
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        ratio(F.col("active_customers"), cohort_size).alias("retention"),
        "total_revenue",
    )


def rfm_metrics(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Compute `recency_days`, `frequency` and `monetary` per customer from completed orders before `as_of_date`."""
    return (
        completed(orders)
        .dropna(subset=["customer_id", "total_amount"])
        .filter(truncate_to_day("order_date") < F.lit(as_of_date))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of_date), F.max(truncate_to_day("order_date"))).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            money_sum("total_amount").alias("monetary"),
        )
    )


def rfm_scores(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Score each RFM metric from 1 to 5 by exact quintile, based on the share of buyers with a strictly worse value.

    The minimum value for each score is collected first. There are at most 15 such thresholds, so
    customers can then be scored without a shuffle instead of being sorted three times.
    """
    rfm_df = materialize(rfm_metrics(orders, as_of_date), "habits")
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    value_counts = (
        rfm_df.select(
            *[
                metric.cast(MONEY_TOTAL_TYPE).alias(name)
                for name, metric in metrics.items()
            ]
        )
        .unpivot([], list(metrics), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    quintile_index = F.expr(
        f"{_NUM_SCORE_BINS} * (buyers_overall - buyers) DIV buyers_overall"
    )
    thresholds = (
        with_running_totals_desc(
            value_counts, "merit", {"buyers": F.sum("count")}, by=["name"]
        )
        .groupBy("name", (quintile_index + 1).alias("score"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        candidate_scores = [
            F.when(metrics[name] >= row.least, row.score)
            for row in thresholds
            if row.name == name
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return rfm_df.withColumns({name: build_score_column(name) for name in metrics})
