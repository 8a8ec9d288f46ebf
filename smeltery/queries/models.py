"""Machine learning queries. Models are trained on orders up to a cutoff, holding out later orders for evaluation."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.learning.anomalies import anomaly_scores
from smeltery.learning.categories import predict_categories
from smeltery.learning.demand import demand_forecast
from smeltery.learning.loss_risk import LossRiskModel, evaluate_loss_risk
from smeltery.learning.recommendations import hit_rate, recommend
from smeltery.learning.repeat_purchase import (
    score_repeat_purchase,
    train_repeat_purchase,
)
from smeltery.learning.segments import segment_customers
from smeltery.queries.export import EXPORT_RUN, open_source, read_source_tables
from smeltery.sources.scratch import materialize, create_scratch_folder


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    customers, _ = segment_customers(
        open_source(spark, data_dir)("orders"), EXPORT_RUN.day
    )
    return customers


def order_loss_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 12, 1)
) -> DataFrame:
    """Predict the probability of cancellation or refund for settled orders placed on or after the cutoff."""
    tables = read_source_tables(spark, data_dir, "orders", "customers", "products")
    model = LossRiskModel.train(
        *tables, cutoff, f"{create_scratch_folder(spark, 'models')}/loss_risk"
    )
    return evaluate_loss_risk(*tables, cutoff, model)


def customer_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 11, 1)
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within 90 days after the cutoff."""
    orders = open_source(spark, data_dir)("orders")
    model = train_repeat_purchase(
        orders, cutoff, f"{create_scratch_folder(spark, 'models')}/repeat_purchase"
    )
    return score_repeat_purchase(orders, cutoff, model)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 12, 1)
) -> DataFrame:
    """Recommend ten products per customer, excluding those the customer had ordered by the cutoff."""
    orders, products = read_source_tables(spark, data_dir, "orders", "products")
    recommendations = materialize(recommend(orders, products, cutoff), "offers")
    hit_rate(recommendations, orders, cutoff)
    return recommendations


def category_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 1, 4)
) -> DataFrame:
    """Forecast daily order counts per category for four weeks from `first_day`, using only earlier orders."""
    return demand_forecast(
        *read_source_tables(spark, data_dir, "orders", "products"), first_day
    )


def product_category_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name and price."""
    return predict_categories(open_source(spark, data_dir)("products"))


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's anomaly score relative to its product and customer, with the reason for the score."""
    return anomaly_scores(
        *read_source_tables(spark, data_dir, "orders", "customers", "products")
    )
