"""Predicting which orders will be cancelled or refunded."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.concurrency import run_concurrently
from smeltery.functions.times import timestamp_literal
from smeltery.learning import logistic
from smeltery.operators.joins import join_dimension
from smeltery.shop import COMPLETED, LOST_STATUSES
from smeltery.sources.scratch import materialize
from smeltery.sources.storage import Location

log = logging.getLogger(__name__)

# Pseudo-count that smooths each categorical value's loss rate towards the overall rate.
_PRIOR_ORDERS = 20
# Group-level loss rates provide the signal for customers and products with few orders of their own.
_GROUP_COLUMN_BY_KEY = {"customer_id": "country", "product_id": "category"}
_CATEGORICAL_COLUMNS = (*_GROUP_COLUMN_BY_KEY, *_GROUP_COLUMN_BY_KEY.values())

LossStats = dict[str, DataFrame]


@dataclass(frozen=True)
class LossRiskModel:
    """Logistic regression on an order's size and the loss rates of its customer, product, country and category.

    `records` maps each categorical column to its per-value counts of training `orders` and `lost` orders.
    """

    overall_rate: float
    records: LossStats
    regression: LogisticRegressionModel

    @classmethod
    def train(
        cls,
        orders: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        cutoff: datetime,
        path: str,
    ) -> LossRiskModel:
        """Train on the settled orders before `cutoff`, and save the model to the new directory `path`."""
        spark = orders.sparkSession
        training_orders = get_settled_orders(orders).filter(
            F.col("order_date") < timestamp_literal(cutoff)
        )

        def write_loss_stats(column: str, counts: DataFrame) -> DataFrame:
            stats_df = counts.groupBy(column).agg(
                F.sum("orders").alias("orders"), F.sum("lost").alias("lost")
            )
            stats_df.write.parquet(f"{path}/{column}")
            return spark.read.schema(stats_df.schema).parquet(f"{path}/{column}")

        def build_loss_stats(dimension: DataFrame, key: str) -> dict[str, DataFrame]:
            group_column = _GROUP_COLUMN_BY_KEY[key]
            key_stats = write_loss_stats(
                key,
                training_orders.select(
                    key, F.lit(1).alias("orders"), F.col("lost").cast("int")
                ),
            )
            return {
                key: key_stats,
                group_column: write_loss_stats(
                    group_column,
                    key_stats.join(dimension.select(key, group_column), key, "left"),
                ),
            }

        customer_stats, product_stats = run_concurrently(
            spark,
            lambda: build_loss_stats(customers, "customer_id"),
            lambda: build_loss_stats(products, "product_id"),
        )
        loss_stats = customer_stats | product_stats
        lost_count, order_count = (
            loss_stats["category"]
            .agg(F.zeroifnull(F.sum("lost")), F.zeroifnull(F.sum("orders")))
            .first()
        )
        overall_rate = (lost_count + 1) / (order_count + 2)
        examples = _join_loss_stats(training_orders, customers, products, loss_stats)
        regression = logistic.fit(
            examples,
            _build_features(overall_rate, leave_own_out=True),
            "lost",
            f"{path}/regression",
        )
        Location(spark, f"{path}/overall_rate.json").create_record(overall_rate)
        return cls(overall_rate, loss_stats, regression)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LossRiskModel:
        """Load the model that `train` saved to `path`."""
        return cls(
            Location(spark, f"{path}/overall_rate.json").read_record(),
            {
                column: spark.read.parquet(f"{path}/{column}")
                for column in _CATEGORICAL_COLUMNS
            },
            LogisticRegressionModel.load(f"{path}/regression"),
        )

    def score(
        self, orders: DataFrame, customers: DataFrame, products: DataFrame
    ) -> DataFrame:
        """Add `loss_probability` to the given orders, ignoring their status."""
        enriched_df = _join_loss_stats(orders, customers, products, self.records)
        probability = logistic.predict_probability(
            self.regression, _build_features(self.overall_rate, leave_own_out=False)
        )
        return enriched_df.select(
            *orders.columns, probability.alias("loss_probability")
        )


def get_settled_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a date and a known outcome, replacing their status with a boolean `lost` label."""
    status = F.col("status")
    return (
        orders.filter(
            status.isin(COMPLETED, *LOST_STATUSES) & F.col("order_date").isNotNull()
        )
        .withColumn("lost", status.isin(*LOST_STATUSES))
        .select(
            "order_id",
            "customer_id",
            "product_id",
            "quantity",
            "total_amount",
            "order_date",
            "lost",
        )
    )


def evaluate_loss_risk(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff: datetime,
    model: LossRiskModel,
) -> DataFrame:
    """Score the settled orders from `cutoff` on, and log evaluation metrics against their outcomes."""
    holdout_orders = get_settled_orders(orders).filter(
        F.col("order_date") >= timestamp_literal(cutoff)
    )
    predictions = model.score(holdout_orders, customers, products).select(
        "order_id", "lost", "loss_probability"
    )
    predictions = materialize(predictions, "scored")
    log.info(
        "order loss risk: %s", logistic.quality(predictions, "loss_probability", "lost")
    )
    return predictions


def _join_loss_stats(
    orders: DataFrame, customers: DataFrame, products: DataFrame, loss_stats: LossStats
) -> DataFrame:
    """Add the product's `price` and, for each categorical column, `<column>_orders` and `<column>_lost`.

    The stats are first denormalized to one row per customer and one per product, so the orders need only two joins.
    """

    def get_prefixed_stats(column: str) -> DataFrame:
        return loss_stats[column].toDF(column, f"{column}_orders", f"{column}_lost")

    def build_profiles(
        dimension: DataFrame, key: str, *extra_columns: str
    ) -> DataFrame:
        group_column = _GROUP_COLUMN_BY_KEY[key]
        enriched_df = join_dimension(
            dimension.select(key, group_column, *extra_columns),
            get_prefixed_stats(group_column),
            [group_column],
            "left",
        ).drop(group_column)
        return materialize(
            enriched_df.join(get_prefixed_stats(key), key, "full"), "profiles"
        )

    customer_profiles, product_profiles = run_concurrently(
        orders.sparkSession,
        lambda: build_profiles(customers, "customer_id"),
        lambda: build_profiles(products, "product_id", "price"),
    )
    return join_dimension(
        join_dimension(orders, customer_profiles, ["customer_id"], "left"),
        product_profiles,
        ["product_id"],
        "left",
        like=orders,
    )


def _build_features(overall_rate: float, leave_own_out: bool) -> list[Column]:
    """Build the features. `leave_own_out` excludes a training order from its own loss rates to avoid label leakage."""
    own_orders, own_lost = (1, F.col("lost").cast("int")) if leave_own_out else (0, 0)

    def log_odds(column: str) -> Column:
        smoothed_orders = (
            F.zeroifnull(F.col(f"{column}_orders") - own_orders) + _PRIOR_ORDERS
        )
        smoothed_lost = (
            F.zeroifnull(F.col(f"{column}_lost") - own_lost)
            + _PRIOR_ORDERS * overall_rate
        )
        return F.log(smoothed_lost / (smoothed_orders - smoothed_lost))

    # The log of a non-positive value is null, so such amounts fall back to list price times quantity.
    log_amount = F.coalesce(
        F.log("total_amount"), F.log(F.col("price") * F.col("quantity"))
    )
    return [
        F.zeroifnull(log_amount),
        log_amount.isNull().cast("double"),
        F.zeroifnull(F.log("quantity")),
        *map(log_odds, _CATEGORICAL_COLUMNS),
    ]
