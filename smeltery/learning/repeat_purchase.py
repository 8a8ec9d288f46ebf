"""Predicting which customers will order again soon."""

import logging
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.times import truncate_to_day, timestamp_literal
from smeltery.learning import logistic
from smeltery.sources.scratch import materialize

log = logging.getLogger(__name__)

HORIZON = timedelta(days=90)


def train_repeat_purchase(
    orders: DataFrame, cutoff: datetime, model_path: str, horizon: timedelta = HORIZON
) -> LogisticRegressionModel:
    """Train on the latest period whose labels are known at `cutoff`: the `horizon` just before it."""
    examples = materialize(
        _build_customer_snapshot(orders, cutoff - horizon, horizon), "examples"
    )
    return logistic.fit(examples, _build_features(), "bought_again", model_path)


def score_repeat_purchase(
    orders: DataFrame,
    cutoff: datetime,
    model: LogisticRegressionModel,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Predict the probability that each customer with an order before `cutoff` orders again within `horizon`.

    Later orders are used only for the `bought_again` label, against which evaluation metrics are logged.
    """
    probability = logistic.predict_probability(model, _build_features()).alias(
        "repeat_probability"
    )
    predictions = _build_customer_snapshot(orders, cutoff, horizon).select(
        "customer_id", "prior_orders", "bought_again", probability
    )
    predictions = materialize(predictions, "scored")
    log.info(
        "repeat purchase: %s",
        logistic.quality(predictions, "repeat_probability", "bought_again"),
    )
    return predictions


def _build_customer_snapshot(
    orders: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Return each customer's order statistics as of `cutoff`, and whether they ordered again within `horizon`."""
    is_prior = F.col("order_date") < timestamp_literal(cutoff)
    age_days = F.when(
        is_prior,
        F.datediff(
            timestamp_literal(cutoff).cast("date"), truncate_to_day("order_date")
        ),
    )
    return (
        orders.filter(
            F.col("customer_id").isNotNull()
            & (F.col("order_date") < timestamp_literal(cutoff + horizon))
        )
        .groupBy("customer_id")
        .agg(
            F.count_if(is_prior).alias("prior_orders"),
            F.count_if(age_days <= 30).alias("orders_30d"),
            F.count_if(age_days <= 90).alias("orders_90d"),
            F.min(age_days).alias("days_since_last"),
            F.max(age_days).alias("days_since_first"),
            F.bool_or(~is_prior).alias("bought_again"),
        )
        .filter("prior_orders > 0")
    )


def _build_features() -> list[Column]:
    # Number of orders expected since the customer's last one, at their historical order rate.
    expected_orders = (
        F.col("prior_orders")
        * F.col("days_since_last")
        / (F.col("days_since_first") + 1)
    )
    count_columns = [
        "prior_orders",
        "orders_30d",
        "orders_90d",
        "days_since_last",
        "days_since_first",
    ]
    return [F.log1p(value) for value in (*count_columns, expected_orders)]
