"""Forecasting the daily number of orders per category."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.times import truncate_to_day
from smeltery.operators.unions import union_all
from smeltery.plans.marts import order_totals, totals_by_category
from smeltery.shop import CATEGORIES
from smeltery.sources.scratch import materialize

# Spark's percentile function requires integer weights.
_WEIGHT_SCALE = 10_000


def demand_forecast(
    orders: DataFrame,
    products: DataFrame,
    start_date: date,
    days: int = 28,
    half_life_weeks: float = 52,
) -> DataFrame:
    """Forecast `days` days from the orders before `start_date`, alongside the actual counts so far.

    The forecast is a category's weekly trend times the overall share of orders on that day of the week. All
    earlier orders are used, with weights that halve every `half_life_weeks`. Weeks with no orders at all
    are excluded from the history, so an outlier date doesn't add decades of empty weeks.
    """
    daily_demand = _aggregate_daily_demand(orders, products, start_date, days)
    # There is now only one row per category and day, so use a single partition to avoid shuffles.
    demand = materialize(daily_demand, "demand").coalesce(1)
    weight = F.greatest(
        F.round(_WEIGHT_SCALE * F.pow(2, F.col("week") / half_life_weeks)), F.lit(1)
    )
    history = demand.filter("week < 0").withColumn("weight", weight.cast("bigint"))
    # One row per day of the week. Add-one smoothing avoids division by zero when there is no history.
    weekday_shares = (
        union_all([history, demand.filter("week >= 0")])
        .groupBy("weekday")
        .agg(
            (F.zeroifnull(F.sum(F.col("weight") * F.col("actual_orders"))) + 1).alias(
                "orders"
            )
        )
        .select(
            "weekday",
            (F.col("orders") / F.sum("orders").over(Window.partitionBy())).alias(
                "share"
            ),
        )
    )
    weekly_forecast = F.col("level") + F.col("slope") * F.col("week")
    return (
        demand.filter(F.col("offset").between(0, days - 1))
        .join(weekday_shares, "weekday")
        .join(_fit_trends(history), "category", "left")
        .select(
            "category",
            F.date_add(F.lit(start_date), "offset").alias("order_day"),
            "actual_orders",
            F.greatest(weekly_forecast * F.col("share"), F.lit(0.0)).alias(
                "forecast_orders"
            ),
        )
    )


def _aggregate_daily_demand(
    orders: DataFrame, products: DataFrame, start_date: date, days: int
) -> DataFrame:
    """Return zero-filled `actual_orders` per category and day, for the forecast weeks and earlier weeks with orders.

    Each day is identified by its `offset` from `start_date`, and by the `week` and `weekday` derived from it.
    """
    offset = F.datediff(truncate_to_day("order_date"), F.lit(start_date))
    dated_orders = orders.withColumn("offset", offset).filter(offset < days)
    daily_counts = totals_by_category(
        order_totals(dated_orders, "offset", "product_id"), products, by=["offset"]
    )
    daily_counts = materialize(
        daily_counts.filter(F.col("category").isin(*CATEGORIES)), "counted"
    ).coalesce(1)
    forecast_offsets = orders.sparkSession.range(0, days, 1, 1)
    calendar = (
        daily_counts.select("offset")
        .union(forecast_offsets)
        .select(F.floor(F.col("offset") / 7).cast("int").alias("week"))
        .distinct()
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .withColumn("category", F.explode(F.lit(list(CATEGORIES))))
        .withColumn("offset", 7 * F.col("week") + F.col("weekday"))
    )
    return calendar.join(daily_counts, ["category", "offset"], "left").select(
        *calendar.columns, F.zeroifnull("order_count").alias("actual_orders")
    )


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit a linear trend (`level` at week 0, and `slope`) to each category's weekly orders since its first order.

    The slope comes from the weighted medians of the earlier and later halves, which makes it robust to a few
    weeks of holiday sales.
    """
    first_week = F.min(F.when(F.col("orders") > 0, F.col("week"))).over(
        Window.partitionBy("category")
    )
    weekly_orders = (
        history.groupBy("category", "week", "weight")
        .agg(F.sum("actual_orders").alias("orders"))
        .withColumn("first_week", first_week)
        .filter("week >= first_week")
    )

    def weighted_median(value: Column) -> Column:
        return F.percentile(value, 0.5, F.col("weight"))

    halves = weekly_orders.withColumn(
        "is_later",
        F.col("week")
        >= weighted_median(F.col("week")).over(Window.partitionBy("category")),
    )

    def median_delta(column: str) -> Column:
        return weighted_median(
            F.when(F.col("is_later"), F.col(column))
        ) - weighted_median(F.when(~F.col("is_later"), F.col(column)))

    slopes = halves.groupBy("category").agg(
        F.zeroifnull(median_delta("orders") / median_delta("week")).alias("slope")
    )
    return (
        weekly_orders.join(slopes, "category")
        .groupBy("category", "slope")
        .agg(
            weighted_median(F.col("orders") - F.col("slope") * F.col("week")).alias(
                "level"
            )
        )
    )
