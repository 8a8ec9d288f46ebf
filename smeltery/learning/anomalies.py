"""Anomaly scoring of orders relative to other orders of the same product or customer."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from smeltery.operators.joins import join_dimension
from smeltery.sources.scratch import materialize

# Maps each order measure to the key that defines its peer group.
_PEER_GROUP_KEYS = {
    "price": "product_id",
    "quantity": "product_id",
    "spend": "customer_id",
}

# Pseudo-count that shrinks each product's or customer's statistics towards the global ones.
_PRIOR_ORDERS = 3
# Values are clipped to the outer two quantiles for fitting. The inner ones are the median +/- one standard deviation.
_QUANTILES = [0.025, 0.1587, 0.5, 0.8413, 0.975]
# Measures are on a log scale, so this floors the standard deviation at about 10%.
_MIN_STDDEV = 0.1


def anomaly_scores(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Score every order. A higher `anomaly_score` is more anomalous; `main_reason` names its largest component.

    Three measures are compared with the other orders of the same product or customer: unit price over
    list price, quantity, and amount. Each `<measure>_z` is a z-score, or null if a value is missing.
    The score sums the surprisal, in nats, of these z-scores and of any missing data: an unknown
    customer or product, or a null value. Rarer kinds of missing data contribute more.
    """
    measures_df = materialize(
        _compute_measures(orders, customers, products), "measured"
    )
    global_stats = measures_df.agg(
        *[
            F.percentile_approx(measure, _QUANTILES).alias(measure)
            for measure in _PEER_GROUP_KEYS
        ],
        *[
            F.avg(F.col(check).cast("double")).alias(check)
            for check in _missing_data_checks()
        ],
    ).first()

    enriched_df = clipped_df = measures_df.withColumns(
        {
            f"{name}_offset": _clipped_offset(name, global_stats)
            for name in _PEER_GROUP_KEYS
        }
    )
    for key in dict.fromkeys(_PEER_GROUP_KEYS.values()):
        aggregates = [
            agg
            for measure in _PEER_GROUP_KEYS
            if _PEER_GROUP_KEYS[measure] == key
            for agg in _sum_aggregates(measure)
        ]
        enriched_df = join_dimension(
            enriched_df,
            clipped_df.groupBy(key).agg(*aggregates),
            [key],
            "left",
            like=measures_df,
        )
    enriched_df = enriched_df.withColumns(
        {
            f"{measure}_z": _peer_z_score(measure, global_stats)
            for measure in _PEER_GROUP_KEYS
        }
    )

    surprisals = {
        measure: F.zeroifnull(F.col(f"{measure}_z") ** 2 / 2)
        for measure in _PEER_GROUP_KEYS
    }
    surprisals |= {
        check: F.when(
            F.col(check), -F.log(F.lit(global_stats[check] or 1.0))
        ).otherwise(0.0)
        for check in _missing_data_checks()
    }
    reasons = [
        F.struct(surprisal.alias("size"), F.lit(name).alias("name"))
        for name, surprisal in surprisals.items()
    ]
    return enriched_df.select(
        "order_id",
        "customer_id",
        "product_id",
        *[f"{measure}_z" for measure in _PEER_GROUP_KEYS],
        sum(surprisals.values()).alias("anomaly_score"),
        F.greatest(*reasons)["name"].alias("main_reason"),
    )


def _missing_data_checks() -> dict[str, Column]:
    return {
        "unknown_customer": F.col("known_customer").isNull(),
        "unknown_product": F.col("known_product").isNull(),
        "missing_value": F.col("quantity").isNull() | F.col("total_amount").isNull(),
    }


def _compute_measures(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    order_facts = orders.select(
        "order_id", "customer_id", "product_id", "quantity", "total_amount"
    )
    customer_dim = customers.select("customer_id", F.lit(True).alias("known_customer"))
    product_dim = products.select(
        "product_id", "price", F.lit(True).alias("known_product")
    )
    joined_df = join_dimension(
        join_dimension(order_facts, customer_dim, ["customer_id"], "left"),
        product_dim,
        ["product_id"],
        "left",
        like=order_facts,
    )
    unit_price = F.try_divide(F.col("total_amount").cast("double"), "quantity")
    # asinh grows like a logarithm but is defined for zero and negative values, which do occur in orders.
    return joined_df.select(
        "order_id",
        "customer_id",
        "product_id",
        (F.asinh(unit_price) - F.asinh(F.nullifzero("price"))).alias("price"),
        F.asinh("quantity").alias("quantity"),
        F.asinh("total_amount").alias("spend"),
        *[
            condition.alias(check)
            for check, condition in _missing_data_checks().items()
        ],
    )


def _get_quantiles(measure: str, global_stats: Row) -> list[float]:
    return global_stats[measure] or [0.0] * len(_QUANTILES)


def _clipped_offset(measure: str, global_stats: Row) -> Column:
    """Return the offset from the global median, clipped so that a single outlier doesn't distort peer statistics."""
    lower_bound, _, median, _, upper_bound = _get_quantiles(measure, global_stats)
    value = F.col(measure)
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
        - median
    )


def _sum_aggregates(measure: str) -> list[Column]:
    offset = F.col(f"{measure}_offset")
    aggregates = {
        "count": F.count(offset),
        "sum": F.sum(offset),
        "squares": F.sum(offset**2),
    }
    return [agg.alias(f"{measure}_{name}") for name, agg in aggregates.items()]


def _peer_z_score(measure: str, global_stats: Row) -> Column:
    """Return the order's leave-one-out z-score within its peer group."""
    _, low, median, high, _ = _get_quantiles(measure, global_stats)
    offset = F.col(f"{measure}_offset")
    smoothed_count = F.zeroifnull(F.col(f"{measure}_count") - 1) + _PRIOR_ORDERS
    mean = F.zeroifnull(F.col(f"{measure}_sum") - offset) / smoothed_count
    sum_squares = (
        F.zeroifnull(F.col(f"{measure}_squares") - offset**2)
        + _PRIOR_ORDERS * ((high - low) / 2) ** 2
    )
    stddev = F.sqrt(
        F.greatest(sum_squares / smoothed_count - mean**2, F.lit(_MIN_STDDEV**2))
    )
    return (F.col(measure) - median - mean) / stddev
