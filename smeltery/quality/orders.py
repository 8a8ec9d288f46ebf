"""Data quality checks for orders. All input tables have one row per id."""

import logging
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.money import MONEY_TOTAL_TYPE
from smeltery.functions.text import concat_matching_names
from smeltery.functions.times import timestamp_literal
from smeltery.operators.asof import join_nearest_positions
from smeltery.operators.joins import join_dimension
from smeltery.operators.sequences import get_chain_continuations
from smeltery.shop import QUANTITY_RANGE, STATUSES
from smeltery.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

DUPLICATE_ORDER_WINDOW = timedelta(seconds=60)


def with_rule_violations(
    orders: DataFrame, customers: DataFrame, products: DataFrame, run_time: datetime
) -> DataFrame:
    """Add `reasons`: the comma-separated rules an order violates, or null if none. A null result is a violation."""
    enriched = orders
    for name, dimension in (("customer", customers), ("product", products)):
        known_ids = dimension.select(
            f"{name}_id", F.lit(True).alias(f"{name}_is_known")
        )
        enriched = join_dimension(
            enriched, known_ids, [f"{name}_id"], "left", like=orders
        )
    violations = {
        name: ~condition.eqNullSafe(True)
        for name, condition in _validation_rules(run_time).items()
    }
    return enriched.select(
        *orders.columns, concat_matching_names(violations).alias("reasons")
    )


def quarantine_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    run_time: datetime,
    accepted: VersionedTable,
    quarantine: VersionedTable,
) -> dict[str, int]:
    """Publish valid orders and quarantine invalid ones with their reasons. Return the failure count per rule."""
    validated = with_rule_violations(orders, customers, products, run_time).persist()
    try:
        quarantine.publish(validated.filter("reasons IS NOT NULL"))
        accepted.publish(validated.filter("reasons IS NULL").drop("reasons"))
    finally:
        validated.unpersist()
    reasons = F.split("reasons", ",")
    count_exprs = [
        F.count_if(F.array_contains(reasons, rule)).alias(rule)
        for rule in _validation_rules(run_time)
    ]
    failure_counts = quarantine.read().agg(*count_exprs).first().asDict()
    log.info("orders that break each rule: %s", failure_counts)
    return failure_counts


def find_amount_mismatches(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Find orders whose total does not equal their quantity times any of their product's `prices`.

    `expected_amount` is the nearest valid total, or the lower one on a tie. It comes from the nearest price
    below or above the order's unit price, so each order is compared with at most two prices.
    """
    non_null_orders = orders.select(
        "order_id", "product_id", "quantity", "total_amount"
    ).dropna(subset=["product_id", "quantity", "total_amount"])
    total = F.col("total_amount")
    quantity = F.col("quantity")
    # Positions are in half cents: a unit price between two whole cents maps to the odd position between them.
    # Totals have fewer digits than a double, so this quotient never rounds onto or across a whole or half cent.
    unit_price_cents = F.zeroifnull(
        F.try_divide((total * 100).cast("bigint"), quantity)
    )
    joined = join_nearest_positions(
        non_null_orders.withColumn("unit", unit_price_cents).withColumn(
            "half_cents", F.floor("unit") + F.ceil("unit")
        ),
        prices.select(
            "product_id", (F.col("price") * 200).cast("bigint").alias("half_cents")
        ),
        "product_id",
        "half_cents",
    )
    midpoint_offset = F.col("unit") - (F.col("below") + F.col("above")) / 4
    # With a negative quantity, the higher price gives the lower total.
    use_higher_price = (midpoint_offset > 0) | ((midpoint_offset == 0) & (quantity < 0))
    nearest = F.when(use_higher_price, F.col("above")).otherwise(
        F.coalesce("below", "above")
    )
    expected = (
        nearest.cast("decimal(20,0)") * quantity * F.lit(Decimal("0.005"))
    ).cast(MONEY_TOTAL_TYPE)
    is_mismatch = F.when(quantity == 0, nearest.isNotNull() & (total != 0)).otherwise(
        nearest != F.col("half_cents")
    )
    return (
        joined.filter(is_mismatch)
        .select(*non_null_orders.columns, expected.alias("expected_amount"))
        .withColumn(
            "difference", (total - F.col("expected_amount")).cast(MONEY_TOTAL_TYPE)
        )
    )


def find_duplicate_orders(
    orders: DataFrame, max_gap: timedelta = DUPLICATE_ORDER_WINDOW
) -> DataFrame:
    """Find orders that duplicate an earlier order under a new id, which deduplicating by id can't catch.

    A duplicate has the same customer, product, quantity and amount as an order placed at most `max_gap` earlier.
    All duplicates in a chain resolve to the same `original_order_id`.
    """
    match_columns = ["customer_id", "product_id", "quantity", "total_amount"]
    non_null_orders = orders.select("order_id", *match_columns, "order_date").dropna(
        subset=[*match_columns, "order_date"]
    )
    is_within_gap = F.col("order_date") - F.col("previous_order_date") <= F.lit(max_gap)
    return get_chain_continuations(
        non_null_orders,
        match_columns,
        ["order_date", "order_id"],
        is_within_gap,
        "order_id",
    ).select(
        "order_id",
        F.col("chain_start").alias("original_order_id"),
        "customer_id",
        "product_id",
        "total_amount",
        "order_date",
    )


def _validation_rules(run_time: datetime) -> dict[str, Column]:
    now = timestamp_literal(run_time)
    return {
        "customer": F.col("customer_is_known"),
        "product": F.col("product_is_known"),
        "quantity": F.col("quantity").between(*QUANTITY_RANGE),
        "amount": F.col("total_amount") > 0,
        "status": F.col("status").isin(*STATUSES),
        "date": F.col("order_date").between(
            F.timestamp_add("YEAR", F.lit(-1), now), now
        ),
    }
