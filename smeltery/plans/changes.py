"""Change data capture and incremental maintenance of order totals.

A change is an ingested row that becomes the current row for its key. It has the row's columns plus `replaced`,
a struct of the previous current row's source values (null for a new key). Totals are maintained by adding the
new values and subtracting the replaced ones, so the cost is proportional to the number of changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from smeltery.functions.money import MONEY_TOTAL_TYPE, money_sum
from smeltery.operators.latest import descending_window, latest_by_key
from smeltery.operators.skew import repartition_by_key
from smeltery.operators.unions import union_all
from smeltery.plans.silver import get_dedup_order_columns
from smeltery.stamps import source_columns

BALANCE_COLUMNS = ("row_count", "order_count", "amount_count", "amount_sum")


def changes_by_batch(
    existing_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return the changes that the deduplicated batch `incoming_df` makes to the current rows in `existing_df`.

    Stale late-arriving rows and duplicates never supersede the current row, so they produce no changes.
    """
    tagged_df = union_all(
        [
            incoming_df.withColumn("_earlier", F.lit(False)),
            existing_df.withColumn("_earlier", F.lit(True)),
        ]
    )
    combined_df = tagged_df.drop("_earlier")
    window = descending_window(
        [key], [*get_dedup_order_columns(combined_df, key), "_earlier"]
    )
    previous_values = F.lead(F.struct(*source_columns(combined_df.drop(key)))).over(
        window
    )
    ranked_df = tagged_df.withColumns(
        {"_place": F.row_number().over(window), "replaced": previous_values}
    )
    return ranked_df.filter("_place = 1 AND NOT _earlier").select(
        *combined_df.columns, "replaced"
    )


def changes_by_day(bronze_df: DataFrame, key: str) -> DataFrame:
    """Return the changes per ingestion date: rows ingested before every higher-ranked row with the same key."""
    order_cols = get_dedup_order_columns(bronze_df, key)
    window = descending_window([key], order_cols)
    superseded_date = F.min("ingestion_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repartition_by_key(
            bronze_df,
            key,
            lambda hot_df: latest_by_key(hot_df, [key, "ingestion_date"], order_cols),
        )
        .withColumn("_outdone_on", superseded_date)
        .filter("_outdone_on IS NULL OR ingestion_date < _outdone_on")
        .select(
            *bronze_df.columns,
            F.lead(F.struct(*source_columns(bronze_df.drop(key))))
            .over(window)
            .alias("replaced")
        )
    )


def filter_effective_changes(changes_df: DataFrame) -> DataFrame:
    """Keep inserts and changes to source values. Most rows of a full snapshot only update ingestion metadata."""
    return changes_df.filter(~_new_values(changes_df).eqNullSafe(F.col("replaced")))


def build_order_deltas(order_changes_df: DataFrame) -> DataFrame:
    """Emit a positive delta for each changed order's new values and a negative delta for any replaced values.

    Each delta has those values, the `BALANCE_COLUMNS`, and the change's ingestion date as `booked_on`.
    """
    signed_values = F.array(
        F.struct(F.lit(1).alias("sign"), _new_values(order_changes_df).alias("entry")),
        F.struct(F.lit(-1).alias("sign"), F.col("replaced").alias("entry")),
    )
    return (
        filter_effective_changes(order_changes_df)
        .select(
            "order_id",
            F.col("ingestion_date").alias("booked_on"),
            F.inline(signed_values),
        )
        .filter("entry IS NOT NULL")
        .select(
            "entry.*",
            "booked_on",
            *delta_columns(F.col("sign"), F.col("entry.total_amount"))
        )
    )


def delta_columns(sign: Column, amount: Column) -> list[Column]:
    """Return the `BALANCE_COLUMNS` for one order. A `sign` of 1 adds the order and -1 subtracts it."""
    return [
        sign.alias("row_count"),
        F.nvl2("order_id", sign, F.lit(0)).alias("order_count"),
        F.nvl2(amount, sign, F.lit(0)).alias("amount_count"),
        (sign * F.zeroifnull(amount)).alias("amount_sum"),
    ]


def aggregate_balances(df: DataFrame, group_col: str) -> DataFrame:
    """Sum deltas or balances grouped by `group_col`."""
    return df.groupBy(group_col).agg(*balance_sums())


def balance_sums() -> list[Column]:
    """Return aggregate expressions that sum deltas into balances, or roll balances up to a coarser grain."""
    return [
        *(F.sum(name).alias(name) for name in BALANCE_COLUMNS[:-1]),
        money_sum("amount_sum").alias("amount_sum"),
    ]


def running_balances(window: WindowSpec) -> list[Column]:
    """Return running totals of the `BALANCE_COLUMNS` over an ordered window of deltas."""
    sums = {name: F.sum(name).over(window) for name in BALANCE_COLUMNS}
    sums["amount_sum"] = sums["amount_sum"].cast(MONEY_TOTAL_TYPE)
    return [total.alias(name) for name, total in sums.items()]


def totals_from_balances(
    balances_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Convert balances to match `order_totals`: drop empty groups and return a null sum if all amounts are null."""
    amount_sum = F.when(F.col("amount_count") > 0, F.col("amount_sum"))
    return balances_df.filter("row_count > 0").select(
        *group_cols, "order_count", "amount_count", amount_sum.alias("amount_sum")
    )


def _new_values(changes_df: DataFrame) -> Column:
    return F.struct(*changes_df.schema["replaced"].dataType.names)
