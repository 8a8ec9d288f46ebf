"""Reconciliation checks across the source, Silver and Gold layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.money import MONEY_TOTAL_TYPE
from smeltery.functions.text import concat_matching_names
from smeltery.operators.bounded import run_with_bounded_shuffles
from smeltery.operators.unions import union_with_label
from smeltery.plans.marts import completed, order_totals
from smeltery.shop import COMPLETED, Source
from smeltery.sources.scratch import materialize
from smeltery.sources.versioned import VersionedTable
from smeltery.stamps import source_columns
from smeltery.validation import JobError

_KINDS = ("silver", "included", "filtered", "unmatched")


class UnbalancedMartError(JobError):
    """Raised when a mart's order count or total amount does not reconcile with Silver."""


def diff_against_source(
    source_df: DataFrame, silver_df: DataFrame, key: str
) -> DataFrame:
    """Return the ids that differ, labeled 'only_source', 'only_silver' or 'changed', with their `changed_columns`.

    Ids that are only in Silver were deleted at the source but are still counted in the marts.
    """
    return _diff_tables(source_df, silver_df, key, "only_source", "only_silver")


def diff_versions(
    table: VersionedTable, key: str, old_version: int, new_version: int | None = None
) -> DataFrame:
    """Return the ids 'added', 'removed' or 'changed' between two table versions, with their `changed_columns`.

    Metadata columns are ignored. Use this to see how a run changed a Silver table and what a restore would undo.
    """
    new_df = table.read(new_version)
    return _diff_tables(
        new_df.select(*source_columns(new_df)),
        table.read(old_version),
        key,
        "added",
        "removed",
    )


def find_missing_references(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return orphaned customer and product foreign keys, with the order count and total amount for each."""
    references = orders.withColumnsRenamed(
        {"customer_id": "customer", "product_id": "product"}
    ).unpivot(
        ["order_id", "total_amount"], ["customer", "product"], "reference", "missing_id"
    )
    ids_by_dimension = {
        "customer": customers.select("customer_id"),
        "product": products.select("product_id"),
    }
    valid_ids = union_with_label(
        {name: ids.toDF("missing_id") for name, ids in ids_by_dimension.items()},
        "reference",
    ).distinct()
    totals = order_totals(references, "reference", "missing_id").drop("amount_count")
    return totals.join(valid_ids, ["reference", "missing_id"], "left_anti")


def mart_ledger(silver: Source, marts: Source) -> DataFrame:
    """Break down Silver's order count and amount into included, filtered and unmatched totals for each mart.

    Included totals are read from the marts. All other totals are computed from Silver.
    """
    orders = silver("orders")
    silver_totals = order_totals(orders)

    def read_included_totals(mart: str, amount_column: str) -> DataFrame:
        return marts(mart).select(
            "order_count", F.col(amount_column).alias("amount_sum")
        )

    def compute_unmatched_totals(
        candidate_orders: DataFrame, dimension_name: str, join_key: str
    ) -> DataFrame:
        def aggregate_unmatched(
            orders_df: DataFrame, dimension_df: DataFrame
        ) -> DataFrame:
            return (
                order_totals(orders_df, join_key)
                .join(dimension_df, join_key, "left_anti")
                .drop(join_key)
            )

        return run_with_bounded_shuffles(
            aggregate_unmatched, candidate_orders, silver(dimension_name)
        )

    totals_by_mart = {
        "revenue_by_category": {
            "included": read_included_totals("revenue_by_category", "total_revenue"),
            "filtered": order_totals(
                orders.filter(~F.col("status").eqNullSafe(COMPLETED))
            ),
            "unmatched": compute_unmatched_totals(
                completed(orders), "products", "product_id"
            ),
        },
        "orders_summary_by_status": {
            "included": read_included_totals(
                "orders_summary_by_status", "total_revenue"
            )
        },
        "top_customers": {
            "included": read_included_totals("top_customers", "total_spent"),
            "unmatched": compute_unmatched_totals(orders, "customers", "customer_id"),
        },
    }
    totals_df = union_with_label(
        {
            mart: union_with_label({"silver": silver_totals, **totals}, "kind")
            for mart, totals in totals_by_mart.items()
        },
        "mart",
    )
    return totals_df.groupBy("mart").agg(
        *[agg_expr for kind in _KINDS for agg_expr in _ledger_aggregates(kind)]
    )


def reconcile_marts(silver: Source, marts: Source) -> DataFrame:
    """Return the `mart_ledger`, or raise if a mart's included, filtered and unmatched totals don't sum to Silver's."""
    ledger = materialize(mart_ledger(silver, marts), "ledger")
    unbalanced_rows = ledger.filter(
        "silver_orders <> included_orders + filtered_orders + unmatched_orders"
        " OR silver_amount <> included_amount + filtered_amount + unmatched_amount"
    ).collect()
    if unbalanced_rows:
        raise UnbalancedMartError(
            f"these marts don't balance: {[row.asDict() for row in unbalanced_rows]}"
        )
    return ledger


def _diff_tables(
    new_df: DataFrame,
    old_df: DataFrame,
    key: str,
    new_only_label: str,
    old_only_label: str,
) -> DataFrame:
    """Diff two tables on the columns of `new_df`. Both must have one row per key."""

    def pack_row_struct(df: DataFrame, alias: str) -> DataFrame:
        aligned_df = df.unionByName(new_df.limit(0), allowMissingColumns=True)
        return aligned_df.dropna(subset=[key]).select(
            key, F.struct(*new_df.columns).alias(alias)
        )

    joined_df = pack_row_struct(new_df, "new").join(
        pack_row_struct(old_df, "old"), key, "full"
    )
    new, old = F.col("new"), F.col("old")
    diff_type = (
        F.when(old.isNull(), new_only_label)
        .when(new.isNull(), old_only_label)
        .otherwise("changed")
    )
    changed_columns = concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in new_df.columns}
    )
    return joined_df.filter(~old.eqNullSafe(new)).select(
        F.col(key).alias("record_id"),
        diff_type.alias("difference"),
        F.when(diff_type == "changed", changed_columns).alias("changed_columns"),
    )


def _ledger_aggregates(kind: str) -> list[Column]:
    def sum_for_kind(column: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("kind") == kind, F.col(column))))

    return [
        sum_for_kind("order_count").alias(f"{kind}_orders"),
        sum_for_kind("amount_sum").cast(MONEY_TOTAL_TYPE).alias(f"{kind}_amount"),
    ]
