"""Incrementally refresh the three marts from Silver without re-aggregating all orders.

Each mart is stored with its balances per product, status or customer, and the Silver versions it was built
from. Two versions of the orders differ only in the parts they don't share, so rows in new parts are added
and rows in removed parts are subtracted. This holds after merges, repairs and restores alike.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.concurrency import map_concurrently
from smeltery.operators.ranking import with_dense_rank
from smeltery.operators.unions import union_all
from smeltery.plans.changes import (
    aggregate_balances,
    delta_columns,
    totals_from_balances,
)
from smeltery.plans.gold import open_gold_table
from smeltery.plans.marts import (
    category_revenue_from_totals,
    completed,
    customer_spend_from_totals,
    status_summary_from_totals,
)
from smeltery.plans.silver import open_silver_table
from smeltery.shop import PRIMARY_KEYS
from smeltery.sources.versioned import (
    ExpiredVersionError,
    Part,
    Version,
    VersionedTable,
)
from smeltery.validation import require_settings


@dataclass(frozen=True)
class _MartSpec:
    """Definition of an incrementally refreshed mart.

    Orders are filtered with `counted` and aggregated on the `by` column. `finish` builds the mart from
    those totals and the Silver tables named in `joined`.
    """

    by: str
    joined: tuple[str, ...]
    finish: Callable[..., DataFrame]
    counted: Callable[[DataFrame], DataFrame] = lambda orders_df: orders_df


def _ranking_from_totals(totals: DataFrame, customers: DataFrame) -> DataFrame:
    return with_dense_rank(customer_spend_from_totals(totals, customers), "total_spent")


_MART_SPECS = {
    "revenue_by_category": _MartSpec(
        "product_id", ("products",), category_revenue_from_totals, completed
    ),
    "orders_summary_by_status": _MartSpec("status", (), status_summary_from_totals),
    "top_customers": _MartSpec("customer_id", ("customers",), _ranking_from_totals),
}


def refresh_stale_marts(spark: SparkSession, silver: str, gold: str) -> None:
    """Commit a new version of each mart whose Silver inputs have changed. The output matches `build_marts`."""
    require_settings(silver=silver, gold=gold)
    tables = {name: open_silver_table(spark, silver, name) for name in PRIMARY_KEYS}
    latest_versions = {name: table.version() for name, table in tables.items()}
    version_numbers = {
        name: version.number for name, version in latest_versions.items()
    }

    def refresh_mart(name: str) -> None:
        spec = _MART_SPECS[name]
        mart = open_gold_table(spark, gold, name)
        base_version = mart.latest()
        processed_versions = (
            base_version.notes.get("silver_versions", {}) if base_version else {}
        )
        if all(
            processed_versions.get(table) == version_numbers[table]
            for table in ("orders", *spec.joined)
        ):
            return
        balance_parts = _update_balances(
            spec, mart, base_version, tables["orders"], latest_versions["orders"].parts
        )
        totals_df = totals_from_balances(mart.scan(balance_parts), [spec.by])
        mart_df = spec.finish(
            totals_df,
            *[tables[table].scan(latest_versions[table].parts) for table in spec.joined]
        )
        mart.commit(
            base_version,
            "refresh",
            [mart.write(mart_df)],
            {"silver_balances": balance_parts},
            {"silver_versions": version_numbers},
        )

    map_concurrently(spark, refresh_mart, _MART_SPECS)


def _update_balances(
    spec: _MartSpec,
    mart: VersionedTable,
    base_version: Version | None,
    orders_table: VersionedTable,
    current_parts: list[Part],
) -> list[Part]:
    """Update the stored balances to cover the orders in `current_parts`, and return the balance parts."""
    balance_parts, processed_parts = _get_previous_balances(base_version, orders_table)
    if balance_parts and processed_parts == current_parts:
        return balance_parts
    parts_by_sign = {
        1: [part for part in current_parts if part not in processed_parts],
        -1: [part for part in processed_parts if part not in current_parts],
    }
    input_dfs = [mart.scan(balance_parts)] if balance_parts else []
    for sign, changed_parts in parts_by_sign.items():
        if changed_parts:
            orders_df = spec.counted(orders_table.scan(changed_parts))
            input_dfs.append(
                orders_df.select(
                    spec.by, *delta_columns(F.lit(sign), F.col("total_amount"))
                )
            )
    return [
        mart.write(
            aggregate_balances(union_all(input_dfs), spec.by).filter("row_count > 0")
        )
    ]


def _get_previous_balances(
    base_version: Version | None, orders_table: VersionedTable
) -> tuple[list[Part], list[Part]]:
    """Return a mart's balance parts and the order parts they cover, or two empty lists if either is unavailable."""
    if base_version is None or "silver_balances" not in base_version.state:
        return [], []
    try:
        return (
            base_version.state["silver_balances"],
            orders_table.version(base_version.notes["silver_versions"]["orders"]).parts,
        )
    except ExpiredVersionError:
        return [], []
