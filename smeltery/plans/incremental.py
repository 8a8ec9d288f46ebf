"""Incremental mart refreshes that read only new Bronze rows.

Each mart version stores the state it was computed from: the current rows so far and their aggregate balances.
The mart and its state are committed atomically, so a failed refresh leaves both unchanged, and a restored
version can be refreshed again. Late and duplicate batches are supported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.concurrency import run_concurrently
from smeltery.operators.joins import anti_join_keys
from smeltery.operators.ranking import filter_top_ranks
from smeltery.operators.unions import union_all
from smeltery.plans.changes import (
    aggregate_balances,
    build_order_deltas,
    changes_by_batch,
    totals_from_balances,
)
from smeltery.plans.marts import (
    category_revenue_from_totals,
    completed,
    customer_spend_from_totals,
    status_summary_from_totals,
)
from smeltery.plans.silver import current_rows, prune_columns
from smeltery.plans.state import RangePartitionedState
from smeltery.sources.scratch import temporarily_stored
from smeltery.sources.versioned import CommitMetadata, Version, VersionedTable

LEADERBOARD_RANKS = 100


def refresh_category_revenue(
    mart: VersionedTable,
    orders: DataFrame,
    products: DataFrame,
    notes: CommitMetadata | None = None,
) -> Version:
    """Update revenue per category with newly ingested orders and products.

    Balances are stored per product, so when a product changes category its revenue is reassigned
    without rereading its orders.
    """
    refresh = _IncrementalRefresh(mart)
    totals, current_products = run_concurrently(
        orders.sparkSession,
        lambda: refresh.book(completed(refresh.order_bookings(orders)), "product_id"),
        lambda: refresh.current_products(products),
    )
    return refresh.commit(category_revenue_from_totals(totals, current_products), notes)


def refresh_status_summary(
    mart: VersionedTable, orders: DataFrame, notes: CommitMetadata | None = None
) -> Version:
    """Update the status summary with newly ingested orders."""
    refresh = _IncrementalRefresh(mart)
    totals = refresh.book(refresh.order_bookings(orders), "status")
    return refresh.commit(status_summary_from_totals(totals), notes)


def refresh_leaderboard(
    mart: VersionedTable,
    orders: DataFrame,
    customers: DataFrame,
    last_rank: int = LEADERBOARD_RANKS,
    notes: CommitMetadata | None = None,
) -> Version:
    """Update the leaderboard of top-spending `customers` with newly ingested orders.

    A correction can drop a customer from the leaderboard, so every customer's deltas are stored in a ledger.
    A refresh reads only the deltas of the customers in the batch, plus the candidates ranked within twice
    `last_rank`. The full ledger is reaggregated only when the candidates fill fewer than `last_rank` ranks.
    """
    refresh = _IncrementalRefresh(mart)
    ledger = RangePartitionedState(
        mart, refresh.state.get("ledger", []), "customer_id", reduce=_customer_balances
    )
    deltas = ledger.add(_customer_balances(refresh.order_bookings(orders)))
    refresh.state["ledger"] = ledger.parts

    def get_top_customers(totals: DataFrame, num_ranks: int) -> DataFrame:
        return filter_top_ranks(
            customer_spend_from_totals(totals, customers), "total_spent", num_ranks
        )

    def select_candidates(totals: DataFrame) -> tuple[int, DataFrame]:
        """Return the number of ranks filled and the totals at or above the cutoff, including unknown customers."""
        num_ranks, cutoff = (
            get_top_customers(totals, 2 * last_rank)
            .agg(F.max("rank"), F.max_by("total_spent", "rank"))
            .first()
        )
        return num_ranks or 0, (
            totals if cutoff is None else totals.filter(F.col("amount_sum") >= cutoff)
        )

    num_ranks = 0
    if "contenders" in refresh.state:
        previous = mart.scan(refresh.state["contenders"])
        spend = F.struct("amount_sum")
        updated = _customer_totals(ledger.matching(deltas, ["customer_id"]))
        qualifying = updated.filter(spend >= previous.agg(F.min(spend)).scalar())
        num_ranks, candidates = select_candidates(
            anti_join_keys(previous, deltas.select("customer_id")).unionByName(
                qualifying
            )
        )
    if num_ranks < last_rank:
        _, candidates = select_candidates(_customer_totals(ledger.all_rows()))
    return refresh.commit(
        get_top_customers(refresh.keep("contenders", candidates), last_rank), notes
    )


class _IncrementalRefresh:
    """One step from a mart's latest version to its next. Nothing shows before `commit`."""

    def __init__(self, mart: VersionedTable) -> None:
        self._mart = mart
        self._base = mart.latest()
        if self._base and "orders" not in self._base.state:
            raise ValueError(
                "this mart was published whole and has no state to refresh from"
            )
        self.state = dict(self._base.state) if self._base else {}

    def order_bookings(self, orders: DataFrame) -> DataFrame:
        """Append the changes from a batch of orders to the order state and return the resulting deltas."""
        batch = prune_columns(
            orders, "order_id", ["customer_id", "product_id", "total_amount", "status"]
        )
        order_state = RangePartitionedState(
            self._mart, self.state.get("orders", []), "order_id", reduce=_current_orders
        )
        with temporarily_stored(current_rows(batch, "order_id"), "offered") as incoming:
            existing = order_state.matching(incoming, ["order_id"]).drop("replaced")
            changes = order_state.add(changes_by_batch(existing, incoming, "order_id"))
        self.state["orders"] = order_state.parts
        return build_order_deltas(changes)

    def current_products(self, products: DataFrame) -> DataFrame:
        """Upsert a batch of products into the product state and return all current products."""
        batch = prune_columns(products, "product_id", ["category"])
        return self.keep(
            "products", current_rows(self._with_kept("products", batch), "product_id")
        )

    def book(self, entries: DataFrame, by: str) -> DataFrame:
        """Apply deltas to the stored balances and return the updated order totals."""
        balances = aggregate_balances(self._with_kept("balances", entries), by).filter(
            "row_count > 0"
        )
        return totals_from_balances(self.keep("balances", balances), [by])

    def commit(self, df: DataFrame, notes: CommitMetadata | None) -> Version:
        return self._mart.commit(
            self._base, "refresh", [self._mart.write(df)], self.state, notes
        )

    def _with_kept(self, name: str, df: DataFrame) -> DataFrame:
        return (
            union_all([df, self._mart.scan(self.state[name])])
            if name in self.state
            else df
        )

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        self.state[name] = [self._mart.write(df)]
        return self._mart.scan(self.state[name])


def _current_orders(changes: DataFrame) -> DataFrame:
    return current_rows(changes.drop("replaced"), "order_id")


def _customer_balances(entries: DataFrame) -> DataFrame:
    return aggregate_balances(entries, "customer_id")


def _customer_totals(entries: DataFrame) -> DataFrame:
    return totals_from_balances(_customer_balances(entries), ["customer_id"])
