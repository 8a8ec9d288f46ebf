"""Stream-stream join of ingested orders and customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.operators.distinct import distinct_anti_join
from smeltery.operators.joins import semi_join_keys, join_dimension
from smeltery.operators.sizing import get_broadcast_threshold, estimate_size_bytes
from smeltery.operators.unions import union_all
from smeltery.plans.state import RangePartitionedState
from smeltery.sources.scratch import temporarily_stored
from smeltery.sources.versioned import CommitMetadata, VersionedTable
from smeltery.streaming.runner import StreamConfig, commit_each_batch

_JOIN_KEYS = ["customer_id", "run_id"]
_ORDER_COLUMNS = ["run_id", "order_id", "customer_id", "status", "total_amount"]
_CUSTOMER_COLUMNS = ["run_id", "customer_id", "country"]


def keep_orders_with_countries(
    orders: DataFrame,
    customers: DataFrame,
    table: VersionedTable,
    progress: StreamConfig,
) -> StreamingQuery:
    """Append each distinct order row, enriched with its customer's country from the same ingestion run.

    Either side may arrive arbitrarily late. Spark's stream-stream join would keep all guest account
    orders in one state partition indefinitely, so the join state is stored with the table instead,
    partitioned by run and customer ID range. Each micro-batch reads only the relevant partitions
    and salts hot keys in the join.
    """

    def process_batch(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        base_version = table.latest()
        state = RangePartitionedState(
            table,
            base_version.state["seen"] if base_version else [],
            "customer_id",
            scope=["run_id"],
        )
        with temporarily_stored(batch_df, "batch") as staged_df:
            # If the batch can be broadcast, prefilter the state with a semi join to avoid shuffling unrelated rows.
            # For a larger batch, the semi join would itself shuffle and sort both sides.
            can_broadcast = estimate_size_bytes(staged_df) <= get_broadcast_threshold(
                batch_df.sparkSession
            )
            state_df = state.near(staged_df)
            new_df = state.add(
                distinct_anti_join(
                    staged_df,
                    (
                        semi_join_keys(state_df, staged_df.distinct())
                        if can_broadcast
                        else state_df
                    ),
                )
            )
            known_customers = _select_customers(state_df)
            if can_broadcast:
                known_customers = semi_join_keys(
                    known_customers,
                    _select_orders(new_df).select(*_JOIN_KEYS).distinct(),
                )
            # Both sides are deduplicated and every pair includes a new row, so no match is emitted twice.
            new_order_matches = _join_orders_to_customers(
                _select_orders(new_df),
                known_customers.unionByName(_select_customers(new_df)),
            )
            late_customer_matches = _join_orders_to_customers(
                _select_orders(state_df), _select_customers(new_df)
            )
            joined_part = table.write(
                new_order_matches.unionByName(late_customer_matches)
            )
        parts = [
            *(table.consolidated(base_version.parts) if base_version else []),
            joined_part,
        ]
        table.commit(
            base_version, "append", parts, {"seen": state.parts}, commit_metadata
        )

    tagged_streams = [
        orders.select(*_ORDER_COLUMNS, F.lit(True).alias("is_order")),
        customers.select(*_CUSTOMER_COLUMNS, F.lit(False).alias("is_order")),
    ]
    return commit_each_batch(
        union_all(tagged_streams).dropna(subset=_JOIN_KEYS),
        progress,
        table,
        process_batch,
    )


def _select_orders(df: DataFrame) -> DataFrame:
    return df.filter("is_order").select(*_ORDER_COLUMNS)


def _select_customers(df: DataFrame) -> DataFrame:
    return df.filter("NOT is_order").select(*_CUSTOMER_COLUMNS)


def _join_orders_to_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return join_dimension(orders, customers, _JOIN_KEYS).select(
        *_ORDER_COLUMNS, "country"
    )
