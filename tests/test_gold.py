import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from smeltery.operators.ranking import filter_top_ranks
from smeltery.plans.backfill import backfill_category_revenue, open_backfill_table
from smeltery.plans.bronze import ingest
from smeltery.plans.catch_up import refresh_stale_marts
from smeltery.plans.changes import changes_by_batch
from smeltery.plans.gold import MARTS, build_marts, open_gold_table
from smeltery.plans.incremental import (
    refresh_category_revenue,
    refresh_leaderboard,
    refresh_status_summary,
)
from smeltery.plans.marts import (
    category_revenue,
    customer_ranking,
    customer_spend,
    status_summary,
)
from smeltery.plans.silver import current_rows, refine, silver_source, open_silver_table
from smeltery.plans.state import RangePartitionedState
from smeltery.quality.reconciliation import UnbalancedMartError, reconcile_marts
from smeltery.queries.export import EXPORT_RUN, read_history_tables, open_source
from smeltery.sources.versioned import VersionedTable
from smeltery.stamps import Run, ingested_before, with_ingestion_metadata
from tests.support import InjectedFailure, create_dataframe, rows, stop

ORDER_SCHEMA = "order_id bigint, customer_id bigint, product_id bigint, total_amount decimal(12,2), status string"
PRODUCT_SCHEMA = "product_id bigint, category string"


@pytest.fixture
def shop(spark):
    """Return sample tables with null and orphaned foreign keys, null values, a tie, and a customer without orders."""
    orders = [
        (1, 10, 100, Decimal(5), "completed"),
        (2, 10, 101, Decimal(7), "pending"),
        (3, 11, 100, Decimal(12), "completed"),
        (4, None, 100, None, "completed"),
        (5, 99, 999, Decimal(1), None),
    ]
    customers = [
        (10, "A", "B", "PL"),
        (11, None, "C", "US"),
        (12, "Z", "Z", "DE"),
        (None, "N", "N", "NO"),
    ]
    return {
        "orders": create_dataframe(spark, ORDER_SCHEMA, orders),
        "products": create_dataframe(
            spark, PRODUCT_SCHEMA, [(100, "Books"), (101, None)]
        ),
        "customers": create_dataframe(
            spark,
            "customer_id bigint, first_name string, last_name string, country string",
            customers,
        ),
    }


def test_category_revenue_counts_null_amount_orders_but_excludes_them_from_average(
    shop,
):
    assert rows(category_revenue(shop["orders"], shop["products"])) == rows(
        [("Books", 17, 3, Decimal("8.5"))]
    )
    assert rows(category_revenue(shop["orders"], shop["products"], "pending")) == rows(
        [(None, 7, 1, 7)]
    )


def test_status_summary_includes_null_status(shop):
    expected = [("completed", 3, 17, 60.0), ("pending", 1, 7, 20.0), (None, 1, 1, 20.0)]
    assert rows(status_summary(shop["orders"])) == rows(expected)


def test_ranking_gives_ties_equal_rank_and_excludes_unknown_customers(shop):
    expected = [(10, "A B", "PL", 12, 2, 1), (11, None, "US", 12, 1, 1)]
    assert rows(customer_ranking(shop["orders"], shop["customers"])) == rows(expected)


def test_percentages_round_half_up_and_are_null_without_ids(spark):
    orders_df = create_dataframe(
        spark,
        ORDER_SCHEMA,
        [(n, 1, 1, None, "a" if n < 29 else "b") for n in range(800)],
    )
    assert dict(
        status_summary(orders_df).select("status", "pct_of_total").collect()
    ) == {"a": 3.63, "b": 96.38}
    null_ids_df = create_dataframe(spark, ORDER_SCHEMA, [(None, 1, 1, None, "a")])
    assert rows(status_summary(null_ids_df)) == rows([("a", 0, None, None)])


def test_reconciliation_fails_for_mart_with_missing_row(shop):
    marts = {name: build_mart(shop.get) for name, build_mart in MARTS.items()}
    assert reconcile_marts(shop.get, marts.get).count() == 3
    marts["top_customers"] = marts["top_customers"].filter("customer_id <> 11")
    with pytest.raises(UnbalancedMartError, match="top_customers"):
        reconcile_marts(shop.get, marts.get)


class TestIncrementalRefresh:
    @pytest.fixture
    def mart(self, spark, tmp_path):
        return VersionedTable(spark, str(tmp_path))

    @pytest.fixture
    def refresh(self, spark, mart):
        def refresh_for_day(day, orders=(), products=()):
            run = Run(f"run {day}", datetime(2026, 1, day))
            batch_dfs = [
                create_dataframe(spark, ORDER_SCHEMA, orders),
                create_dataframe(spark, PRODUCT_SCHEMA, products),
            ]
            refresh_category_revenue(
                mart, *[with_ingestion_metadata(df, run) for df in batch_dfs]
            )
            return rows(mart.read())

        return refresh_for_day

    def test_updates_retract_previous_contributions(self, refresh):
        sale = (1, 10, 100, Decimal(5), "completed")
        assert refresh(1, orders=[sale]) == rows([])
        assert refresh(2, products=[(100, "Books")]) == rows([("Books", 5, 1, 5)])
        assert refresh(4, [(1, 10, 100, None, "completed")], [(100, None)]) == rows(
            [(None, None, 1, None)]
        )
        assert refresh(3, [sale], [(100, "Home")]) == rows([(None, None, 1, None)])
        assert refresh(5, orders=[(1, 10, 100, Decimal(5), "refunded")]) == rows([])

    def test_failed_or_repeated_refresh_does_not_double_count(
        self, mart, refresh, monkeypatch
    ):
        initial_rows = refresh(
            1, [(1, 10, 100, Decimal(5), "completed")], [(100, "Books")]
        )
        new_orders = [
            (2, 10, 100, Decimal(7), "completed"),
            (None, 10, 100, Decimal(3), "completed"),
        ]
        with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
            patch.setattr(mart, "commit", stop)
            refresh(2, new_orders)
        assert rows(mart.read()) == initial_rows
        assert (
            refresh(2, new_orders)
            == refresh(2, new_orders)
            == rows([("Books", 15, 2, 5)])
        )

    def test_rejects_mart_without_state(self, mart, shop):
        mart.publish(status_summary(shop["orders"]))
        with pytest.raises(ValueError, match="no state"):
            refresh_status_summary(mart, shop["orders"])


def test_state_lookup_prunes_partitions_outside_batch_id_ranges(spark, tmp_path):
    state = RangePartitionedState(VersionedTable(spark, str(tmp_path)), [], "id")
    state.add(create_dataframe(spark, "id bigint", [(2**30,)]))
    for file in tmp_path.rglob("*.parquet"):
        # Intentionally corrupt the file so the test fails if it is read.
        file.write_bytes(b"not parquet")
    state.add(create_dataframe(spark, "id bigint", [(None,), (1,), (2,)]))
    assert rows(
        state.matching(create_dataframe(spark, "id int", [(None,), (1,), (3,)]), ["id"])
    ) == rows([(None,), (1,)])


def test_changes_include_only_superseding_rows_and_replace_latest_prior_version(spark):
    def create_batch(day: int, records: list[tuple]):
        return with_ingestion_metadata(
            create_dataframe(spark, "id bigint, value string", records),
            Run("run", datetime(2026, 1, day)),
        )

    history_df = (
        create_batch(1, [(None, "old"), (1, "oldest")])
        .union(create_batch(2, [(1, "old")]))
        .union(create_batch(3, [(2, "same")]))
    )
    changes_df = changes_by_batch(
        history_df,
        create_batch(3, [(None, "new"), (1, "new"), (2, "same"), (-1, "new")]),
        "id",
    )
    assert dict(changes_df.select("id", "replaced.value").collect()) == {
        None: "old",
        1: "old",
        -1: None,
    }


def test_incremental_leaderboard_matches_full_recompute_as_ranks_change(
    spark, tmp_path
):
    mart, rng, current_orders = (
        VersionedTable(spark, str(tmp_path)),
        random.Random(1),
        {},
    )
    customer_columns = dict.fromkeys(["first_name", "last_name", "country"], F.lit("a"))
    customers_df = spark.range(14).toDF("customer_id").withColumns(customer_columns)
    batches = [
        {n: (n, Decimal(n)) for n in range(16)},
        {0: (0, Decimal(50))},
        {n: (n, None) for n in (0, 13, 12)},
    ]
    batches += [
        {
            rng.randrange(20): (rng.randrange(16), Decimal(rng.randrange(20)))
            for _ in range(3)
        }
        for _ in range(7)
    ]
    for day, batch in enumerate(batches, 1):
        current_orders |= batch
        batch_df, all_orders_df = (
            create_dataframe(
                spark,
                ORDER_SCHEMA,
                [
                    (n, customer_id, 1, amount, "a")
                    for n, (customer_id, amount) in orders.items()
                ],
            )
            for orders in (batch, current_orders)
        )
        refresh_leaderboard(
            mart,
            with_ingestion_metadata(batch_df, Run("run", datetime(2026, 1, day))),
            customers_df,
            last_rank=2,
        )
        assert rows(mart.read()) == rows(
            filter_top_ranks(
                customer_spend(all_orders_df, customers_df), "total_spent", 2
            )
        )
    assert mart.version().state["contenders"][0].rows < 10


def test_only_stale_marts_are_refreshed_after_merges_and_restores(
    spark, tmp_path, shop
):
    silver_path = f"{tmp_path}/silver"
    gold_path = f"{tmp_path}/gold"

    def merge_into_silver(table_name: str, day: int, df) -> None:
        open_silver_table(spark, silver_path, table_name).merge(
            with_ingestion_metadata(df, Run("run", datetime(2026, 1, day)))
        )

    def refresh_and_get_versions() -> list[int]:
        refresh_stale_marts(spark, silver_path, gold_path)
        for mart_name, build_mart in MARTS.items():
            assert rows(open_gold_table(spark, gold_path, mart_name).read()) == rows(
                build_mart(silver_source(spark, silver_path))
            )
        return [
            open_gold_table(spark, gold_path, mart_name).version().number
            for mart_name in MARTS
        ]

    for table_name, df in shop.items():
        merge_into_silver(table_name, 1, df)
    assert refresh_and_get_versions() == [0, 0, 0]
    merge_into_silver(
        "products", 2, create_dataframe(spark, PRODUCT_SCHEMA, [(100, "Home")])
    )
    assert refresh_and_get_versions() == [1, 0, 0]
    merge_into_silver(
        "orders",
        2,
        create_dataframe(
            spark,
            ORDER_SCHEMA,
            [(2, 12, 101, Decimal(9), "completed"), (6, 10, 100, None, "new")],
        ),
    )
    assert refresh_and_get_versions() == [2, 1, 1]
    open_silver_table(spark, silver_path, "orders").restore(0)
    open_silver_table(spark, silver_path, "orders").expire(keep=1)
    assert refresh_and_get_versions() == [3, 2, 2]


def test_silver_and_gold_support_orc_and_externally_written_tables(
    spark, tmp_path, odd_export
):
    bronze_path, silver_path, gold_path = (
        f"{tmp_path}/{layer}" for layer in ("bronze", "silver", "gold")
    )
    source = open_source(spark, odd_export)
    ingest(spark, source, bronze_path, EXPORT_RUN)
    refine(
        spark,
        bronze_path,
        silver_path,
        file_format="orc",
        tables=["customers", "orders"],
    )
    source("products").write.orc(f"{silver_path}/products")
    silver_files_before = set(tmp_path.glob("silver/**/*"))
    build_marts(spark, silver_path, gold_path, file_format="orc")
    for mart_name, build_mart in MARTS.items():
        assert rows(
            spark.read.orc(open_gold_table(spark, gold_path, mart_name).locate())
        ) == rows(build_mart(source))
    assert set(tmp_path.glob("silver/**/*")) == silver_files_before
    assert list(tmp_path.glob("silver/orders/data/*/year=2026/month=2/day=1/*.orc"))


def test_backfill_overwrites_only_requested_date_partitions(
    spark, tmp_path, odd_export
):
    orders_df, products_df = read_history_tables(
        spark, odd_export, "orders", "products"
    )
    table = open_backfill_table(spark, str(tmp_path))
    date_between_ingestions = date(2025, 12, 24)
    backfill_category_revenue(table, orders_df, products_df)
    initial_rows = rows(table.read())
    backfill_category_revenue(
        table, orders_df, products_df, [date(2025, 12, 1), date_between_ingestions]
    )

    as_of_filter = ingested_before(date_between_ingestions)
    orders_as_of_df = current_rows(orders_df.filter(as_of_filter), "order_id")
    expected_df = category_revenue(
        orders_as_of_df, current_rows(products_df.filter(as_of_filter), "product_id")
    )
    assert rows(table.read()) == initial_rows + rows(
        (date_between_ingestions, *row) for row in expected_df.collect()
    )
    assert list(tmp_path.glob("data/*/as_of_date=2025-12-24"))
