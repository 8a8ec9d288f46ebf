"""Streaming tests. The `stream` fixture restarts the query between micro-batches and replays one committed batch."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from smeltery.plans.gold import MARTS, open_gold_table
from smeltery.plans.marts import category_revenue, customer_ranking, status_summary
from smeltery.plans.silver import current_rows, open_silver_table
from smeltery.queries.export import open_history, open_source
from smeltery.shop import PRIMARY_KEYS, SCHEMAS
from smeltery.sources.landing import BronzeTable
from smeltery.sources.versioned import VersionedTable
from smeltery.stamps import METADATA_COLUMNS, schema_with_metadata
from smeltery.streaming.layers import (
    keep_silver,
    stream_to_silver_and_gold,
    land_arrivals,
)
from smeltery.streaming.marts import (
    keep_daily_category_revenue,
    keep_leaderboard,
    keep_status_summary,
)
from smeltery.streaming.matching import keep_orders_with_countries
from smeltery.streaming.runner import StreamConfig, read_parquet_stream
from smeltery.streaming.sessions import keep_sessions
from smeltery.streaming.versions import keep_distinct_versions
from tests.support import create_dataframe, noting_writes, plan_of, rows


@pytest.fixture
def stream(spark, tmp_path):
    """Run `job(*streams, *job_args, config)` with each input DataFrame split into three batches in row order."""

    def run(input_dfs, job, *job_args, keep_versions=None):
        checkpoint_dir = tmp_path / "progress"
        input_dirs = [tmp_path / f"inbox{index}" for index in range(len(input_dfs))]
        for batch_id in range(3):
            for input_dir, df in zip(input_dirs, input_dfs):
                input_dir.mkdir(exist_ok=True)
                arrow_table = df.toArrow()
                batch_size = -(-len(arrow_table) // 3)
                pq.write_table(
                    arrow_table.slice(batch_id * batch_size, batch_size),
                    input_dir / f"{batch_id}.parquet",
                )
            if batch_id == 2:
                # Simulate a crash after the table commit but before the checkpoint commit.
                for name in ("1", ".1.crc"):
                    (checkpoint_dir / "commits" / name).unlink()
            streams = [
                read_parquet_stream(spark, str(path), df.schema)
                for path, df in zip(input_dirs, input_dfs)
            ]
            job(
                *streams,
                *job_args,
                StreamConfig(str(checkpoint_dir), keep_versions=keep_versions),
            ).awaitTermination()

    return run


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


@pytest.fixture
def source(spark, odd_export):
    return open_source(spark, odd_export)


@pytest.fixture
def landed(spark, odd_export):
    return open_history(spark, odd_export)


def test_each_batch_is_ingested_once_with_unique_run_id(
    spark, tmp_path, stream, source
):
    bronze = BronzeTable(spark, str(tmp_path / "bronze"))
    stream([source("orders")], land_arrivals, bronze)
    assert rows(bronze.read().drop(*METADATA_COLUMNS)) == rows(source("orders"))
    metadata_rows = bronze.read().select(*METADATA_COLUMNS).distinct().collect()
    assert len(metadata_rows) == len({row.run_id for row in metadata_rows}) == 3
    for row in metadata_rows:
        assert (
            row.ingestion_timestamp.date()
            == row.ingestion_date
            == date(row.year, row.month, row.day)
        )


def test_running_stream_picks_up_new_files(spark, tmp_path, landed):
    input_dir = tmp_path / "inbox"
    schema = schema_with_metadata(SCHEMAS["products"])
    input_dir.mkdir()
    silver = open_silver_table(spark, str(tmp_path), "products")
    config = StreamConfig(str(tmp_path / "progress"), interval="100 milliseconds")
    query = keep_silver(
        read_parquet_stream(spark, str(input_dir), schema), silver, config
    )
    try:
        pq.write_table(landed("products").toArrow(), tmp_path / "draft.parquet")
        (tmp_path / "draft.parquet").rename(input_dir / "arrived.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(silver.read()) == rows(current_rows(landed("products"), "product_id"))


def test_silver_contains_latest_record_per_key(spark, tmp_path, stream, landed):
    silver = open_silver_table(spark, str(tmp_path), "orders")
    stream([landed("orders")], keep_silver, silver)
    assert rows(silver.read()) == rows(current_rows(landed("orders"), "order_id"))
    assert len(silver.history()) == 3


def test_all_marts_match_batch_marts_with_late_arriving_dimensions(
    spark, tmp_path, stream, landed
):
    def start_pipeline(customers, orders, products, config):
        streams = {"customers": customers, "orders": orders, "products": products}
        return stream_to_silver_and_gold(
            streams.get, f"{tmp_path}/silver", f"{tmp_path}/gold", config
        )

    inputs = [
        landed(name) if name == "orders" else landed(name).orderBy(key)
        for name, key in PRIMARY_KEYS.items()
    ]
    stream(inputs, start_pipeline, keep_versions=1)
    for mart, build in MARTS.items():
        expected = build(lambda name: current_rows(landed(name), PRIMARY_KEYS[name]))
        assert rows(open_gold_table(spark, f"{tmp_path}/gold", mart).read()) == rows(
            expected
        )


def test_running_stream_joins_products_published_after_start(
    spark, tmp_path, table, source
):
    input_dir = tmp_path / "inbox"
    products_table = VersionedTable(spark, str(tmp_path / "products"))
    input_dir.mkdir()
    orders = source("orders").dropna(subset=["order_date"])
    products_table.publish(source("products").limit(0))
    config = StreamConfig(str(tmp_path / "progress"), interval="100 milliseconds")
    orders_stream = read_parquet_stream(spark, str(input_dir), orders.schema)
    query = keep_daily_category_revenue(
        orders_stream, lambda _: products_table.read(), table, config
    )
    try:
        products_table.publish(source("products"))
        pq.write_table(orders.toArrow(), tmp_path / "draft.parquet")
        (tmp_path / "draft.parquet").rename(input_dir / "arrived.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    marts = table.read(), category_revenue(orders, source("products"))
    order_counts = [mart.agg(F.sum("order_count")).first()[0] for mart in marts]
    assert order_counts[0] == order_counts[1] > 0


def test_status_summary_matches_batch_mart(stream, table, landed):
    stream([landed("orders")], keep_status_summary, table)
    assert rows(table.read()) == rows(
        status_summary(current_rows(landed("orders"), "order_id"))
    )


def test_expiring_versions_deletes_their_folders_and_preserves_state(
    tmp_path, stream, table, landed
):
    stream([landed("orders")], keep_status_summary, table, keep_versions=1)
    (version,) = table.history()
    assert {folder.name for folder in tmp_path.glob("table/data/*")} == version.folders
    assert rows(table.read()) == rows(
        status_summary(current_rows(landed("orders"), "order_id"))
    )


@pytest.mark.usefixtures("no_broadcast")
def test_leaderboard_matches_top_ranks_of_batch_mart(stream, table, source, landed):
    def start_top_five_query(orders, mart, config):
        return keep_leaderboard(orders, source, mart, config, last_rank=5)

    stream([landed("orders")], start_top_five_query, table)
    ranking = customer_ranking(
        current_rows(landed("orders"), "order_id"), source("customers")
    )
    assert rows(table.read()) == rows(ranking.filter("rank <= 5"))


@pytest.mark.usefixtures("far_time_zone")
def test_daily_revenue_counts_each_order_once_including_late_data(
    stream, table, source
):
    orders = source("orders")
    products = source("products")
    stream(
        [orders.orderBy(F.desc("order_date"))],
        keep_daily_category_revenue,
        source,
        table,
    )
    actual_totals = (
        table.read()
        .groupBy("category")
        .agg(F.sum("total_revenue"), F.sum("order_count"))
    )
    expected_totals = category_revenue(orders.dropna(subset=["order_date"]), products)
    assert rows(actual_totals) == rows(expected_totals.drop("avg_order_value"))
    expected_daily = category_revenue(
        orders.filter("CAST(order_date AS DATE) = '2025-12-01'"), products
    )
    assert (
        rows(table.read().filter("order_day = '2025-12-01'").drop("order_day"))
        == rows(expected_daily)
        != rows([])
    )


def test_deduplicates_record_versions(stream, table, landed):
    stream([landed("orders")], keep_distinct_versions, table)
    assert rows(table.read()) == rows(
        landed("orders").drop(*METADATA_COLUMNS).distinct()
    )


@pytest.mark.usefixtures("no_broadcast")
def test_orders_join_customers_regardless_of_arrival_order(stream, table, landed):
    orders = landed("orders")
    customers = landed("customers")
    stream([orders, customers.orderBy("run_id")], keep_orders_with_countries, table)
    joined_df = orders.join(customers, ["run_id", "customer_id"]).select(
        *table.read().columns
    )
    assert rows(table.read()) == rows(joined_df.distinct())


@pytest.mark.usefixtures("far_time_zone")
def test_late_order_merges_two_sessions(spark, tmp_path, stream):
    start = datetime(2025, 3, 9, 1, 45)
    half_hour = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    after_gap = start + 3 * half_hour + epsilon
    events = [
        (1, start, 1),
        (None, start, 1),
        (1, start + 2 * half_hour, 2),
        (1, after_gap, None),
    ]
    events += [(1, start + half_hour, 4), (1, None, 8)]
    orders = [
        (i, cust_id, 1, 1, amount and Decimal(amount), None, ts)
        for i, (cust_id, ts, amount) in enumerate(events)
    ]
    sessions = VersionedTable(spark, str(tmp_path / "sessions"))
    stream(
        [create_dataframe(spark, SCHEMAS["orders"], orders)], keep_sessions, sessions
    )
    assert sessions.read(1).count() == 3
    assert rows(sessions.read()) == rows(
        [(1, start, start + 2 * half_hour, 3, 7), (1, after_gap, after_gap, 1, None)]
    )


@pytest.mark.usefixtures("no_broadcast")
def test_large_batch_detects_new_rows_in_one_shuffle(spark, stream, table, landed):
    orders, customers = (
        landed(name).union(landed(name)) for name in ("orders", "customers")
    )
    with noting_writes(spark) as written_dfs:
        stream([orders, customers], keep_orders_with_countries, table)
    pre_join_plans = [plan_of(df) for df in written_dfs if "is_order" in df.columns]
    assert (
        sum(plan.count("ENSURE_REQUIREMENTS") for plan in pre_join_plans)
        == len(table.history())
        == 3
    )
    joined_df = orders.join(
        customers.select("run_id", "customer_id", "country"), ["run_id", "customer_id"]
    )
    assert rows(table.read()) == rows(
        joined_df.select(*table.read().columns).distinct()
    )
