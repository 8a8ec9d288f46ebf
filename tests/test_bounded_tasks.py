"""Test that each task sorts a bounded number of rows, regardless of row group size."""

from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from smeltery.operators.bounded import (
    run_with_bounded_shuffles,
    repartition_for_sort,
    latest_by_key_bounded,
)
from smeltery.operators.latest import latest_by_key
from smeltery.operators.ranking import with_dense_rank
from smeltery.queries import bronze, daily, gold, silver
from smeltery.sources.landing import BronzeTable
from tests.support import (
    assert_sorts_small_files_in_bounded_tasks,
    assert_matches_sql,
    assert_sorts_in_bounded_tasks,
    assert_aggregates_in_bounded_tasks,
    read_data_files,
    noting_writes,
    plan_of,
    rows,
    settings,
    get_shuffle_partition_counts,
    get_task_row_counts,
    tasks_of,
)

ROWS, TASK_ROWS = 20_000, 1000

CASES = {
    bronze.bronze_read_days: bronze.DAY_RANGE_SQL,
    bronze.bronze_append_history: bronze.BATCH_TOTALS_SQL,
    silver.silver_orders_latest: silver.CURRENT_ORDERS_SQL,
    silver.silver_upsert: silver.CURRENT_ORDERS_SQL,
    silver.silver_refine: silver.CURRENT_SHOP_SQL,
    silver.silver_withdraw_run: silver.ROLLBACK_OUTCOMES_SQL,
    gold.gold_build_marts: gold.ALL_MARTS_SQL,
    gold.gold_order_facts: gold.ORDER_FACTS_SQL,
    gold.gold_reconciliation: gold.MART_LEDGER_SQL,
    daily.daily_run: daily.MARTS_AFTER_RUN_SQL,
    daily.stage_metrics: daily.STAGE_COUNTS_SQL,
}

REFINE_QUERIES = [
    silver.silver_refine,
    gold.gold_build_marts,
    gold.gold_order_facts,
    gold.gold_reconciliation,
    daily.daily_run,
    daily.stage_metrics,
]

AGGREGATION_QUERIES = [
    gold.gold_build_marts,
    gold.gold_reconciliation,
    daily.daily_run,
    daily.stage_metrics,
]


@pytest.fixture
def row_group(spark, tmp_path):
    """Yield a factory for single-row-group Parquet tables with an `id` and the given columns."""

    def create_table(*column_exprs: str):
        path = str(tmp_path / uuid4().hex)
        spark.range(ROWS, numPartitions=1).selectExpr(
            "id", *column_exprs
        ).write.parquet(path)
        return spark.read.parquet(path)

    with tasks_of(TASK_ROWS):
        yield create_table


@pytest.mark.parametrize(
    ("key", "shuffles"),
    [
        ("id DIV 4", 1),
        ("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id DIV 4 END", 2),
    ],
)
def test_repartition_balances_uniform_and_skewed_keys_and_preserves_latest_rows(
    row_group, key, shuffles
):
    df = row_group(f"{key} AS key")
    repartitioned = repartition_for_sort(df, ["key"])
    latest = latest_by_key(repartitioned, ["key"], ["id"])
    assert (
        max(
            size
            for _, size in repartitioned.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 1.25 * TASK_ROWS
    )
    assert plan_of(latest).count("Exchange") == shuffles
    assert rows(repartitioned) == rows(df)
    assert rows(latest) == rows(latest_by_key(df, ["key"], ["id"]))


@pytest.mark.parametrize("size", [0, TASK_ROWS])
def test_input_within_task_limit_is_not_shuffled(row_group, size):
    df = row_group().filter(F.col("id") < size)
    assert repartition_for_sort(df, ["id"]) is df


def test_large_partition_with_map_and_dotted_columns_is_written_in_bounded_tasks(
    spark, row_group, tmp_path
):
    edge_case_columns = ["map('n', id) AS tags", "id AS `a.b`"]
    batch = row_group(
        *edge_case_columns, "2026 AS year", "1 AS month", "if(id % 10 = 0, 1, 2) AS day"
    )
    table = BronzeTable(spark, str(tmp_path / "bronze"))
    assert table.append(batch) == ROWS
    row_counts = [
        pq.read_metadata(file).num_rows for file in read_data_files(tmp_path / "bronze")
    ]
    assert max(row_counts) < 1.25 * TASK_ROWS
    assert (
        len(row_counts)
        <= max(ROWS / TASK_ROWS, spark.sparkContext.defaultParallelism) + 1
    )
    assert (
        spark.read.parquet(table.path).orderBy("id").collect()
        == batch.orderBy("id").collect()
    )


@pytest.mark.parametrize("query", CASES)
def test_queries_sort_history_in_bounded_tasks(spark, odd_export, query):
    assert_sorts_in_bounded_tasks(spark, query, CASES[query], odd_export)


@pytest.mark.usefixtures("no_broadcast")
def test_run_with_too_many_ids_to_broadcast_is_rolled_back_in_bounded_tasks(
    spark, odd_export
):
    assert_sorts_in_bounded_tasks(
        spark, silver.silver_withdraw_run, silver.ROLLBACK_OUTCOMES_SQL, odd_export
    )


@pytest.mark.parametrize(
    "key", ["id DIV 4", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id END", "7"]
)
def test_sort_tasks_are_bounded_before_and_after_shuffle(row_group, monkeypatch, key):
    row_counts = []

    def latest_by_key_spy(input_df, keys, recency):
        latest = latest_by_key(input_df, keys, recency)
        row_counts.extend(get_task_row_counts(input_df) + get_task_row_counts(latest))
        return latest

    monkeypatch.setattr("smeltery.operators.bounded.latest_by_key", latest_by_key_spy)
    df = row_group(f"{key} AS key")
    assert rows(latest_by_key_bounded(df, ["key"], ["id"])) == rows(
        latest_by_key(df, ["key"], ["id"])
    )
    assert max(row_counts) < 1.25 * TASK_ROWS


@pytest.mark.parametrize("query", REFINE_QUERIES)
def test_small_file_history_is_sorted_in_bounded_tasks(spark, scattered_export, query):
    assert_sorts_small_files_in_bounded_tasks(
        spark, query, CASES[query], scattered_export
    )


@pytest.mark.usefixtures("no_broadcast")
def test_orders_join_customers_and_products_in_bounded_tasks(spark, odd_export):
    rows_per_task = 100
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}), tasks_of(
        rows_per_task
    ), noting_writes(spark) as written:
        result = gold.gold_order_facts(spark, odd_export)
        assert max(get_task_row_counts(written[-1])) < 2 * rows_per_task
        assert (
            plan_of(written[-1]).count("Exchange")
            == plan_of(written[-1]).count("REPARTITION_BY_NUM")
            == 4
        )
    assert_matches_sql(result, gold.ORDER_FACTS_SQL, odd_export)


@pytest.mark.parametrize(
    "key", ["id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id END"]
)
def test_large_aggregation_uses_bounded_tasks_and_preserves_session_conf(
    spark, row_group, key
):
    df = row_group(f"{key} AS key")
    original_conf = spark.conf.getAll
    with noting_writes(spark) as written:
        key_counts = run_with_bounded_shuffles(
            lambda input_df: input_df.groupBy("key").count(), df
        )
    assert max(get_task_row_counts(written[-1])) < 1.25 * TASK_ROWS
    assert (key_counts.sparkSession, spark.conf.getAll) == (spark, original_conf)
    assert rows(key_counts) == rows(df.groupBy("key").count())


@pytest.mark.parametrize("size", [0, TASK_ROWS])
def test_aggregation_within_task_limit_is_not_materialized(spark, row_group, size):
    df = row_group().filter(F.col("id") < size)
    with noting_writes(spark) as written:
        assert (
            run_with_bounded_shuffles(lambda input_df: input_df.distinct(), df).count()
            == size
        )
    assert written == []


def test_dense_rank_handles_high_cardinality_ties_and_nulls_in_bounded_tasks(
    spark, row_group
):
    df = row_group(
        "CASE WHEN id % 2 = 0 THEN 500 WHEN id % 3 > 0 THEN id - 999 END AS spent"
    )
    with noting_writes(spark) as written:
        ranked = with_dense_rank(df, "spent")
    plans = "\n".join(map(plan_of, [*written, ranked]))
    assert min(get_shuffle_partition_counts(plans, "_band|_level")) >= ROWS / TASK_ROWS
    assert rows(ranked) == rows(
        df.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("spent"))))
    )


@pytest.mark.parametrize("query", AGGREGATION_QUERIES)
def test_orders_are_aggregated_by_customer_and_product_in_bounded_tasks(
    spark, odd_export, query
):
    assert_aggregates_in_bounded_tasks(spark, query, CASES[query], odd_export)
