"""Check that input splits bound the data each task sorts or aggregates, regardless of table size."""

import pytest

from smeltery.queries import bronze, daily, gold, quality, silver
from smeltery.sources.splits import read_in_small_splits
from tests.support import (
    assert_reads_in_small_splits,
    plan_of,
    rows,
    settings,
    get_split_sizes,
)

CASES = {
    quality.bronze_batch_audit: quality.BATCH_AUDIT_SQL,
    bronze.bronze_append_history: bronze.BATCH_TOTALS_SQL,
    bronze.bronze_read_days: bronze.DAY_RANGE_SQL,
    gold.gold_build_marts: gold.ALL_MARTS_SQL,
    gold.gold_order_facts: gold.ORDER_FACTS_SQL,
    gold.gold_reconciliation: gold.MART_LEDGER_SQL,
    silver.silver_orders_latest: silver.CURRENT_ORDERS_SQL,
    silver.silver_refine: silver.CURRENT_SHOP_SQL,
    silver.silver_withdraw_run: silver.ROLLBACK_OUTCOMES_SQL,
    daily.daily_run: daily.MARTS_AFTER_RUN_SQL,
    daily.stage_metrics: daily.STAGE_COUNTS_SQL,
}


@pytest.fixture
def read_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("smeltery.sources.splits.SPLIT_BYTES", 2000)
    spark.range(1000, numPartitions=1).write.parquet(str(tmp_path / "ids"))
    return lambda: read_in_small_splits(
        spark, lambda reader: reader.parquet(str(tmp_path / "ids"))
    )


def test_small_splits_preserve_all_rows_and_session_state(spark, read_ids):
    original_conf = spark.conf.getAll
    ids = read_ids()
    assert max(get_split_sizes(ids)) == 2000
    assert rows(ids.join(ids, "id")) == rows(spark.range(1000))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,7)]" in plan_of(
        ids.filter("id = 7")
    )
    assert (ids.sparkSession, spark.conf.getAll) == (spark, original_conf)
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'scan_*'").isEmpty()


def test_smaller_session_split_size_takes_precedence(spark, read_ids):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert max(get_split_sizes(read_ids())) == 1000


def test_small_split_reads_inherit_other_session_settings(spark, read_ids, tmp_path):
    with settings(spark, {"spark.sql.files.ignoreMissingFiles": "true"}):
        ids = read_ids()
        next((tmp_path / "ids").glob("*.parquet")).unlink()
        assert ids.collect() == []


@pytest.mark.parametrize("query", CASES)
def test_queries_read_history_in_small_splits(spark, odd_export, query):
    assert_reads_in_small_splits(spark, query, CASES[query], odd_export)
