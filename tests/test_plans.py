"""Check the core jobs' scans and shuffles. Regressions here affect performance, not correctness."""

import re

import pytest

from smeltery.history.orders import status_transitions
from smeltery.history.states import build_scd2_history
from smeltery.plans.marts import category_revenue, customer_spend, status_summary
from smeltery.plans.silver import current_rows, current_rows_as_of, open_silver_table
from smeltery.queries.export import EXPORT_RUN, open_history, open_source
from smeltery.sources.files import write_measured
from tests.support import plan_of, settings

pytestmark = pytest.mark.usefixtures("no_broadcast")


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.fixture
def source(spark, large_export):
    return open_source(spark, large_export)


@pytest.fixture
def landed(spark, large_export):
    return open_history(spark, large_export)


def get_shuffle_keys(df) -> list[str]:
    """Return the first key of each shuffle, last shuffle first; single-partition shuffles give an empty string."""
    return re.findall(
        r"Exchange (?:hashpartitioning\((\w+)|SinglePartition)", plan_of(df)
    )


def get_scanned_columns(df) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan_of(df))
    ]


def test_silver_uses_one_scan_and_one_shuffle(landed):
    current = current_rows(landed("orders"), "order_id")
    assert (len(get_scanned_columns(current)), get_shuffle_keys(current)) == (
        1,
        ["order_id"],
    )


def test_silver_write_adds_no_shuffle_and_upsert_shuffles_each_side_once(
    spark, tmp_path, landed, monkeypatch
):
    written_dfs = []

    def write_spy(df, *args):
        written_dfs.append(df)
        return write_measured(df, *args)

    monkeypatch.setattr("smeltery.sources.versioned.write_measured", write_spy)
    for _ in range(2):
        open_silver_table(spark, str(tmp_path), "products").merge(landed("products"))
    # The upsert's third shuffle contains only the incoming batch's IDs.
    assert [get_shuffle_keys(df) for df in written_dfs] == [["product_id"], ["_id"] * 3]


def test_as_of_filter_is_pushed_down_to_scan(landed):
    snapshot = current_rows_as_of(landed("orders"), "order_id", EXPORT_RUN.run_time)
    assert "LessThanOrEqual(ingestion_timestamp" in plan_of(snapshot)


def test_category_revenue_prunes_scans_and_aggregates_before_join(source):
    mart = category_revenue(source("orders"), source("products"))
    assert get_scanned_columns(mart) == [
        ["order_id", "product_id", "total_amount", "status"],
        ["product_id", "category"],
    ]
    assert "EqualTo(status,completed)" in plan_of(mart)
    assert get_shuffle_keys(mart) == ["category", "product_id", "product_id"]
    assert "partial_sum(total_amount" in plan_of(mart).split("Join")[-1]


def test_customer_spend_join_reuses_aggregation_partitioning(source):
    assert get_shuffle_keys(customer_spend(source("orders"), source("customers"))) == [
        "customer_id",
        "customer_id",
    ]


def test_status_summary_aggregates_before_single_partition_shuffle(source):
    mart = status_summary(source("orders"))
    assert (get_scanned_columns(mart), get_shuffle_keys(mart)) == (
        [["order_id", "total_amount", "status"]],
        ["", "status"],
    )


def test_history_windows_share_one_shuffle_and_one_sort(landed):
    scd2_history = build_scd2_history(landed("customers"), "customer_id")
    transitions = status_transitions(landed("orders"))
    assert (get_shuffle_keys(scd2_history), get_shuffle_keys(transitions)) == (
        ["customer_id"],
        ["from_status", "order_id"],
    )
    assert (
        plan_of(scd2_history).count("Sort [")
        == plan_of(transitions).count("Sort [")
        == 1
    )
