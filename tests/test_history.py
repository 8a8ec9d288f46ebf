from datetime import date, datetime
from decimal import Decimal

from smeltery.history.deletions import deleted_ids
from smeltery.history.orders import revenue_restatements
from smeltery.history.states import (
    build_change_feed,
    get_daily_snapshots,
    build_scd2_history,
)
from smeltery.operators.latest import latest_by_key
from smeltery.operators.unions import union_all
from smeltery.queries.export import open_history
from smeltery.shop import SCHEMAS
from smeltery.stamps import Run, with_ingestion_metadata
from tests.support import create_dataframe, rows


def january_date(day: int) -> date:
    return date(2026, 1, day)


def create_january_batches(spark, schema, records_by_day: dict[int, list[tuple]]):
    return union_all(
        with_ingestion_metadata(
            create_dataframe(spark, schema, records),
            Run(f"run {day}", datetime(2026, 1, day)),
        )
        for day, records in records_by_day.items()
    )


def test_reappearing_id_emits_delete_and_insert_but_keeps_scd2_version(spark):
    snapshots = {
        1: [(1, "a")],
        2: [(2, None)],
        5: [(1, "a"), (2, None)],
        6: [(1, "b"), (2, None)],
        7: [(1, "a")],
    }
    bronze_df = create_january_batches(spark, "id int, value string", snapshots)
    id1_changes = [
        (1, "insert", "a"),
        (2, "delete", "a"),
        (5, "insert", "a"),
        (6, "update", "b"),
        (7, "update", "a"),
    ]
    id2_changes = [
        (2, january_date(2), "insert", None),
        (2, january_date(7), "delete", None),
    ]
    assert rows(build_change_feed(bronze_df, "id")) == rows(
        [(1, january_date(day), *rest) for day, *rest in id1_changes] + id2_changes
    )
    assert rows(build_scd2_history(bronze_df, "id")) == rows(
        [
            (1, 1, "a", january_date(1), january_date(6), False),
            (1, 2, "b", january_date(6), january_date(7), False),
            (1, 3, "a", january_date(7), None, True),
            (2, 1, None, january_date(2), None, True),
        ]
    )


def test_replaying_change_feed_reproduces_latest_snapshot(spark, odd_export):
    bronze_df = open_history(spark, odd_export)("orders")
    latest_changes_df = latest_by_key(
        build_change_feed(bronze_df, "order_id"), ["order_id"], ["change_date"]
    )
    replayed_df = latest_changes_df.filter("change_type <> 'delete'").drop(
        "change_date", "change_type"
    )
    latest_snapshot_df = (
        get_daily_snapshots(bronze_df, "order_id")
        .filter("ingestion_date = '2026-01-28'")
        .drop("ingestion_date")
    )
    assert rows(replayed_df) == rows(latest_snapshot_df) != rows([])


def test_deletion_detection_ignores_incomplete_snapshots_and_single_absences(spark):
    ids_by_day = {
        1: range(100),
        2: range(50, 60),
        3: range(1, 100),
        4: range(2, 100),
        5: [None],
    }
    bronze_df = create_january_batches(
        spark,
        "id int",
        {day: [(key,) for key in keys] for day, keys in ids_by_day.items()},
    )
    assert rows(deleted_ids(bronze_df, "id")) == rows(
        [(0, january_date(1), january_date(3), 2)]
    )
    assert rows(
        deleted_ids(bronze_df, "id", least_misses=1).select("record_id")
    ) == rows([(0,), (1,)])


def test_closed_month_is_restated_by_late_orders_and_refunds_but_not_duplicates(spark):
    def make_order(order_id, amount, status="completed", month=12):
        return (
            order_id,
            1,
            1,
            1,
            Decimal(amount),
            status,
            datetime(2025 + (month == 1), month, 1),
        )

    snapshots = {
        1: [make_order(1, 10)],
        2: [make_order(1, 10), make_order(2, 99, month=1)],
        3: [make_order(1, 10), make_order(3, 5)],
        4: [make_order(1, 10, "refunded"), make_order(3, 6)],
    }
    december = date(2025, 12, 1)
    restatements_df = revenue_restatements(
        create_january_batches(spark, SCHEMAS["orders"], snapshots)
    )
    expected = [
        (january_date(1), 1, 10, 10, True),
        (january_date(3), 1, 5, 15, False),
        (january_date(4), -1, -9, 6, False),
    ]
    assert rows(restatements_df) == rows((december, *row) for row in expected)
