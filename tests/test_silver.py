from datetime import date, datetime
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from smeltery.plans.bronze import (
    open_bronze_table,
    import_history,
    ingest,
    ingest_batch,
)
from smeltery.plans.repairs import DeletionResult, propagate_deletes, roll_back_run
from smeltery.plans.silver import (
    current_rows,
    current_rows_as_of,
    get_current_values,
    refine,
    open_silver_table,
)
from smeltery.quality.reconciliation import diff_versions
from smeltery.queries.export import EXPORT_RUN, open_history, open_source
from smeltery.shop import PRIMARY_KEYS
from smeltery.sources.versioned import VersionedTable
from smeltery.stamps import DAY_COLUMNS, Run, ingested_before, with_ingestion_metadata
from smeltery.validation import MissingColumnsError, MissingSettingError
from tests.support import create_dataframe, plan_of, rows

FIRST = datetime(2024, 1, 1)
SECOND = datetime(2024, 1, 2)


@pytest.fixture
def history(spark):
    values = [
        (1, "old", None, "legacy"),
        (1, "mid", FIRST, "r1"),
        (1, "new", SECOND, "r2"),
        (2, "only", None, "legacy"),
        (3, "gone", FIRST, "r1"),
        (4, "b", SECOND, "r2"),
        (4, "a", SECOND, "r3"),
        (5, "filled", FIRST, "r1"),
        (5, None, SECOND, "r2"),
        (None, "x", FIRST, "r1"),
        (None, "y", SECOND, "r2"),
    ]
    return create_dataframe(
        spark,
        "key int, value string, ingestion_timestamp timestamp_ntz, run_id string",
        values,
    )


def test_current_rows_keeps_entire_latest_record_per_key(history):
    current = current_rows(history, "key")
    expected = {1: "new", 2: "only", 3: "gone", 4: "a", 5: None, None: "y"}
    assert dict(current.select("key", "value").collect()) == expected
    assert rows(current_rows(current, "key")) == rows(current)


def test_as_of_snapshot_excludes_later_rows(history):
    snapshot = current_rows_as_of(history, "key", FIRST)
    assert dict(snapshot.select("key", "value").collect()) == {
        1: "mid",
        2: "only",
        3: "gone",
        5: "filled",
        None: "x",
    }


def test_error_lists_missing_columns_in_sorted_order(history):
    with pytest.raises(MissingColumnsError, match=r"\['ingestion_timestamp', 'key'\]"):
        current_rows(history.select("value"), "key")


def test_column_pruning_preserves_current_values(spark, odd_export):
    history_df = open_history(spark, odd_export)("orders")
    expected = current_rows(history_df, "order_id").select("order_id", "quantity")
    assert rows(get_current_values(history_df, "order_id", ["quantity"])) == rows(
        expected
    )


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_upserts_in_any_order_match_full_rebuild(spark, tmp_path, odd_export, order):
    history_df = open_history(spark, odd_export)("orders")
    before_nov_1 = ingested_before(date(2025, 11, 1))
    before_jan_20 = ingested_before(date(2026, 1, 20))
    batch_filters = [before_nov_1, before_jan_20 & ~before_nov_1, ~before_jan_20]
    table = open_silver_table(spark, str(tmp_path), "orders")
    for index in (*order, order[0]):
        table.merge(history_df.filter(batch_filters[index]))
    assert rows(table.read()) == rows(current_rows(history_df, "order_id"))


@pytest.mark.usefixtures("no_broadcast")
def test_every_version_stores_one_row_per_id_and_is_read_without_a_shuffle(
    spark, tmp_path, odd_export
):
    history_df = open_history(spark, odd_export)("orders")
    table = open_silver_table(spark, str(tmp_path), "orders")
    bucket = F.pmod(F.hash(*history_df.columns), F.lit(6))
    for batch_index in range(6):
        version = table.merge(history_df.filter(bucket == batch_index))
        expected = rows(
            current_rows(history_df.filter(bucket <= batch_index), "order_id")
        )
        stored_df = VersionedTable(spark, table.path).read()
        assert version.rows == expected.total() and rows(stored_df) == expected
        assert "Exchange" not in plan_of(stored_df)


def test_merge_rewrites_only_parts_with_updated_rows(spark, tmp_path):
    def make_batch(ids: range, run_time: datetime):
        return with_ingestion_metadata(
            spark.range(ids.start, ids.stop).toDF("order_id"), Run("run", run_time)
        )

    table = open_silver_table(spark, str(tmp_path), "orders")
    (large_part,) = table.merge(make_batch(range(100), SECOND)).parts
    for noop_batch in (
        make_batch(range(100), SECOND),
        make_batch(range(50), FIRST),
        make_batch(range(0), SECOND),
    ):
        assert table.merge(noop_batch).parts == [large_part]
    table.merge(make_batch(range(100, 105), FIRST))
    latest_version = table.merge(make_batch(range(103, 106), SECOND))
    assert latest_version.parts[0] == large_part and [
        part.rows for part in latest_version.parts
    ] == [100, 3, 3]


def test_merge_evolves_schema_and_preserves_previous_version(spark, tmp_path):
    table = open_silver_table(spark, str(tmp_path), "customers")
    table.merge(
        with_ingestion_metadata(
            create_dataframe(spark, "customer_id int", [(1,), (2,)]), Run("a", FIRST)
        )
    )
    table.merge(
        with_ingestion_metadata(
            create_dataframe(
                spark, "customer_id bigint, country string", [(2, "Utopia")]
            ),
            Run("b", SECOND),
        )
    )
    assert "country" not in table.read(0).columns
    assert table.read().dtypes[:2] == [("customer_id", "bigint"), ("country", "string")]
    assert rows(table.read().select("customer_id", "country", "run_id")) == rows(
        [(1, None, "a"), (2, "Utopia", "b")]
    )


def test_version_diff_compares_values_and_ignores_ingestion_metadata(spark, tmp_path):
    table = open_silver_table(spark, str(tmp_path), "customers")
    old = create_dataframe(
        spark,
        "customer_id int, email string",
        [(1, "same"), (2, "a"), (3, "gone"), (None, "x")],
    )
    new = create_dataframe(
        spark,
        "customer_id int, email string, country string",
        [(1, "same", None), (2, "A", "B"), (4, "", "")],
    )
    for run, df in ((Run("a", FIRST), old), (Run("b", SECOND), new)):
        table.publish(with_ingestion_metadata(df, run))
    expected = [
        (2, "changed", "email,country"),
        (3, "removed", None),
        (4, "added", None),
    ]
    assert rows(diff_versions(table, "customer_id", 0)) == rows(expected)


def test_incremental_refine_reads_only_changed_partitions_and_matches_full_rebuild(
    spark, tmp_path, odd_export
):
    bronze = str(tmp_path / "bronze")
    silver = str(tmp_path / "silver")
    source = open_source(spark, odd_export)
    import_history(spark, open_history(spark, odd_export), bronze)
    refine(spark, bronze, silver)
    assert list((tmp_path / "silver").glob("orders/data/*/year=2026/month=1/day=24"))

    ingest(spark, source, bronze, EXPORT_RUN)
    late_order = source("orders").limit(1).replace({1: 999_999}, subset=["order_id"])
    ingest_batch(
        open_bronze_table(spark, bronze, "orders"),
        late_order,
        Run("late", datetime(2025, 12, 1, 9)),
    )
    counts = refine(spark, bronze, silver, incremental=True)
    assert [count.rows_in for count in counts] == [75, 600 + 601, 30]
    assert [
        count.rows_in for count in refine(spark, bronze, silver, incremental=True)
    ] == [0, 0, 0]
    for name, key in PRIMARY_KEYS.items():
        rebuilt = current_rows(open_bronze_table(spark, bronze, name).read(), key)
        assert rows(open_silver_table(spark, silver, name).read()) == rows(rebuilt)


def test_new_file_in_attached_history_reprocesses_only_its_partition(
    spark, tmp_path, odd_export
):
    bronze, silver, external_path = (
        str(tmp_path / name) for name in ("bronze", "silver", "elsewhere")
    )
    open_history(spark, odd_export)("orders").write.parquet(
        external_path, partitionBy=list(DAY_COLUMNS)
    )
    orders = open_bronze_table(spark, bronze, "orders")
    orders.attach(external_path)
    assert (
        refine(spark, bronze, silver, tables=["orders"])[0].rows_in
        == orders.read().count()
    )

    late_orders = with_ingestion_metadata(
        open_source(spark, odd_export)("orders").limit(3), EXPORT_RUN
    )
    late_orders.write.parquet(external_path, "append", list(DAY_COLUMNS))
    assert [
        refine(spark, bronze, silver, incremental=True, tables=["orders"])[0].rows_in
        for _ in range(2)
    ] == [3, 0]
    assert rows(open_silver_table(spark, silver, "orders").read()) == rows(
        current_rows(orders.read(), "order_id")
    )


def test_batch_without_primary_key_column_is_not_merged(spark, tmp_path, odd_export):
    bronze = str(tmp_path / "bronze")
    silver = str(tmp_path / "silver")
    source = open_source(spark, odd_export)
    ingest(spark, source, bronze, Run("sound", FIRST))
    refine(spark, bronze, silver)
    ingest_batch(
        open_bronze_table(spark, bronze, "orders"),
        source("orders").drop("order_id"),
        Run("faulty", SECOND),
    )
    with pytest.raises(MissingColumnsError, match="order_id"):
        refine(spark, bronze, silver, incremental=True)
    assert open_silver_table(spark, silver, "orders").version().number == 0


class TestMaintenance:
    @pytest.fixture
    def layers(self, tmp_path):
        return str(tmp_path / "bronze"), str(tmp_path / "silver")

    @pytest.fixture
    def run(self, spark, layers):
        """Return a function that ingests the same rows into all three tables at a given hour of a fixed day."""

        def ingest_all_tables(run_id: str, hour: int, values: dict) -> None:
            def read_source(name: str):
                return create_dataframe(
                    spark, f"{PRIMARY_KEYS[name]} bigint, value string", values.items()
                )

            ingest(spark, read_source, layers[0], Run(run_id, FIRST.replace(hour=hour)))

        return ingest_all_tables

    @pytest.fixture
    def orders(self, spark, layers):
        return open_silver_table(spark, layers[1], "orders")

    def test_rolled_back_run_is_excluded_from_later_refines(
        self, spark, layers, run, orders
    ):
        run("sound", 1, {1: "a", 2: "b", 3: "c", None: "x"})
        run("faulty", 2, {1: "a", 2: "wrong", 4: "d", None: None})
        refine(spark, *layers)
        outcomes = roll_back_run(spark, *layers, "faulty").filter(
            "table_name = 'orders'"
        )
        expected = [
            (1, "restamped", "sound"),
            (2, "changed", "sound"),
            (4, "removed", None),
        ]
        expected += [(None, "changed", "sound")]
        assert rows(outcomes.select("record_id", "outcome", "run_id")) == rows(expected)
        rollback_version = orders.version()
        assert (
            roll_back_run(spark, *layers, "faulty").isEmpty()
            and orders.version() == rollback_version
        )
        refine(spark, *layers)
        bronze_df = open_bronze_table(spark, layers[0], "orders").read()
        orders.merge(bronze_df)
        assert bronze_df.count() == 8 and rows(orders.read()) == rows(
            bronze_df.filter("run_id = 'sound'")
        )

    def test_id_is_deleted_when_missing_from_two_complete_batches(
        self, spark, layers, run, orders
    ):
        for hour, ids in enumerate(
            [[*range(30), None], range(1, 30), range(20, 30), range(2, 30)]
        ):
            run(f"run {hour}", hour, dict.fromkeys(ids, "a"))
        refine(spark, *layers)
        assert propagate_deletes(spark, *layers) == [
            DeletionResult(name, 1, 30) for name in PRIMARY_KEYS
        ]
        assert rows(orders.read(0).subtract(orders.read()).select("order_id")) == rows(
            [(0,)]
        )

    def test_compaction_does_not_trigger_reprocessing_or_hide_new_batches(
        self, spark, layers, run, orders
    ):
        for hour in range(2):
            run(f"run {hour}", hour, {hour: "a"})
        refine(spark, *layers)
        assert (
            open_bronze_table(spark, layers[0], "orders").compact()[0].files_after == 1
        )
        assert [
            count.rows_in for count in refine(spark, *layers, incremental=True)
        ] == [0, 0, 0]
        run("later", 5, {5: "a"})
        open_bronze_table(spark, layers[0], "orders").compact()
        refine(spark, *layers, incremental=True)
        assert orders.read().count() == 3


def test_refine_rejects_blank_paths(spark):
    with pytest.raises(MissingSettingError, match="bronze, silver"):
        refine(spark, None, "")
