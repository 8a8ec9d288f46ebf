from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import count

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from smeltery.concurrency import map_concurrently
from smeltery.plans.bronze import (
    ChangeCounts,
    read_batch,
    open_bronze_table,
    ingest,
    ingest_batch,
    ingest_table_changes,
)
from smeltery.queries.export import open_source
from smeltery.shop import PRIMARY_KEYS
from smeltery.sources.landing import BronzeTable, BatchNameConflictError
from smeltery.sources.storage import Location
from smeltery.stamps import DAY_COLUMNS, METADATA_COLUMNS, Run, with_ingestion_metadata
from smeltery.validation import MissingColumnsError, MissingSettingError
from tests.support import InjectedFailure, read_data_files, create_dataframe, rows

MORNING_RUN = Run("morning", datetime(2026, 1, 2, 6))
EVENING_RUN = Run("evening", datetime(2026, 1, 2, 18))


@pytest.fixture
def table(spark, tmp_path):
    return BronzeTable(spark, str(tmp_path))


def inject_rename_failure(monkeypatch, fail_at: int, for_good: bool = True) -> None:
    """Fail the rename at index `fail_at`. If `for_good`, also fail all later renames to simulate a writer crash."""
    original_move_to = Location.move_to
    call_counter = count()

    def failing_move_to(self, target):
        call_index = next(call_counter)
        if call_index == fail_at or for_good and call_index > fail_at:
            raise InjectedFailure
        original_move_to(self, target)

    monkeypatch.setattr(Location, "move_to", failing_move_to)


@pytest.mark.usefixtures("far_time_zone")
def test_ingestion_metadata_is_utc_regardless_of_time_zone(spark):
    run = Run(
        "r", datetime(2025, 12, 31, 22, 30, 0, 7, tzinfo=timezone(timedelta(hours=-3)))
    )
    expected = (0, date(2026, 1, 1), datetime(2026, 1, 1, 1, 30, 0, 7), "r", 2026, 1, 1)
    assert rows(with_ingestion_metadata(spark.range(1), run)) == rows([expected])


def test_append_preserves_existing_files_and_is_readable_as_plain_parquet(
    spark, table, tmp_path
):
    ingest_batch(table, spark.range(5), MORNING_RUN)
    files_before = read_data_files(tmp_path)
    ingest_batch(table, spark.range(3), EVENING_RUN)
    assert files_before.items() < read_data_files(tmp_path).items()
    assert rows(spark.read.parquet(str(tmp_path))) == rows(table.read())
    assert read_batch(table, EVENING_RUN).count() == 3


@pytest.mark.parametrize("move", range(4))
def test_batch_is_atomic_at_any_failure_point(spark, table, monkeypatch, move):
    batch = spark.range(0, 10, 1, 2)
    run = Run("scheduled 2026-01-02T18:00/1", EVENING_RUN.run_time)
    ingest_batch(table, spark.range(5), MORNING_RUN)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        inject_rename_failure(patch, move)
        ingest_batch(table, batch, run)
    assert table.read().count() in (5, 15)
    assert ingest_batch(table, batch, run) == ingest_batch(table, batch, run) == 10
    assert rows(table.read().groupBy("run_id").count()) == rows(
        [("morning", 5), (run.run_id, 10)]
    )


@pytest.mark.parametrize("move", range(3))
def test_first_batch_in_partition_is_atomic_for_plain_parquet_readers(
    spark, table, tmp_path, monkeypatch, move
):
    batch = spark.range(0, 10, 1, 5)
    run = Run("next day", MORNING_RUN.run_time + timedelta(days=1))
    ingest_batch(table, spark.range(5), MORNING_RUN)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        inject_rename_failure(patch, move)
        ingest_batch(table, batch, run)
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == table.read().count()
        == (15 if move == 2 else 5)
    )
    ingest_batch(table, batch, run)
    assert table.read().count() == 15


def test_writer_is_thread_safe(spark, table):
    runs = [Run(str(index), MORNING_RUN.run_time) for index in range(4)]
    map_concurrently(
        spark, lambda run: ingest_batch(table, spark.range(0, 10, 1, 2), run), runs
    )
    assert rows(table.read().groupBy("run_id").count()) == rows(
        (run.run_id, 10) for run in runs
    )


def test_failed_write_commits_no_partial_data(spark, table):
    ingest_batch(table, spark.range(5), MORNING_RUN)
    failing_batch = spark.range(100).selectExpr(
        "IF(id < 99, id, raise_error('stop')) AS id"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest_batch(table, failing_batch, EVENING_RUN)
    assert table.read().count() == 5
    ingest_batch(table, spark.range(100), EVENING_RUN)
    assert table.read().count() == 105


def test_ingest_resumes_without_rereading_ingested_tables(spark, tmp_path, odd_export):
    source = open_source(spark, odd_export)
    requested_tables = []

    def flaky_source(name):
        requested_tables.append(name)
        if requested_tables == ["customers", "orders"]:
            raise InjectedFailure
        return source(name)

    with pytest.raises(InjectedFailure):
        ingest(spark, flaky_source, str(tmp_path), MORNING_RUN, workers=1)
    counts = ingest(spark, flaky_source, str(tmp_path), MORNING_RUN, workers=1)
    assert requested_tables == ["customers", "orders", "orders", "products"]
    for name, table_counts in zip(PRIMARY_KEYS, counts):
        bronze_df = open_bronze_table(spark, str(tmp_path), name).read()
        assert rows(bronze_df.drop(*METADATA_COLUMNS)) == rows(source(name))
        assert table_counts.rows_out == bronze_df.count()


def test_rejects_reused_run_id_with_different_run_time(spark, tmp_path, odd_export):
    ingest(spark, open_source(spark, odd_export), str(tmp_path), MORNING_RUN)
    with pytest.raises(BatchNameConflictError, match="morning"):
        ingest(
            spark,
            open_source(spark, odd_export),
            str(tmp_path),
            Run(MORNING_RUN.run_id, EVENING_RUN.run_time),
        )


def test_opening_table_with_recorded_schema_versions_triggers_no_spark_job(
    spark, table
):
    for index, data_type in enumerate(["int", "int", "bigint", "bigint", "int"]):
        ingest_batch(
            table,
            create_dataframe(spark, f"id {data_type}", [(index,)]),
            Run(str(index), datetime(2026, 1, 1 + index % 3)),
        )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "opening")
    df = table.read()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert rows(df.select("id")) == rows(spark.range(5))
    assert sc.statusTracker().getJobIdsForGroup("opening") == []


def test_blank_settings_fail_before_reading(spark):
    with pytest.raises(MissingSettingError, match="bronze"):
        ingest(spark, pytest.fail, "  ", MORNING_RUN)
    with pytest.raises(MissingSettingError, match="run_id, run_time"):
        Run("", None)


def test_partitions_outside_date_range_are_pruned(spark, table, tmp_path):
    for day in (
        date(2025, 11, 30),
        date(2025, 12, 31),
        date(2026, 1, 2),
        date(2026, 1, 10),
    ):
        ingest_batch(
            table, spark.range(1), Run(str(day), datetime(day.year, day.month, day.day))
        )
    for file in [
        *tmp_path.glob("*/*/day=30/*.parquet"),
        *tmp_path.glob("*/*/day=10/*.parquet"),
    ]:
        # Corrupt the file so that the test fails if it is opened.
        file.write_bytes(b"not parquet")
    result = table.read_between(date(2025, 12, 1), date(2026, 1, 2))
    assert rows(result.select(*DAY_COLUMNS)) == rows([(2025, 12, 31), (2026, 1, 2)])


def test_empty_results_preserve_schema(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    ingest_batch(table, spark.range(0), MORNING_RUN)
    assert (
        table.read().dtypes
        == with_ingestion_metadata(spark.range(0), MORNING_RUN).dtypes
    )
    ingest_batch(table, spark.range(1), EVENING_RUN)
    empty_range_df = table.read_between(date(2020, 1, 1), date(2020, 1, 2))
    assert empty_range_df.isEmpty() and empty_range_df.dtypes == table.read().dtypes


def test_empty_batches_with_different_schemas_preserve_column_order(spark, table):
    empty_batch = with_ingestion_metadata(spark.range(0), MORNING_RUN)
    table.append(empty_batch.drop("ingestion_timestamp", "run_id"), "first")
    table.append(empty_batch, "second")
    assert table.read().dtypes == empty_batch.dtypes


@pytest.mark.usefixtures("far_time_zone")
def test_read_merges_files_across_writers_and_schema_versions(spark, tmp_path):
    table_dir = str(tmp_path / "with space")
    narrow_types_df = create_dataframe(
        spark, "id int, amount decimal(12,2)", [(1, Decimal("1.50"))]
    )
    legacy_df = with_ingestion_metadata(narrow_types_df, MORNING_RUN).drop(
        "ingestion_timestamp", "run_id"
    )
    tz_aware_df = with_ingestion_metadata(narrow_types_df, MORNING_RUN).withColumn(
        "ingestion_timestamp", F.expr("TIMESTAMP '2026-01-02 06:00:00Z'")
    )
    for df in (legacy_df, tz_aware_df):
        df.write.mode("append").partitionBy(*DAY_COLUMNS).parquet(table_dir)
    table = BronzeTable(spark, table_dir)
    ingest_batch(
        table,
        create_dataframe(
            spark,
            "id bigint, amount decimal(14,2), note string",
            [(2**40, Decimal(7), "new")],
        ),
        EVENING_RUN,
    )

    merged = table.read()
    assert merged.dtypes[:3] == [
        ("id", "bigint"),
        ("amount", "decimal(14,2)"),
        ("note", "string"),
    ]
    assert merged.columns[3:] == list(METADATA_COLUMNS)
    assert rows(merged.select("id", "amount", "note", "ingestion_timestamp")) == rows(
        [
            (1, Decimal("1.50"), None, None),
            (1, Decimal("1.50"), None, MORNING_RUN.run_time),
            (2**40, Decimal(7), "new", EVENING_RUN.run_time),
        ]
    )


class TestAttachedHistory:
    @pytest.fixture
    def history(self, spark, tmp_path_factory):
        history_dir = tmp_path_factory.mktemp("history")
        for day in (1, 2):
            batch = with_ingestion_metadata(
                spark.range(day), Run("earlier", datetime(2026, 1, day))
            )
            batch.drop("run_id").write.mode("append").parquet(str(history_dir))
        return str(history_dir)

    def test_is_read_once_with_day_partitions_and_never_copied(
        self, spark, table, tmp_path, history
    ):
        for path in (history, f"{history}/", str(tmp_path)):
            table.attach(path)
        assert table.compact() == [] and not list(tmp_path.rglob("*.parquet"))
        assert table.read(only=[]).dtypes == table.read().dtypes
        ingest_batch(table, spark.range(3), MORNING_RUN)
        assert rows(table.read().groupBy("run_id").count()) == rows(
            [(None, 3), ("morning", 3)]
        )
        assert table.read_between(MORNING_RUN.day, MORNING_RUN.day).count() == 5

    def test_requires_ingestion_metadata(self, spark, table, tmp_path):
        spark.range(1).write.parquet(str(tmp_path / "plain"))
        with pytest.raises(MissingColumnsError, match="day"):
            table.attach(str(tmp_path / "plain"))
        assert table.attached() == []


class TestCompaction:
    @pytest.fixture
    def before(self, spark, table):
        for _ in range(3):
            table.append(with_ingestion_metadata(spark.range(0, 50, 1, 1), MORNING_RUN))
        return rows(table.read())

    def test_preserves_rows_and_reduces_file_count(
        self, spark, table, tmp_path, before
    ):
        assert [
            (stats.files_before, stats.files_after) for stats in table.compact()
        ] == [(3, 1)]
        assert rows(spark.read.parquet(str(tmp_path))) == before
        assert len(list(tmp_path.glob("_replaced/**/*.parquet"))) == 3

    def test_skips_files_already_at_target_size(self, table, tmp_path, before):
        files = read_data_files(tmp_path)
        table.compact(target_file_bytes=100)
        assert read_data_files(tmp_path) == files

    @pytest.mark.parametrize("move", range(4))
    def test_plain_parquet_reader_sees_each_row_once_after_transient_failure(
        self, spark, table, monkeypatch, before, move
    ):
        with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
            inject_rename_failure(patch, move, for_good=False)
            table.compact()
        assert rows(spark.read.parquet(table.path)) == before

    def test_retry_preserves_batch_appended_by_another_writer(
        self, spark, table, monkeypatch, before
    ):
        with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
            inject_rename_failure(patch, 1)
            table.compact()
        external_batch = with_ingestion_metadata(spark.range(1), EVENING_RUN)
        external_batch.write.mode("append").partitionBy(*DAY_COLUMNS).parquet(
            table.path
        )
        table.compact()
        assert rows(spark.read.parquet(table.path)) == before + rows(external_batch)

    @pytest.mark.parametrize("move", range(4))
    def test_crash_at_any_point_causes_no_data_loss_or_duplicates(
        self, table, tmp_path, monkeypatch, before, move
    ):
        with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
            inject_rename_failure(patch, move)
            table.compact()
        assert rows(table.read()) == before
        table.compact()
        assert rows(table.read()) == before
        assert len(read_data_files(tmp_path)) == 1

    def test_retains_old_files_while_staged_files_are_missing(
        self, table, tmp_path, monkeypatch, before
    ):
        with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
            inject_rename_failure(patch, 1)
            table.compact()
        moved_staging_dir = (tmp_path / "_staged").rename(tmp_path / "_mislaid")
        with pytest.raises(FileNotFoundError, match="pending change"):
            table.compact()
        assert rows(table.read()) == before
        moved_staging_dir.rename(tmp_path / "_staged")
        table.compact()
        assert rows(table.read()) == before and len(read_data_files(tmp_path)) == 1


def test_ingests_only_new_and_changed_rows(spark, table):
    existing = create_dataframe(
        spark,
        "id int, value string",
        [(1, "same"), (2, None), (3, "a"), (4, "b"), (5, "deleted")],
    )
    source = create_dataframe(
        spark,
        "id int, value string",
        [(1, "same"), (2, None), (3, "A"), (4, None), (6, None)],
    )
    assert ingest_table_changes(
        table, source, existing, "id", MORNING_RUN
    ) == ChangeCounts(new=1, changed=2, unchanged=2)
    assert ingest_table_changes(table, source, existing, "id", MORNING_RUN) is None
    assert ingest_table_changes(
        table, source, source, "id", EVENING_RUN
    ) == ChangeCounts(new=0, changed=0, unchanged=5)
    assert rows(table.read().select("id", "value")) == rows(
        [(3, "A"), (4, None), (6, None)]
    )
