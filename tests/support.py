"""Helpers for building small tables and comparing results."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import compress
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.shop import PRIMARY_KEYS

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NON_UTC_TIME_ZONE_CONF = {"spark.sql.session.timeZone": "America/Los_Angeles"}


class InjectedFailure(Exception):
    """A failure deliberately injected by a test."""


def stop(*_arguments, **_options):
    raise InjectedFailure


def create_arrow_table(schema: StructType, values: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in values]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, schema: StructType | str, values: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, values), schema)


def rows(table: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, so that comparisons ignore order but not duplicates."""
    return Counter(
        map(tuple, table.collect() if isinstance(table, DataFrame) else table)
    )


def plan_of(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def get_split_sizes(table: DataFrame) -> list[int]:
    """Return the bytes read per task across all of the DataFrame's file scans."""
    leaves = table._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "FileScan" in leaf.toString()
    ]
    return [
        sum(file.length() for file in partition.files())
        for scan in scans
        for partition in scan.inputRDD().partitions()
    ]


@contextmanager
def noting_writes(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written inside the `with` block."""
    written, dataframe_cls = [], type(spark.range(0))

    def record_write(table: DataFrame, get_writer=dataframe_cls.write.fget):
        written.append(table)
        return get_writer(table)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(record_write))
        yield written


def read_data_files(table_dir: Path) -> dict[Path, bytes]:
    """Return the contents of each Parquet file in a Bronze table's day partitions, keyed by path."""
    return {
        file: file.read_bytes()
        for file in table_dir.glob("year=*/month=*/day=*/*.parquet")
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def connect_duckdb(export_dir: str, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the export's tables and any given results registered as views."""
    connection = duckdb.connect()
    for table in (
        f"{layer}_{name}" for layer in ("src", "bronze") for name in PRIMARY_KEYS
    ):
        path = Path(export_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    for name, result in results.items():
        connection.register(name, result.toArrow())
    return connection


def assert_matches_sql(result: DataFrame, sql: str, export_dir: str) -> None:
    """Assert that columns and rows match the SQL result, comparing doubles approximately and all else exactly."""
    expected = connect_duckdb(export_dir).execute(sql)
    assert result.columns == [column[0] for column in expected.description]
    is_double = [data_type == "double" for _, data_type in result.dtypes]

    def mask_doubles(row: tuple) -> list:
        """Replace each double with a flag indicating whether it is null."""
        return [
            value is None if double else value for value, double in zip(row, is_double)
        ]

    def split_exact_and_doubles(table: Iterable[tuple]) -> tuple[list, list]:
        sorted_rows = sorted(
            table,
            key=lambda row: [(value is not None, value) for value in mask_doubles(row)],
        )
        double_values = [
            value
            for row in sorted_rows
            for value in compress(row, is_double)
            if value is not None
        ]
        return [mask_doubles(row) for row in sorted_rows], double_values

    (exact, doubles), (expected_exact, expected_doubles) = split_exact_and_doubles(
        result.collect()
    ), split_exact_and_doubles(expected.fetchall())
    assert exact == expected_exact
    assert doubles == pytest.approx(expected_doubles, rel=1e-9)


def assert_reads_in_small_splits(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    sql: str,
    export_dir: str,
) -> None:
    """Cap splits at half the order history's size; assert that no task reads more and the result matches the SQL."""
    max_split_bytes = Path(export_dir, "bronze_orders.parquet").stat().st_size // 2
    with pytest.MonkeyPatch.context() as patch, noting_writes(spark) as written:
        patch.setattr("smeltery.sources.splits.SPLIT_BYTES", max_split_bytes)
        result = query(spark, export_dir)
    assert (
        max(size for table in (*written, result) for size in get_split_sizes(table))
        <= max_split_bytes
    )
    assert_matches_sql(result, sql, export_dir)


@contextmanager
def tasks_of(size: int) -> Iterator[None]:
    """Treat every table as large and set the per-task sort limit to `size` rows."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("smeltery.operators.bounded.SMALL_BYTES", 0)
        patch.setattr("smeltery.operators.bounded.ROWS_PER_TASK", size)
        yield


def find_files_without_shuffle(table: DataFrame) -> set[str]:
    """Return the names of input files whose rows are sorted or written without a preceding shuffle."""

    def find_in_subtree(node, unshuffled: bool) -> set[str]:
        if node.getClass().getSimpleName() == "FileSourceScanExec":
            return {
                Path(file).name for file in node.relation().inputFiles() if unshuffled
            }
        unshuffled = node.nodeName() == "Sort" or (
            unshuffled and node.nodeName() != "Exchange"
        )
        children = node.children()
        return {
            name
            for index in range(children.size())
            for name in find_in_subtree(children.apply(index), unshuffled)
        }

    plan = table._jdf.queryExecution().executedPlan()
    return find_in_subtree(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan, True
    )


def assert_sorts_in_bounded_tasks(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    sql: str,
    export_dir: str,
) -> None:
    """Assert that the order history (one oversized row group) is shuffled before any sort or write, and check the result."""
    with tasks_of(500), noting_writes(spark) as written:
        result = query(spark, export_dir)
    assert not any(
        "bronze_orders.parquet" in find_files_without_shuffle(table)
        for table in (*written, result)
    )
    assert_matches_sql(result, sql, export_dir)


def get_task_row_counts(table: DataFrame) -> list[int]:
    """Return the row count of each non-empty output partition."""
    return [size for _, size in table.groupBy(F.spark_partition_id()).count().collect()]


def assert_sorts_small_files_in_bounded_tasks(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    sql: str,
    export_dir: str,
) -> None:
    """Assert that row count, not session config, sets how many tasks sort a small-file order history by id."""
    rows_per_task = 250
    low_parallelism_conf = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.shuffle.partitions": "2",
    }
    with settings(spark, low_parallelism_conf), tasks_of(rows_per_task), noting_writes(
        spark
    ) as written:
        result = query(spark, export_dir)
        history = spark.read.parquet(f"{export_dir}/bronze_orders.parquet")
        derived_dfs = [
            table
            for table in written
            if set(history.inputFiles()) <= set(table.inputFiles())
        ]
        assert max(get_task_row_counts(history)) <= rows_per_task
        assert (
            min(len(get_task_row_counts(table)) for table in derived_dfs)
            >= history.count() / rows_per_task
        )
    assert_matches_sql(result, sql, export_dir)


def get_shuffle_partition_counts(plan: str, key_pattern: str) -> list[int]:
    """Return the partition count of each planner-inserted shuffle whose first key matches `key_pattern`."""
    return [
        int(num_partitions)
        for num_partitions in re.findall(
            rf"hashpartitioning\((?:{key_pattern})#.*, (\d+)\), ENSURE_REQUIREMENTS",
            plan,
        )
    ]


def assert_aggregates_in_bounded_tasks(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    sql: str,
    export_dir: str,
) -> None:
    """Assert that customer and product aggregation tasks scale with order count, with no ids broadcast on a size estimate."""
    rows_per_task = 100
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}), tasks_of(
        rows_per_task
    ), noting_writes(spark) as written:
        result = query(spark, export_dir)
        plans = "\n".join(
            plan_of(table) for table in written if "order_count" in table.columns
        )
    (order_count,) = (
        connect_duckdb(export_dir)
        .execute("SELECT count(DISTINCT order_id) FROM bronze_orders")
        .fetchone()
    )
    assert (
        min(get_shuffle_partition_counts(plans, "customer_id|product_id"))
        >= order_count / rows_per_task
    )
    assert not re.search(r"BroadcastHashJoin \[(customer|product)_id", plans)
    assert_matches_sql(result, sql, export_dir)
