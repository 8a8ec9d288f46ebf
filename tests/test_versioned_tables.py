import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from smeltery.sources.versioned import (
    ConcurrentCommitError,
    ExpiredVersionError,
    UnknownVersionError,
    VersionedTable,
)
from smeltery.validation import JobError
from tests.support import create_dataframe, rows


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path))


@pytest.fixture
def newcomer(spark, tmp_path):
    """Return a second handle to the same table that sees only persisted state."""
    return VersionedTable(spark, str(tmp_path))


def test_published_versions_are_immutable(spark, table, newcomer):
    table.publish(spark.range(1))
    first_snapshot = newcomer.read()
    table.publish(spark.range(2).withColumn("extra", F.lit("x")))
    table.publish(spark.range(0))
    assert [(version.number, version.rows) for version in newcomer.history()] == [
        (0, 1),
        (1, 2),
        (2, 0),
    ]
    assert rows(newcomer.read_versions([0, 1, 2])) == rows(
        [(0, 0, None), (1, 0, "x"), (1, 1, "x")]
    )
    assert rows(first_snapshot) == rows([(0,)])


def test_reading_unknown_version_raises(spark, table):
    with pytest.raises(UnknownVersionError, match="nothing has been published"):
        table.read()
    table.publish(spark.range(1))
    for version_number in (1, -1):
        with pytest.raises(UnknownVersionError, match=f"no version {version_number}"):
            table.read(version_number)


def test_uncommitted_write_is_invisible_and_does_not_block_commits(
    spark, table, newcomer
):
    table.publish(spark.range(1))
    table.write(spark.range(100))
    assert newcomer.read().count() == 1
    assert newcomer.publish(spark.range(2)).number == 1
    assert table.read().count() == 2


@pytest.mark.parametrize("expired_meanwhile", [False, True])
def test_commit_on_stale_base_version_raises(spark, table, newcomer, expired_meanwhile):
    base_version = table.publish(spark.range(1))
    newcomer.publish(spark.range(2))
    newcomer.publish(spark.range(3))
    if expired_meanwhile:
        newcomer.expire(keep=1)
    with pytest.raises(ConcurrentCommitError):
        table.commit(base_version, "late", [table.write(spark.range(9))])
    assert table.read().count() == 3


def test_restored_version_is_readable_after_original_expires(spark, table, tmp_path):
    table.publish(spark.range(1))
    bad_version = table.publish(spark.range(2))
    assert table.restore(0).number == 2
    result = table.expire(keep=1)
    assert result.versions == [0, 1]
    assert [Path(folder).name for folder in result.removed] == [
        bad_version.parts[0].folder
    ]
    assert len(list((tmp_path / "data").iterdir())) == 1
    assert rows(table.read(2)) == rows([(0,)])
    with pytest.raises(ExpiredVersionError, match="version 1 .* has expired"):
        table.read(1)


def test_expire_from_any_handle_deletes_unreferenced_folders_from_current_run(
    spark, table, newcomer, tmp_path
):
    table.publish(spark.range(1))
    table.write(spark.range(3))
    latest_version = table.publish(spark.range(2))
    assert len(newcomer.expire(keep=1).removed) == 2
    assert {
        folder.name for folder in (tmp_path / "data").iterdir()
    } == latest_version.folders
    with pytest.raises(ValueError, match="latest version"):
        newcomer.expire(keep=0)


def test_expire_reports_but_retains_folders_not_written_by_current_run(
    spark, table, tmp_path, tmp_path_factory
):
    first_version = table.publish(spark.range(1))
    uncommitted_part = table.write(spark.range(3))
    table.publish(spark.range(2))
    copy_path = shutil.copytree(tmp_path, tmp_path_factory.mktemp("other") / "table")
    result = VersionedTable(spark, str(copy_path)).expire(keep=1)
    assert result.removed == [] and all(
        Path(folder).exists() for folder in result.unneeded
    )
    assert {Path(folder).name for folder in result.unneeded} == {
        first_version.parts[0].folder,
        uncommitted_part.folder,
    }
    assert table.read(0).count() == 1


def test_partitions_only_when_all_partition_columns_are_present(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=["year", "month"])
    full_df = create_dataframe(
        spark, "year int, value string, month int", [(2026, "x", 1)]
    )
    folders = [
        tmp_path / "data" / table.publish(df).parts[0].folder
        for df in (full_df, full_df.drop("month"))
    ]
    assert [(folder / "year=2026").exists() for folder in folders] == [True, False]
    assert table.read(0).dtypes == full_df.dtypes and rows(table.read(0)) == rows(
        full_df
    )


def test_compacts_only_partitions_with_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("smeltery.sources.versioned._SMALL_FILE_BYTES", 2000)
    table = VersionedTable(spark, str(tmp_path), partition_by=["day"])
    df = spark.range(0, 20_000, 1, 20).withColumn(
        "day", F.least(F.col("id") % 100, F.lit(2))
    )
    assert table.publish(df).rows == 20_000
    assert [
        len(list(tmp_path.glob(f"data/*/day={day}/*.parquet"))) for day in range(3)
    ] == [1, 1, 20]
    assert rows(table.read()) == rows(df)


def test_repeated_appends_preserve_rows_and_limit_part_count(spark, table):
    for i in range(14):
        version = table.append(spark.range(i, i + 1))
        assert len(version.parts) <= 8 and version.rows == i + 1
    assert (
        rows(table.read())
        == rows(spark.read.parquet(*table.locate()))
        == rows(spark.range(14))
    )


def test_deleting_rows_rewrites_only_affected_parts(spark, table):
    parts = [
        table.write(create_dataframe(spark, "id int", [(value,) for value in ids]))
        for ids in ([1, 2], [3, None], [5])
    ]
    remaining_parts = table.without(
        parts, create_dataframe(spark, "id int", [(None,), (5,), (5,), (9,)])
    )
    assert len(remaining_parts) == 2 and remaining_parts[0] == parts[0]
    assert rows(table.scan(remaining_parts)) == rows([(1,), (2,), (3,)])
    assert table.scan(
        table.without(remaining_parts, table.scan(remaining_parts))
    ).isEmpty()


def test_file_format_is_preserved_unless_overridden(spark, tmp_path, newcomer):
    VersionedTable(spark, str(tmp_path), file_format="orc").publish(spark.range(1))
    newcomer.append(spark.range(1, 2))
    assert rows(spark.read.orc(newcomer.locate())) == rows(spark.range(2))
    VersionedTable(spark, str(tmp_path), file_format="parquet").append(
        spark.range(2, 3)
    )
    assert rows(newcomer.read()) == rows(spark.range(3))
    with pytest.raises(JobError, match="no types"):
        VersionedTable(spark, str(tmp_path), file_format="csv")
