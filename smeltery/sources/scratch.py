"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from smeltery.sources.files import write_measured
from smeltery.sources.storage import Location, OwnedFolder
from smeltery.validation import MissingSettingError


def create_owned_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """A new, empty folder below `spark.checkpoint.dir`. It is removed when the application ends, if not before."""
    scratch_dir = Location(spark, _get_scratch_root(spark)).new_folder(label)
    scratch_dir.remove_on_exit()
    return scratch_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory that is deleted on application exit and return its URI."""
    return create_owned_scratch_folder(spark, label).uri


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, lets multiple consumers reuse one
    computation, and gives the optimizer accurate size statistics.
    """
    materialized_df, _ = materialize_with_metrics(rows, label)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the row count (key `rows`) and any `metrics`, computed in the same pass."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    observed_metrics = write_measured(rows, path, **metrics)
    return spark.read.schema(rows.schema).parquet(path), observed_metrics


@contextmanager
def temporarily_stored(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the block exits so they don't accumulate across micro-batches."""
    scratch_dir = create_owned_scratch_folder(rows.sparkSession, label)
    try:
        rows.write.parquet((scratch_dir / "rows").uri)
        yield rows.sparkSession.read.schema(rows.schema).parquet(
            (scratch_dir / "rows").uri
        )
    finally:
        scratch_dir.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise MissingSettingError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="smeltery-"))
    return sc.getCheckpointDir()
