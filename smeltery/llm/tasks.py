"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.llm.arrays import block_slices, byte_slices, run_starts
from smeltery.sources.scratch import create_owned_scratch_folder

Columns = Mapping[str, Any]
BatchFunction = Callable[[pa.RecordBatch], Columns]

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this package's Python code on its executors.

    Each text batch is held off-heap twice, in the JVM and in Python, so this caps the Arrow batch size
    for the rest of the session unless the user has already set it.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "16m")
    _ship_library(spark)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a `func` that yields mappings of column names to lists, NumPy arrays or Arrow arrays."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [
                    _to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                schema=arrow_schema,
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    column: str = "text",
    slice_bytes: int = 2**22,
) -> DataFrame:
    """Apply `func` to slices of whole rows, each containing about `slice_bytes` of `column`.

    Columns in `schema` that `func` doesn't return are passed through from the input.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in byte_slices(batch[column], slice_bytes):
                chunk = batch[row_slice]
                yield {**dict(zip(chunk.schema.names, chunk.columns)), **func(chunk)}

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    slice_rows: int = 8192,
) -> DataFrame:
    """Call `func` with each slice of complete, sorted groups and the group boundaries within that slice.

    Unlike `applyInArrow`, this handles thousands of small groups per call. The `keys` must be non-null
    and numeric, and the caller must ensure that every group fits in a single task.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_group = None
        for batch in batches:
            for row_slice in block_slices(len(batch), slice_rows):
                chunk = (
                    batch[row_slice]
                    if pending_group is None
                    else pa.concat_batches([pending_group, batch[row_slice]])
                )
                bounds = run_starts(*[chunk[key].to_numpy() for key in keys])
                if len(bounds) > 1:
                    yield from func(chunk[: bounds[-1]], bounds)
                pending_group = chunk[bounds[-1] :]
        if pending_group is not None:
            yield from func(pending_group, np.array([0, len(pending_group)]))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _ship_library(spark: SparkSession) -> None:
    """Ship the library's source to the executors once per application, so it doesn't have to be installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files("smeltery"), "smeltery"):
            archive.writestr(name, source)
    folder = create_owned_scratch_folder(spark, "library")
    zip_path = folder / f"{folder.name}.zip"
    zip_path.create_file(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.absolute_uri())
    _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
