"""Reading and writing plain files."""

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from smeltery.concurrency import map_concurrently
from smeltery.functions.times import to_utc_ntz
from smeltery.operators.unions import union_all
from smeltery.shop import SCHEMAS, Source
from smeltery.sources.splits import read_in_small_splits
from smeltery.validation import JobError, MissingSettingError, require_settings

# All files from one Spark write have the same UUID in their names and share a schema.
_WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?=[^/]*$)")

_TEXT_FORMATS = ("csv", "json")
# By default, the text formats truncate timestamps to milliseconds and CSV trims whitespace from every value.
_LOSSLESS_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def file_source(
    spark: SparkSession, paths: str, file_format: str = "parquet", **options: str
) -> Source:
    """Return a source that reads the shop's tables from `paths`, a template with a `{table}` placeholder.

    Supports any format the session can read. CSV and JSON are untyped, so they are read with the shop's schemas.
    A malformed value or mismatched header fails the read instead of producing nulls or misaligned columns.
    """
    require_settings(paths=paths, file_format=file_format)

    def load_table(reader: DataFrameReader, table: str) -> DataFrame:
        reader = reader.format(file_format)
        if file_format in _TEXT_FORMATS:
            reader = reader.schema(SCHEMAS[table]).options(
                mode="FAILFAST", enforceSchema=False
            )
        return reader.options(**options).load(resolve_table_path(paths, table))

    return lambda table: read_in_small_splits(
        spark, lambda reader: load_table(reader, table)
    )


def resolve_table_path(paths: str, table: str) -> str:
    """Replace the `{table}` placeholder in `paths` with the table name."""
    if "{table}" not in paths:
        raise MissingSettingError(
            f"the paths {paths!r} lack '{{table}}', so all tables would be the same"
        )
    return paths.replace("{table}", table)


def write_copy(rows: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write rows unchanged to a new directory in any format the session supports. CSV output includes a header."""
    rows.write.save(
        path,
        file_format,
        **(_LOSSLESS_TEXT_OPTIONS if file_format in _TEXT_FORMATS else {}),
    )


def write_measured(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    **metrics: Column,
) -> dict[str, Any]:
    """Write to a new directory and return the row count (key `rows`) and any `metrics` observed during the write."""
    observation = Observation()
    aggregates = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    rows.observe(observation, *aggregates).write.save(
        path, file_format, partitionBy=list(partition_by)
    )
    return observation.get


def require_table_format(file_format: str) -> None:
    """Raise if the format does not preserve column types on a write/read round trip."""
    require_settings(file_format=file_format)
    if file_format.lower() in (*_TEXT_FORMATS, "text", "xml"):
        raise JobError(
            f"{file_format} files carry no types, so tables can only be exported to them"
        )


def read_with_schema(
    spark: SparkSession, paths: Sequence[str], base_path: str, schema: StructType
) -> DataFrame:
    """Like `read_with_merged_schema`, but for files with a known schema. No file is opened until an action runs."""
    df = read_in_small_splits(
        spark,
        lambda reader: reader.schema(schema)
        .option("basePath", base_path)
        .parquet(*paths),
    )
    return _to_timestamp_ntz(df)


def read_with_merged_schema(
    spark: SparkSession, paths: Sequence[str], base_path: str | None = None
) -> DataFrame:
    """Read Parquet files with different schemas as one DataFrame, discovering partition columns under `base_path`.

    Columns are matched by name, and missing columns are filled with nulls. Spark's schema merging fails
    if a column's type has changed; in that case the files are grouped by schema and the groups are unioned,
    which widens the types. Time zone-aware timestamps are converted to TIMESTAMP_NTZ in UTC, like all others.
    """
    read_options = {"basePath": base_path} if base_path else {}

    def scan(scan_paths: Sequence[str]) -> DataFrame:
        df = read_in_small_splits(
            spark,
            lambda reader: reader.options(mergeSchema=True, **read_options).parquet(
                *scan_paths
            ),
        )
        return _to_timestamp_ntz(df)

    try:
        return scan(paths)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise

    files_by_write_id = defaultdict(list)
    for file in spark.read.options(**read_options).parquet(*paths).inputFiles():
        write_id_match = _WRITE_ID_PATTERN.search(file)
        files_by_write_id[write_id_match.group() if write_id_match else file].append(
            unquote(file)
        )
    schemas = map_concurrently(
        spark,
        lambda files: spark.read.parquet(files[0]).schema,
        files_by_write_id.values(),
    )
    files_by_schema = defaultdict(list)
    for schema, files in zip(schemas, files_by_write_id.values()):
        files_by_schema[schema.simpleString()] += files
    return union_all(scan(files) for _, files in sorted(files_by_schema.items()))


def from_records(
    spark: SparkSession, records: Sequence[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame with the given DDL schema from a small list of records, such as a job report."""
    parsed = F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema_ddl}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def _to_timestamp_ntz(rows: DataFrame) -> DataFrame:
    tz_aware_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, TimestampType)
    ]
    return rows.withColumns({name: to_utc_ntz(rows[name]) for name in tz_aware_columns})
