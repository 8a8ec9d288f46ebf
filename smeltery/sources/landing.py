"""A Bronze table: append-only Parquet in `year=/month=/day=` partitions that any Parquet reader can open.

Spark's built-in append can duplicate a batch when a failed job is retried. New files are therefore written to a
staging directory, logged in a small commit record, and only then moved into their day partitions. If the writer
fails, readers see either all of the change or none of it, and the next writer completes the commit:

    year=2026/month=2/day=1/*.parquet    table data
    _attached/    paths of historical data that is read in place instead of being copied in
    _staged/      files that have not been moved into the table yet
    _pending/     changes that are logged but not yet committed
    _applied/     committed changes, by name; lets a retry detect that its batch is already committed
    _replaced/    day partitions replaced by compaction; committed files are never deleted

A table supports one writer at a time, which may be shared between threads.
"""

from __future__ import annotations

import json
import math
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.concurrency import map_concurrently
from smeltery.functions.times import as_utc
from smeltery.operators.bounded import repartition_for_sort
from smeltery.operators.unions import union_all
from smeltery.sources.files import (
    empty_table,
    read_with_schema,
    read_with_merged_schema,
    write_measured,
)
from smeltery.sources.storage import Location
from smeltery.stamps import DAY_COLUMNS, move_metadata_last
from smeltery.validation import JobError, require_columns

TARGET_FILE_BYTES = 256 * 1024 * 1024

_DAY_PARTITION_GLOB = "year=*/month=*/day=*"
_DATA_FILE_GLOB = "[^_.]*"
_MAX_CONCURRENT_CALLS = 16
_MAX_CONCURRENT_DAYS = 8
_COMPACTION_PREFIX = "compaction-"


class BatchNameConflictError(JobError):
    """A batch with this name was already committed with a different run time."""


@dataclass(frozen=True, order=True)
class DayPartition:
    """One day's partition directory. Partitions sort numerically, so day 10 comes after day 2."""

    year: int
    month: int
    day: int
    path: str

    @classmethod
    def at(cls, path: str) -> DayPartition:
        """Parse a relative partition path such as `year=2026/month=2/day=1`."""
        return cls(*map(int, re.findall(r"=(-?\d+)", path)), path)

    @classmethod
    def of(cls, day: date) -> DayPartition:
        return cls.at(f"year={day.year}/month={day.month}/day={day.day}")

    def within(self, start_date: date, end_date: date) -> bool:
        return (
            start_date.timetuple()[:3]
            <= (self.year, self.month, self.day)
            <= end_date.timetuple()[:3]
        )


@dataclass(frozen=True)
class CompactionResult:
    """The number of data files in a day partition before and after compaction."""

    year: int
    month: int
    day: int
    files_before: int
    files_after: int


@dataclass(frozen=True)
class _TableChange:
    """The commit record of an appended batch or, if `replaces` is non-empty, of one partition's compaction.

    `saves` holds the reduction in file count and bytes achieved by the compaction.
    """

    staged_in: str
    adds: list[str]
    replaces: list[str]
    rows: int
    schema: dict
    run_time: str | None = None
    saves: Sequence[int] = (0, 0)

    @property
    def compacted_day(self) -> DayPartition:
        return DayPartition.at(self.replaces[0].rpartition("/")[0])


class BronzeTable:
    """All ingested batches of one source table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self.path = self._root.uri
        self._finishing = threading.Lock()

    def append(
        self,
        df: DataFrame,
        batch_name: str | None = None,
        run_time: datetime | None = None,
    ) -> int:
        """Append rows that carry ingestion metadata and return the row count. Existing files are not modified.

        Appending a named batch is idempotent. Spark sorts rows before a partitioned write; if all rows share
        one `run_time`, passing it avoids that sort.
        """
        batch_name = batch_name or uuid.uuid4().hex
        committed_count = self.rows_landed(batch_name, run_time)
        if committed_count is not None:
            return committed_count
        return self._change(
            batch_name,
            df,
            run_time and DayPartition.of(as_utc(run_time).date()),
            run_time=run_time,
        )

    def attach(self, path: str) -> None:
        """Register external Parquet with ingestion metadata as part of the table. It is only read, never copied."""
        path = Location(self._spark, path).absolute_uri()
        if path not in (self._root.absolute_uri(), *self.attached()):
            require_columns(
                read_with_merged_schema(self._spark, [path]), DAY_COLUMNS, path
            )
            (self._root / f"_attached/{uuid.uuid4().hex}.json").create_record(path)

    def attached(self) -> list[str]:
        """Return the paths registered by `attach`."""
        folder = self._root / "_attached"
        return sorted(
            (folder / record).read_record() for record in folder.find("*.json")
        )

    def rows_landed(
        self, batch_name: str, run_time: datetime | None = None
    ) -> int | None:
        """Complete any pending commits, then return the named batch's row count, or None if it is not committed.

        A batch committed with a different `run_time` belongs to another run and raises `BatchNameConflictError`.
        """
        self._finish_pending()
        record = self._root / f"_applied/{_record_name(batch_name)}"
        if not record.exists():
            return None
        change = _TableChange(**record.read_record())
        if run_time and change.run_time not in (None, as_utc(run_time).isoformat()):
            raise BatchNameConflictError(
                f"{self.path} has a batch {batch_name!r} of {change.run_time}; a new run needs a new id"
            )
        return change.rows

    def days(self) -> list[DayPartition]:
        """Return the day partitions, oldest first."""
        return sorted(
            {
                *map(DayPartition.at, self._root.find(_DAY_PARTITION_GLOB)),
                *self._days_set_aside(),
            }
        )

    def fingerprints(self) -> dict[str, str]:
        """Return a fingerprint per partition and attached path. Adding files changes it, but compaction does not.

        An attached dataset that is partitioned by day gets one fingerprint per partition.
        """
        backups = self._days_set_aside()
        locations = {
            partition.path: backups.get(partition, self._root) / partition.path
            for partition in self.days()
        }
        locations |= {
            path: Location(self._spark, path)
            for root in self.attached()
            for path in self._paths_of(root)
        }
        usages = dict(
            zip(
                locations,
                map_concurrently(
                    self._spark, _data_usage, locations.values(), _MAX_CONCURRENT_CALLS
                ),
            )
        )
        for change in self._changes("_applied", _COMPACTION_PREFIX).values():
            if change.replaces and (path := change.compacted_day.path) in usages:
                usages[path] = [
                    current + saved
                    for current, saved in zip(usages[path], change.saves)
                ]
        return {
            path: f"{file_count} files, {size_bytes} bytes"
            for path, (file_count, size_bytes) in usages.items()
        }

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """Read the table, or `only` the given partitions and attached paths, across all schema versions."""
        dfs = self._generations(
            [
                partition
                for partition in self.days()
                if only is None or partition.path in only
            ]
        )
        for root in self.attached():
            if only is None or root in only:
                dfs.append(read_with_merged_schema(self._spark, [root]))
            elif partition_paths := [
                path for path in self._paths_of(root) if path in only
            ]:
                dfs.append(read_with_merged_schema(self._spark, partition_paths, root))
        return move_metadata_last(union_all(dfs) if dfs else self._no_rows())

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive range of ingestion dates. Other partitions are pruned without listing their files."""
        partition_paths = [
            partition.path
            for partition in self.days()
            if partition.within(start_date, end_date)
        ]
        return self.read({*partition_paths, *self.attached()}).filter(
            _day_range_filter(start_date, end_date)
        )

    def compact(
        self, target_file_bytes: int = TARGET_FILE_BYTES
    ) -> list[CompactionResult]:
        """Rewrite each partition that has more files than its size requires. This needs no shuffle.

        Each partition is committed separately, so an interruption leaves some compacted and the rest unchanged.
        The whole partition directory is swapped, so no reader of any kind ever sees old and new files together.
        """
        self._finish_pending()
        schemas = self._recorded_schemas()

        def compact_partition(partition: DayPartition) -> CompactionResult:
            with self._finishing:
                files, (_, size_bytes) = (
                    self._files(partition),
                    (self._root / partition.path).usage(),
                )
            target_file_count = max(1, math.ceil(size_bytes / target_file_bytes))
            if len(files) > target_file_count:
                df = move_metadata_last(
                    union_all(self._scans({file: schemas.get(file) for file in files}))
                )
                self._change(
                    f"{_COMPACTION_PREFIX}{uuid.uuid4().hex}",
                    df.coalesce(target_file_count),
                    partition,
                    files,
                    size_bytes,
                )
            return CompactionResult(
                partition.year,
                partition.month,
                partition.day,
                len(files),
                len(self._files(partition)),
            )

        return map_concurrently(
            self._spark, compact_partition, self.days(), _MAX_CONCURRENT_DAYS
        )

    def _files(self, partition: DayPartition) -> list[str]:
        return self._root.find(f"{partition.path}/{_DATA_FILE_GLOB}")

    def _paths_of(self, attached_path: str) -> list[str]:
        """Return the non-empty day partitions of an attached dataset, or its root path if there are none."""
        root = Location(self._spark, attached_path)
        partition_dirs = [root / path for path in root.find(_DAY_PARTITION_GLOB)]
        usages = map_concurrently(
            self._spark, _data_usage, partition_dirs, _MAX_CONCURRENT_CALLS
        )
        return [
            partition_dir.uri
            for partition_dir, (file_count, _) in zip(partition_dirs, usages)
            if file_count
        ] or [attached_path]

    def _generations(self, partitions: Sequence[DayPartition]) -> list[DataFrame]:
        """Read partitions into one DataFrame per schema. A single-schema partition is read by directory, not by file."""
        with self._finishing:
            pending = self._changes("_pending")
            backups = self._days_set_aside()
            schemas = self._recorded_schemas()
            # A pending batch becomes visible once all of its files are in place.
            hidden_files = {
                file
                for change in pending.values()
                if not self._has_arrived(change)
                for file in change.adds
            }
        schemas_by_partition = defaultdict(list)
        for file, schema in schemas.items():
            schemas_by_partition[file.rpartition("/")[0]].append(schema)

        def resolve_scan_paths(partition: DayPartition) -> dict[str, str | None]:
            distinct_schemas = set(schemas_by_partition.get(partition.path, [None]))
            file_count = _data_usage(self._root / partition.path)[0]
            if (
                file_count
                and not hidden_files
                and len(distinct_schemas) == 1
                and len(schemas_by_partition.get(partition.path, [])) in (0, file_count)
            ):
                return {partition.path: distinct_schemas.pop()}
            return {
                file: schemas.get(file)
                for file in self._files(partition)
                if file not in hidden_files
            }

        scan_paths = map_concurrently(
            self._spark,
            resolve_scan_paths,
            [partition for partition in partitions if partition not in backups],
            _MAX_CONCURRENT_CALLS,
        )
        dfs = self._scans(
            {path: schema for paths in scan_paths for path, schema in paths.items()}
        )
        for partition in backups.keys() & partitions:
            dfs.append(
                read_with_merged_schema(
                    self._spark,
                    [(backups[partition] / partition.path).uri],
                    backups[partition].uri,
                )
            )
        return dfs

    def _scans(self, schemas: dict[str, str | None]) -> list[DataFrame]:
        """Read paths using their recorded schemas. Infer a schema only for paths without one, from other writers."""
        paths_by_schema = defaultdict(list)
        for path, schema in schemas.items():
            paths_by_schema[schema].append(f"{self.path}/{path}")
        untracked_paths = paths_by_schema.pop(None, None)
        dfs = (
            [read_with_merged_schema(self._spark, untracked_paths, self.path)]
            if untracked_paths
            else []
        )
        for schema, paths in sorted(paths_by_schema.items()):
            dfs.append(
                read_with_schema(
                    self._spark,
                    paths,
                    self.path,
                    StructType.fromJson(json.loads(schema)),
                )
            )
        return dfs

    def _recorded_schemas(self) -> dict[str, str]:
        """Return the schema, as JSON, of every file that was committed through this class and not since replaced."""
        changes = self._changes("_applied").values()
        replaced_files = {file for change in changes for file in change.replaces}
        schemas = {}
        for change in changes:
            schemas |= dict.fromkeys(
                set(change.adds) - replaced_files, json.dumps(change.schema)
            )
        return schemas

    def _no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the latest partition's schema, else that of attached data or empty batches."""
        if latest_dfs := self._generations(self.days()[-1:]):
            return union_all(latest_dfs).limit(0)
        if self.attached():
            return self.read().limit(0)
        if applied_changes := self._changes("_applied").values():
            return union_all(
                empty_table(self._spark, StructType.fromJson(change.schema))
                for change in applied_changes
            )
        raise FileNotFoundError(f"nothing has landed in {self.path}")

    def _days_set_aside(self) -> dict[DayPartition, Location]:
        """Map each partition that a compaction has moved out but not yet replaced to its backup root."""
        compactions = [
            change
            for change in self._changes("_pending", _COMPACTION_PREFIX).values()
            if change.replaces
        ]
        backups = {
            change.compacted_day: self._root / f"_replaced/{change.staged_in}"
            for change in compactions
        }
        return {
            partition: backup_dir
            for partition, backup_dir in backups.items()
            if not (self._root / partition.path).exists()
        }

    def _has_arrived(self, change: _TableChange) -> bool:
        partitions = {DayPartition.at(file.rpartition("/")[0]) for file in change.adds}
        return set(change.adds) <= {
            file for partition in partitions for file in self._files(partition)
        }

    def _change(
        self,
        change_name: str,
        df: DataFrame,
        partition: DayPartition | None,
        replaced_files: Sequence[str] = (),
        replaced_bytes: int = 0,
        run_time: datetime | None = None,
    ) -> int:
        staging_dir = (self._root / "_staged").new_folder("change")
        if partition:
            row_count = write_measured(
                df.drop(*DAY_COLUMNS), f"{staging_dir.uri}/{partition.path}"
            )["rows"]
        else:
            row_count = write_measured(
                repartition_for_sort(df, DAY_COLUMNS), staging_dir.uri, DAY_COLUMNS
            )["rows"]
        added_files = staging_dir.find(f"{_DAY_PARTITION_GLOB}/{_DATA_FILE_GLOB}")
        savings = (
            (
                len(replaced_files) - len(added_files),
                replaced_bytes - staging_dir.usage()[1],
            )
            if replaced_files
            else (0, 0)
        )
        run_time_iso = run_time and as_utc(run_time).isoformat()
        change = _TableChange(
            staging_dir.name,
            added_files,
            list(replaced_files),
            row_count,
            df.schema.jsonValue(),
            run_time_iso,
            savings,
        )
        with self._finishing:
            (self._root / f"_pending/{_record_name(change_name)}").create_record(
                asdict(change)
            )
            self._finish(_record_name(change_name), change)
        staging_dir.remove()
        return row_count

    def _changes(self, folder_name: str, prefix: str = "") -> dict[str, _TableChange]:
        folder = self._root / folder_name
        return {
            record: _TableChange(**(folder / record).read_record())
            for record in folder.find(f"{prefix}*.json")
        }

    def _finish_pending(self) -> None:
        with self._finishing:
            for record, change in self._changes("_pending").items():
                self._finish(record, change)

    def _finish(self, record: str, change: _TableChange) -> None:
        staging_dir = self._root / f"_staged/{change.staged_in}"
        if change.replaces:
            self._swap(change, staging_dir)
        # A partition's first batch needs a single directory rename. Later batches are moved file by file.
        self._move(staging_dir.find(_DAY_PARTITION_GLOB), staging_dir, self._root)
        self._move(
            staging_dir.find(f"{_DAY_PARTITION_GLOB}/{_DATA_FILE_GLOB}"),
            staging_dir,
            self._root,
        )
        if not self._has_arrived(change):
            raise FileNotFoundError(
                f"the files of the pending change {record} are missing from {staging_dir.uri}"
            )
        (self._root / f"_pending/{record}").move_to(self._root / f"_applied/{record}")

    def _swap(self, change: _TableChange, staging_dir: Location) -> None:
        """Replace a partition with its compacted version, rolling back on failure."""
        partition_path = change.compacted_day.path
        backup_dir = self._root / f"_replaced/{change.staged_in}"
        if (staging_dir / partition_path).exists():
            self._move([partition_path], self._root, backup_dir)
            try:
                self._move([partition_path], staging_dir, self._root)
            except BaseException:
                self._move([partition_path], backup_dir, self._root)
                raise
        concurrently_added_files = set(
            backup_dir.find(f"{partition_path}/{_DATA_FILE_GLOB}")
        ) - set(change.replaces)
        self._move(sorted(concurrently_added_files), backup_dir, self._root)

    def _move(self, paths: Sequence[str], source: Location, target: Location) -> None:
        """Move `paths` from `source` to `target`, skipping any that already exist there."""

        def move_if_absent(path: str) -> None:
            if not (target / path).exists():
                (source / path).move_to(target / path)

        map_concurrently(self._spark, move_if_absent, paths, _MAX_CONCURRENT_CALLS)


def _data_usage(folder: Location) -> tuple[int, int]:
    """Return a folder's file count and size in bytes, excluding Spark's empty `_SUCCESS` marker."""
    file_count, size_bytes = folder.usage()
    return file_count - (folder / "_SUCCESS").exists(), size_bytes


def _day_range_filter(start_date: date, end_date: date) -> Column:
    def to_date_parts(day: date) -> Column:
        return F.array(F.lit(day.year), F.lit(day.month), F.lit(day.day))

    return F.array(*DAY_COLUMNS).between(
        to_date_parts(start_date), to_date_parts(end_date)
    )


def _record_name(change_name: str) -> str:
    return f"{quote(change_name, safe='')}.json"
