"""Versioned tables with atomic commits and time travel.

Every write goes to a new directory, called a part. A version is a small manifest that lists its parts,
and creating the manifest commits it. A write that fails before the commit leaves orphan files that are
never visible to readers.

    data/part-<id>/       immutable data files in any typed format
    _versions/<n>.json    manifests of readable versions
    _expired/<n>.json     manifests of expired versions

A version's data is the union of its parts, so any reader of the file format can load it.
A table supports one writer at a time. A commit fails unless it is based on the latest version.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.concurrency import map_concurrently
from smeltery.operators.joins import semi_join_keys, anti_join_keys
from smeltery.operators.unions import union_all
from smeltery.sources.files import require_table_format, write_measured
from smeltery.sources.splits import read_in_small_splits
from smeltery.sources.storage import Location, OwnedFolder
from smeltery.validation import JobError

log = logging.getLogger(__name__)

CommitMetadata = Mapping[str, Any]

_MAX_PARTS = 8
# A partition is compacted if it has more than _FILE_COUNT_THRESHOLD files averaging less than _SMALL_FILE_BYTES.
_FILE_COUNT_THRESHOLD = 16
_SMALL_FILE_BYTES = 2**20

# Parts written by this process, keyed by their unique names. These are the only parts it may delete.
_owned_parts: dict[str, OwnedFolder] = {}


class UnknownVersionError(JobError):
    """Raised when the requested version was never committed."""


class ExpiredVersionError(JobError):
    """Raised when the requested version has expired."""


class ConcurrentCommitError(JobError):
    """Raised when another writer committed the same version first."""


@dataclass(frozen=True)
class Part:
    """A data directory with its row count, schema and file format."""

    folder: str
    rows: int
    schema: dict
    file_format: str = "parquet"


@dataclass(frozen=True)
class Version:
    """A table snapshot. `parts` holds the data, and `state` holds what an incremental job needs for its next batch."""

    number: int
    operation: str
    committed_at: str
    parts: list[Part]
    state: dict[str, list[Part]]
    notes: dict[str, Any]

    @classmethod
    def from_record(cls, record: dict) -> Version:
        parts = [Part(**part) for part in record["parts"]]
        state = {
            name: [Part(**part) for part in state_parts]
            for name, state_parts in record["state"].items()
        }
        return cls(**{**record, "parts": parts, "state": state})

    @property
    def rows(self) -> int:
        """The table's row count at this version."""
        return sum(part.rows for part in self.parts)

    @property
    def folders(self) -> set[str]:
        """All data and state directories referenced by this version."""
        return {
            part.folder
            for parts in (self.parts, *self.state.values())
            for part in parts
        }


@dataclass(frozen=True)
class ExpirationResult:
    """Result of `VersionedTable.expire`. `unneeded` lists unreferenced directories left for their owner to delete."""

    versions: list[int]
    removed: list[str]
    unneeded: list[str]


class VersionedTable:
    """A versioned table at `path`, partitioned by `partition_by` whenever the data has all of those columns.

    New parts are written in `file_format`, which defaults to the table's current format, or Parquet for a new table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str | None = None,
    ) -> None:
        if file_format is not None:
            require_table_format(file_format)
        self._spark = spark
        self._root = Location(spark, path)
        self.path = self._root.uri
        self._partition_by = partition_by
        self._file_format = file_format

    def latest(self) -> Version | None:
        """The latest version, or None for a table that has none yet."""
        version_numbers = self._numbers("_versions")
        return self.version(version_numbers[-1]) if version_numbers else None

    def version(self, version_number: int | None = None) -> Version:
        """Return the given version, defaulting to the latest."""
        if version_number is None:
            latest = self.latest()
            if latest is None:
                raise UnknownVersionError(
                    f"nothing has been published to {self._root.uri}"
                )
            return latest
        manifest = self._record("_versions", version_number)
        if manifest.exists():
            return Version.from_record(manifest.read_record())
        if self._record("_expired", version_number).exists():
            raise ExpiredVersionError(
                f"version {version_number} of {self._root.uri} has expired"
            )
        raise UnknownVersionError(f"{self._root.uri} has no version {version_number}")

    def history(self) -> list[Version]:
        """Return all unexpired versions, oldest first."""
        return [
            self.version(version_number)
            for version_number in self._numbers("_versions")
        ]

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest. Later commits don't affect the DataFrame."""
        return self.scan(self.version(version_number).parts)

    def locate(self, version_number: int | None = None) -> list[str]:
        """Return a version's data directories for external readers. A version created by `publish` has only one."""
        return [self._folder(part).uri for part in self.version(version_number).parts]

    def is_foreign(self) -> bool:
        """Return whether this path holds an unversioned table written by another program."""
        return bool(self._root.find("[^_.]*")) and not (self._root / "data").exists()

    def read_versions(self, version_numbers: Iterable[int]) -> DataFrame:
        """Union several versions for comparison, with the version number in a leading `version` column."""
        return union_all(
            self.read(number).select(F.lit(number).cast("bigint").alias("version"), "*")
            for number in version_numbers
        )

    def publish(self, df: DataFrame, notes: CommitMetadata | None = None) -> Version:
        """Overwrite the table with `df` as a new version. The schema may change."""
        base_version = self.latest()
        return self.commit(base_version, "publish", [self.write(df)], notes=notes)

    def publish_each(self, dfs: Iterable[DataFrame]) -> list[Version]:
        """Write the DataFrames concurrently and commit one version for each, in order, e.g. for a backfill."""
        versions = [self.latest()]
        for part in map_concurrently(self._spark, self.write, dfs):
            versions.append(self.commit(versions[-1], "publish", [part]))
        return versions[1:]

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> Version:
        """Append `df` to the table as a new version."""
        base_version = self.latest()
        existing_parts = self.consolidated(base_version.parts) if base_version else []
        return self.commit(
            base_version, "append", [*existing_parts, self.write(df)], notes=notes
        )

    def restore(self, version_number: int) -> Version:
        """Restore an earlier version by committing it as a new version. No data is copied."""
        target = self.version(version_number)
        return self.commit(
            self.latest(),
            f"restore {version_number}",
            target.parts,
            target.state,
            target.notes,
        )

    def expire(self, keep: int) -> ExpirationResult:
        """Expire all but the latest `keep` versions.

        Directories that no retained version references, including orphans from failed writes, are deleted if this
        process wrote them. Those written by other runs are never deleted and are reported in `unneeded` instead.
        """
        if keep < 1:
            raise ValueError("at least the latest version must be kept")
        history = self.history()
        expired = history[:-keep]
        retained = history[-keep:]
        for version in expired:
            self._record("_versions", version.number).move_to(
                self._record("_expired", version.number)
            )
        referenced_folders = {
            folder for version in retained for folder in version.folders
        }
        result = ExpirationResult(
            [version.number for version in expired], removed=[], unneeded=[]
        )
        for folder in sorted(
            set((self._root / "data").find("part-*")) - referenced_folders
        ):
            location = self._root / f"data/{folder}"
            owned_folder = _owned_parts.get(folder)
            # Compare full URIs, because a copied table has the same directory names as the original.
            if owned_folder and owned_folder.absolute_uri() == location.absolute_uri():
                _owned_parts.pop(folder).remove()
                result.removed.append(location.uri)
            else:
                result.unneeded.append(location.uri)
        log.info("%s: %s", self._root.uri, result)
        return result

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Part:
        """Write `df` as a new part. It is not visible to readers until a commit references it."""
        folder = (self._root / "data").new_folder("part")
        _owned_parts[folder.name] = folder
        if not partition_by and set(self._partition_by) <= set(df.columns):
            partition_by = self._partition_by
        file_format = self._file_format or self._present_format
        metrics = write_measured(df, folder.uri, partition_by, file_format)
        part = Part(folder.name, metrics["rows"], df.schema.jsonValue(), file_format)
        if partition_by:
            self._tidy(part, folder, partition_by)
        return part

    def scan(self, parts: Sequence[Part]) -> DataFrame:
        """Read and union the given parts, using the column order of the last one."""
        return union_all(
            self._scan_folders(part, [self._folder(part).uri])
            for part in reversed(parts)
        )

    def scan_numbered(self, parts: Sequence[Part]) -> DataFrame:
        """Like `scan`, but add a `_part` column with the index of each row's part in `parts`."""
        indexed_dfs = [
            self.scan([part]).withColumn("_part", F.lit(index))
            for index, part in enumerate(parts)
        ]
        return union_all(reversed(indexed_dfs))

    def without(
        self,
        parts: Sequence[Part],
        keys: DataFrame,
        match_counts: Sequence[int] | None = None,
    ) -> list[Part]:
        """Return the parts with the rows matching `keys` deleted. Only parts containing a match are rewritten.

        If the number of matching rows per part is already known, pass it as `match_counts` to skip a scan.
        """
        if match_counts is None:
            counts = dict(
                semi_join_keys(self.scan_numbered(parts), keys)
                .groupBy("_part")
                .count()
                .collect()
            )
            match_counts = [counts.get(index, 0) for index in range(len(parts))]
        unchanged_parts = [
            part
            for part, match_count in zip(parts, match_counts, strict=True)
            if not match_count
        ]
        parts_to_rewrite = [
            part
            for part, match_count in zip(parts, match_counts)
            if 0 < match_count < part.rows
        ]
        if parts_to_rewrite:
            return [
                *unchanged_parts,
                self.write(anti_join_keys(self.scan(parts_to_rewrite), keys)),
            ]
        return unchanged_parts or [self.write(self.scan(parts).limit(0))]

    def consolidated(
        self, parts: Sequence[Part], write_fn: Callable[[DataFrame], Part] | None = None
    ) -> list[Part]:
        """Return the parts, compacting the smaller half into one if there are at least `_MAX_PARTS`."""
        if len(parts) < _MAX_PARTS:
            return list(parts)
        smallest_parts = sorted(parts, key=lambda part: part.rows)[
            : len(parts) // 2 + 1
        ]
        compacted_part = (write_fn or self.write)(
            self.scan([part for part in parts if part in smallest_parts])
        )
        return [*(part for part in parts if part not in smallest_parts), compacted_part]

    def commit(
        self,
        base_version: Version | None,
        operation: str,
        parts: Sequence[Part],
        state: Mapping[str, list[Part]] | None = None,
        notes: CommitMetadata | None = None,
    ) -> Version:
        """Atomically commit the written parts and their state as the version following `base_version`."""
        version_number = base_version.number + 1 if base_version else 0
        now = datetime.now(timezone.utc).isoformat()
        version = Version(
            version_number,
            operation,
            now,
            list(parts),
            dict(state or {}),
            dict(notes or {}),
        )
        conflict = ConcurrentCommitError(
            f"another writer made version {version_number} of {self._root.uri}"
        )
        if self._record("_expired", version_number).exists():
            raise conflict
        try:
            self._record("_versions", version_number).create_record(asdict(version))
        except FileExistsError as error:
            raise conflict from error
        return version

    @cached_property
    def _present_format(self) -> str:
        latest = self.latest()
        return latest.parts[-1].file_format if latest else Part.file_format

    def _tidy(
        self, part: Part, folder: OwnedFolder, partition_by: Sequence[str]
    ) -> None:
        """Compact the partitions of a new part that contain many small files.

        Each task writes a file to every partition it has rows for. Repartitioning first would avoid that, but it
        would shuffle all rows, and most belong to a few large partitions whose files are already big enough.
        """
        if folder.usage()[0] <= _FILE_COUNT_THRESHOLD:
            return
        partitions = folder.find("/".join(f"{column}=*" for column in partition_by))
        file_stats = zip(
            partitions,
            map_concurrently(
                self._spark, lambda name: (folder / name).usage(), partitions
            ),
        )
        fragmented = [
            name
            for name, (files, size) in file_stats
            if files > _FILE_COUNT_THRESHOLD and size < files * _SMALL_FILE_BYTES
        ]
        if fragmented:
            staging_folder = (self._root / "data").new_folder("part")
            df = self._scan_folders(
                part, [(folder / name).uri for name in fragmented]
            ).hint("rebalance", *partition_by)
            df.write.save(
                staging_folder.uri, part.file_format, partitionBy=list(partition_by)
            )
            for name in fragmented:
                folder.remove_below(name)
                (staging_folder / name).move_to(folder / name)
            staging_folder.remove()

    def _scan_folders(self, part: Part, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(part.schema)
        root = self._folder(part).uri
        df = read_in_small_splits(
            self._spark,
            lambda reader: reader.load(paths, part.file_format, schema, basePath=root),
        )
        return df.select(*schema.names)

    def _folder(self, part: Part) -> Location:
        return self._root / f"data/{part.folder}"

    def _numbers(self, folder: str) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in (self._root / folder).find("*.json")
        ]

    def _record(self, folder: str, version_number: int) -> Location:
        return self._root / f"{folder}/{version_number:012d}.json"
