"""Paths on any file system supported by the session's Hadoop configuration: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory path. Used only for metadata operations and small files, never for table data."""

    def __init__(
        self, spark: SparkSession, uri: str, filesystem: JavaObject | None = None
    ) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(uri))
        self._system = filesystem or self._path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}", self._system)

    def absolute_uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        matches = self._system.globStatus((self / pattern)._path) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for this path."""
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_file(self, content: bytes) -> None:
        """Atomically create a small file. Fails if the path already exists."""
        temp_file = Location(
            self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft", self._system
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_record(self) -> Any:
        """Read and parse a JSON file."""
        return json.loads(self.read_bytes())

    def create_record(self, record: Any) -> None:
        """Serialize `record` as JSON and write it with `create_file`."""
        self.create_file(json.dumps(record).encode())

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, creating parent directories if needed. Never overwrites."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def new_folder(self, label: str) -> OwnedFolder:
        """Return a uniquely named subdirectory without creating it.

        The parent is created immediately, so a job fails fast if the location is not writable.
        """
        self._system.mkdirs(self._path)
        return OwnedFolder(self, label)


class OwnedFolder(Location):
    """A directory with a unique random name. This is the only kind of path the library deletes."""

    def __init__(self, parent: Location, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(parent._spark, f"{parent.uri}/{self.name}", parent._system)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_below(self, relative_path: str) -> None:
        """Recursively delete a path under this directory."""
        self._system.delete((self / relative_path)._path, True)

    def remove_on_exit(self) -> None:
        """Create the directory and mark it for deletion on application exit."""
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
