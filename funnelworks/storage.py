"""Utilities for managing small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
import tempfile
import uuid
from collections.abc import Mapping
from functools import cache
from typing import Any

from pyspark.sql import SparkSession

Record = dict[str, Any]


class Location:
    """A file or folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, posixpath.join(self.path, name))

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, resolved against the session's default file system."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_record(self) -> Record:
        """Read a file containing a single JSON object."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_record(self, record: Mapping[str, Any]) -> None:
        """Write one JSON line to a new file."""
        self.write_bytes(
            f"{json.dumps(record, default=str, ensure_ascii=False)}\n".encode()
        )

    def write_bytes(self, content: bytes) -> None:
        """Write a new file atomically by renaming a temporary file."""
        file_system, path = self._resolve()
        _, temp_path = (
            Location(self.spark, posixpath.dirname(self.path)) / f"_{unique_name()}"
        )._resolve()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            file_system.delete(temp_path, False)
            raise FileExistsError(self.path)


class ManagedFolder(Location):
    """A folder with a unique random name. The library only deletes folders of this type."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.name = f"{prefix}{unique_name()}"
        super().__init__(parent.spark, (parent / self.name).path)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        file_system, path = self._resolve()
        file_system.delete(path, True)


class Journal:
    """An append-only log of versioned JSON records, readable as a table with ``spark.read.json``.

    Old records may be expired, oldest first.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def latest(self) -> Record | None:
        """Return the latest record, if any. Uses binary search, or lists the folder if version 1 is missing."""
        if not self._file(1).exists():
            names = self.folder.children()
            return (self.folder / names[-1]).read_record() if names else None
        low, high = 1, 2
        while self._file(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._file(mid).exists() else (low, mid)
        return self._file(low).read_record()

    def records(self) -> list[Record]:
        """Return all records, oldest first."""
        return [(self.folder / name).read_record() for name in self.folder.children()]

    def append(self, record: Mapping[str, Any], after: int | None = None) -> Record:
        """Append a record with the next ``version``.

        Pass ``after`` for optimistic concurrency: the write fails if another writer has appended since that version.
        """
        if after is None:
            after = (self.latest() or {"version": 0})["version"]
        versioned_record = {**record, "version": after + 1}
        self._file(after + 1).write_record(versioned_record)
        return versioned_record

    def _file(self, version: int) -> Location:
        return self.folder / f"{version:012d}.json"


def unique_name() -> str:
    """Return a random UUID string."""
    return str(uuid.uuid4())


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """A new folder that every executor can reach, inside the session's ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _create_local_scratch_dir()
    return ManagedFolder(Location(spark, root), f"{prefix}-")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Location:
    """Return a job's output location: ``output_dir`` if given, otherwise a scratch folder for a trial run."""
    return (
        Location(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, job_name)
    )


@cache
def _create_local_scratch_dir() -> str:
    return "file://" + tempfile.mkdtemp(prefix="funnelworks-")
