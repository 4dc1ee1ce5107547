"""File system helpers and markers: small JSON files that record completed work.

All I/O uses Spark's Hadoop FileSystem API, so it works wherever Spark can write.
"""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI that resolves identically on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_visible_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the non-hidden entry names in a folder, or an empty set if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    names = {entry.getPath().getName() for entry in entries}
    return {name for name in names if not name.startswith(("_", "."))}


def is_partitioned(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains Hive-style ``column=value`` partitions."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/*=*")
    return any(entry.isDirectory() for entry in file_system.globStatus(pattern) or [])


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a folder's files in bytes."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def read_marker(spark: SparkSession, location: str) -> dict | None:
    """Return a marker's parsed content, or None if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_marker(spark: SparkSession, location: str, content: dict) -> None:
    """Write a new marker atomically by renaming a temporary file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(f"{location} has been written by another run")
    temp_path = path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise OSError(f"could not write {location}")


class MarkerLog:
    """An append-only log of markers numbered from 1, where the latest holds the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        matches = (
            re.fullmatch(r"(\d+)\.json", name)
            for name in list_visible_names(spark, folder)
        )
        self.length = max((int(match[1]) for match in matches if match), default=0)

    def last(self) -> dict | None:
        """Return the latest marker, or None if the log is empty."""
        return read_marker(self._spark, self._location(self.length))

    def append(self, content: dict) -> None:
        """Append ``content`` as the latest marker. Fail if a concurrent writer has appended."""
        write_marker(self._spark, self._location(self.length + 1), content)
        self.length += 1

    def check_unchanged(self) -> None:
        """Fail fast if ``append`` would conflict with another writer."""
        if exists(self._spark, self._location(self.length + 1)):
            raise FileExistsError(f"another run has written to {self._folder}")

    def _location(self, version: int) -> str:
        return f"{self._folder}/{version:09d}.json"
