"""List, read, write and move files by their exact names inside Spark tasks, for ``mapInArrow``.

Spark's writers generate their own file names. Its readers skip empty files and names starting with
``_`` or ``.``, and can't open paths containing a colon. File names here encode the ticker or
company, so all of these cases must be supported.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs

Batches = Iterable[pa.RecordBatch]

ENTRIES_SCHEMA = "path string, modified_at timestamp_ntz, size bigint, is_file boolean"
_ENTRIES_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size": pa.int64(),
        "is_file": pa.bool_(),
    }
)
_ENTRIES_PER_BATCH = 10_000


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _iter_entries(file_system: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries, listing local file systems lazily and other stores eagerly."""
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (file_system.get_file_info(entry.path) for entry in entries)
    else:
        yield from file_system.get_file_info(fs.FileSelector(folder))


def list_entries(uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """List the entries directly under each ``prefix`` as ``ENTRIES_SCHEMA`` rows.

    A prefix is a subfolder path with a trailing slash, or '' for the root.
    """
    file_system, folder = _resolve_filesystem(uri)
    rows = (
        (
            prefix + entry.base_name,
            (entry.mtime_ns or 0) // 1000,
            entry.size,
            entry.is_file,
        )
        for batch in batches
        for prefix in batch["prefix"].to_pylist()
        for entry in _iter_entries(file_system, f"{folder}/{prefix}".rstrip("/"))
        if entry.type in (fs.FileType.File, fs.FileType.Directory)
    )
    while chunk := list(islice(rows, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*chunk))), schema=_ENTRIES_ARROW_SCHEMA
        )


def read_contents(uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Read the file at each row's ``path`` into a new ``content`` column."""
    file_system, folder = _resolve_filesystem(uri)
    for batch in batches:
        for index, name in enumerate(batch["path"].to_pylist()):
            with file_system.open_input_stream(
                f"{folder}/{name}", compression=None
            ) as file:
                content = pa.array([file.read()], pa.binary())
            yield batch.slice(index, 1).append_column("content", content)


def write_contents(uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Write each non-null ``content`` to its ``path`` and yield the remaining columns.

    Each file is written to a temporary path and then renamed, so failed or retried tasks are safe.
    """
    file_system, folder = _resolve_filesystem(uri)
    file_system.create_dir(folder)
    for batch in batches:
        for name, content in zip(batch["path"].to_pylist(), batch["content"]):
            if content.is_valid:
                temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
                with file_system.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                file_system.move(temp_path, f"{folder}/{name}")
        yield batch.drop_columns("content")


def move_files(
    source_uri: str, target_uri: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Move the file at each ``path`` to the target folder and yield the rows unchanged.

    Missing source files are skipped, so task retries are idempotent.
    """
    file_system, source = _resolve_filesystem(source_uri)
    _, target = _resolve_filesystem(target_uri)
    file_system.create_dir(target)
    for batch in batches:
        for name in batch["path"].to_pylist():
            if file_system.get_file_info(f"{source}/{name}").is_file:
                file_system.move(f"{source}/{name}", f"{target}/{name}")
        yield batch
