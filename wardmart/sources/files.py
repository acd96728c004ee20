"""Byte-level operations on drop files: listing, reading headers and making exact copies.

Spark's readers and writers skip some file names and alter some bytes, so this module uses Arrow
file systems, which also work inside tasks. All paths must be qualified with their scheme.
"""

from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession

from wardmart.sources import folders
from wardmart.sources.scratch import create_local_relation

RANGE_BYTES = 256 * 2**20
_BUFFER_BYTES = 8 * 2**20
_PEEK_BYTES = 2**16

_COPY_TASK_SCHEMA = "partial string, offset bigint, ranges array<struct<path: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class StoredFile:
    """File metadata: name relative to the listed folder, full path and size in bytes."""

    name: str
    path: str
    size: int


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to its Arrow file system and the path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, relative_path = rest.lstrip("/").partition("/")
    file_system, base = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return file_system, f"{base.rstrip('/')}/{relative_path}"


def _can_write_at_offsets(path: str) -> bool:
    return path.startswith("file:")


def list_files(folder: str) -> list[StoredFile]:
    """List files recursively, sorted by name. Raises FileNotFoundError if the folder is missing."""
    file_system, fs_path = locate(folder)
    if file_system.get_file_info(fs_path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"No such folder: {folder}")
    entries = file_system.get_file_info(fs.FileSelector(fs_path, recursive=True))
    sizes = {
        entry.path[len(fs_path) + 1 :]: entry.size for entry in entries if entry.is_file
    }
    return [StoredFile(name, f"{folder}/{name}", sizes[name]) for name in sorted(sizes)]


def read_first_lines(paths: pa.Array) -> pa.Array:
    """Read each file up to its first line feed, preserving any byte-order mark."""
    return pa.array([_read_first_line(path) for path in paths.to_pylist()], pa.string())


def _read_first_line(path: str) -> str:
    file_system, fs_path = locate(path)
    line = bytearray()
    with file_system.open_input_file(fs_path) as source:
        while block := source.read(_PEEK_BYTES):
            head, line_feed, _ = block.partition(b"\n")
            line += head
            if line_feed:
                break
    return line.decode("utf-8", errors="replace")


def copy_files(
    spark: SparkSession,
    sources_by_target: dict[str, Sequence[StoredFile]],
    range_bytes: int = RANGE_BYTES,
) -> dict[str, str]:
    """Write each target as the concatenation of its sources; return the errors by target.

    Large files are split into byte ranges copied by separate tasks. On a mounted file system,
    tasks write in place. Elsewhere they write part files, which the storage concatenates. If
    neither is supported, files in the same storage are copied natively, and only external files
    are streamed by a single task.

    Each file is written to a temporary path and renamed when complete, so readers never see partial
    output, task retries are idempotent, and a failure affects neither other files nor older copies.
    """
    errors = {}
    temp_paths_by_target = {}
    copy_tasks = []
    for target, sources in sources_by_target.items():
        try:
            partial = _create_partial_file(target)
        except OSError as error:
            errors[target] = str(error)
        else:
            target_tasks = _plan_copy_tasks(spark, partial, sources, range_bytes)
            temp_paths_by_target[target] = list(
                dict.fromkeys([partial, *(task[0] for task in target_tasks)])
            )
            copy_tasks += target_tasks

    task_errors = {}
    if copy_tasks:
        tasks_df = create_local_relation(spark, copy_tasks, _COPY_TASK_SCHEMA)
        task_errors = dict(
            tasks_df.mapInArrow(_copy_ranges, "partial string, error string").collect()
        )

    for target, (partial, *parts) in temp_paths_by_target.items():
        file_system, fs_path = locate(partial)
        try:
            if failed_paths := task_errors.keys() & {partial, *parts}:
                raise OSError(task_errors[min(failed_paths)])
            if parts:
                folders.concatenate(spark, partial, parts)
            file_system.move(fs_path, locate(target)[1])
        except (OSError, Py4JJavaError) as error:
            errors[target] = str(error)
        for temp_path in (partial, *parts):
            with suppress(OSError):
                file_system.delete_file(locate(temp_path)[1])
    return errors


def _create_partial_file(target: str) -> str:
    partial = f"{target.rpartition('/')[0]}/.{uuid4().hex}.partial"
    file_system, fs_path = locate(partial)
    file_system.create_dir(fs_path.rpartition("/")[0])
    file_system.open_output_stream(fs_path).close()
    return partial


def _plan_copy_tasks(
    spark: SparkSession, partial: str, sources: Sequence[StoredFile], range_bytes: int
) -> list[tuple]:
    ranges, offset = {}, 0
    for source in sources:
        for start in range(0, source.size, range_bytes):
            ranges[offset + start] = (
                source.path,
                start,
                min(start + range_bytes, source.size),
            )
        offset += source.size
    if _can_write_at_offsets(partial):
        return [
            (partial, offset, [byte_range]) for offset, byte_range in ranges.items()
        ]
    if folders.can_concatenate(spark, partial):
        return [
            (f"{partial}-{offset}", None, [byte_range])
            for offset, byte_range in ranges.items()
        ]
    return [(partial, None, [(source.path, 0, source.size) for source in sources])]


def _copy_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for task in batch.to_pylist():
            try:
                if task["offset"] is None and _try_native_copy(
                    task["partial"], task["ranges"]
                ):
                    continue
                with _open_at(task["partial"], task["offset"]) as sink:
                    for byte_range in task["ranges"]:
                        _copy_range(sink, **byte_range)
            except OSError as error:
                yield pa.record_batch(
                    {"partial": [task["partial"]], "error": [str(error)]}
                )


def _try_native_copy(target: str, ranges: list[dict]) -> bool:
    """Try a native copy if `ranges` is a single complete file on the target's file system."""
    if len(ranges) != 1:
        return False
    (target_fs, target_path), (source_fs, source_path) = locate(target), locate(
        ranges[0]["path"]
    )
    is_whole_file = (
        ranges[0]["end"] - ranges[0]["start"]
        == source_fs.get_file_info(source_path).size
    )
    if is_whole_file and target_fs.equals(source_fs):
        # Some object stores reject single-request copies of very large files.
        with suppress(OSError):
            target_fs.copy_file(source_path, target_path)
            return True
    return False


def _open_at(path: str, offset: int | None):
    file_system, fs_path = locate(path)
    if offset is None:
        return file_system.open_output_stream(fs_path)
    sink = open(fs_path, "r+b")
    sink.seek(offset)
    return sink


def _copy_range(sink, path: str, start: int, end: int) -> None:
    file_system, fs_path = locate(path)
    with file_system.open_input_file(fs_path) as source:
        for position in range(start, end, _BUFFER_BYTES):
            bytes_to_read = min(_BUFFER_BYTES, end - position)
            block = source.read_at(bytes_to_read, position)
            if len(block) < bytes_to_read:
                raise OSError(f"{path} shrank while it was being copied")
            sink.write(block)
