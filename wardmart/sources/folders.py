"""Folder and metadata operations via Hadoop's FileSystem API, for any storage Spark can read."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_scan_path(spark: SparkSession, qualified_path: str) -> str:
    """Return the URI-encoded path that a file scan reports in `_metadata`."""
    return spark._jvm.org.apache.hadoop.fs.Path(qualified_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of immediate subfolders, or an empty list if `path` is missing."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    entries = file_system.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def escape_glob(path: str) -> str:
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def glob_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the file names matching a glob pattern, or an empty list if `folder` is missing."""
    file_system, hadoop_path = locate(spark, f"{escape_glob(folder)}/{pattern}")
    return [
        entry.getPath().getName() for entry in file_system.globStatus(hadoop_path) or ()
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = locate(spark, source)
    if not file_system.rename(hadoop_path, locate(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def write_text_file(
    spark: SparkSession, path: str, text: str, new: bool = False
) -> None:
    """Write a small text file. If it already exists, overwrite it, or fail when `new` is true."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, not new)
    stream.write(text.encode())
    stream.close()


def is_nonempty_file(spark: SparkSession, path: str) -> bool:
    """Return whether the file exists and is not empty."""
    file_system, hadoop_path = locate(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).getLen() > 0
    )


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the file system can concatenate files without reading them, as HDFS can."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, path: str, parts: Sequence[str]) -> None:
    """Concatenate `parts` into an existing empty file using the file system's native concat."""
    file_system, hadoop_path = locate(spark, path)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    sources = spark.sparkContext._gateway.new_array(path_class, len(parts))
    for index, part in enumerate(parts):
        sources[index] = locate(spark, part)[1]
    file_system.concat(hadoop_path, sources)
