"""Read file drops stored in one folder per run date."""

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmart.sources import folders
from wardmart.sources.files import StoredFile, copy_files, list_files, read_first_lines
from wardmart.sources.scratch import create_scratch_folder, create_local_relation

_DATED_FOLDER = re.compile(r"\d{4}-\d{2}-\d{2}")
# Spark silently skips names starting with "_" or ".", and Hadoop can't open names with ":" or "\".
_UNSCANNABLE_NAME = re.compile(r"\A[_.]|[:\\]")
# `monotonically_increasing_id` starts each partition at a multiple of this.
_IDS_PER_PARTITION = 2**33
_MIN_BLOCK_BYTES = 4 * 2**20


def list_run_dates(spark: SparkSession, root: str) -> list[date]:
    """List the run dates that have a folder under `root`, oldest first."""
    names = folders.list_subfolders(spark, root)
    return [date.fromisoformat(name) for name in names if _DATED_FOLDER.fullmatch(name)]


class DropFolder:
    """Reader for the drops under `root`, optionally limited to `run_dates`.

    `files` is the file listing. Each method takes a subset of its rows, optionally with extra
    columns, and reads only those files. Line feed (LF) is the only line separator.
    """

    def __init__(
        self, spark: SparkSession, root: str, run_dates: Iterable[date] | None = None
    ):
        self.spark = spark
        root = folders.qualify_path(spark, root)
        listing = [
            (run_date, file.name, file.path, file.size)
            for run_date in (
                list_run_dates(spark, root) if run_dates is None else run_dates
            )
            if folders.exists(spark, f"{root}/{run_date}")
            for file in list_files(f"{root}/{run_date}")
        ]
        self.files = create_local_relation(
            spark, listing, "run_date date, file_path string, path string, size bigint"
        )

    def first_lines(self, files: DataFrame) -> DataFrame:
        """Read only the first `line` of each file. Returns one row per file, blank if empty."""
        first_line_udf = F.arrow_udf(read_first_lines, "string").asNondeterministic()
        return files.withColumn("line", first_line_udf("path"))

    def later_lines(self, files: DataFrame) -> DataFrame:
        """Return one row per `line`, skipping headers. Large files are split across tasks."""
        file_rows = files.filter("size > 0").collect()
        if not file_rows:
            return files.limit(0).withColumn("line", F.lit(""))
        paths = self._scannable(
            [StoredFile(f.file_path, f.path, f.size) for f in file_rows]
        )
        lines = _read_lines_without_headers(
            self.spark, paths, sum(file.size for file in file_rows)
        )
        if len(file_rows) == 1:
            metadata_columns = {
                c.name: F.lit(file_rows[0][c.name]).cast(c.dataType)
                for c in files.schema
            }
            return lines.withColumns(metadata_columns).select(*files.columns, "line")
        listing = create_local_relation(
            self.spark,
            [
                (*f, folders.to_scan_path(self.spark, p))
                for f, p in zip(file_rows, paths, strict=True)
            ],
            f"{files.schema.toDDL()}, scanned string",
        )
        return (
            lines.join(listing, "scanned", "left")
            .filter(
                "assert_true(path IS NOT NULL, 'Not a listed file: ' || scanned) IS NULL"
            )
            .select(*files.columns, "line")
        )

    def _scannable(self, files: list[StoredFile]) -> list[str]:
        """Return paths Spark can scan, copying files with unsupported names to a scratch folder."""
        unscannable_files = [
            file for file in files if _UNSCANNABLE_NAME.search(file.name)
        ]
        if not unscannable_files:
            return [file.path for file in files]
        folder = create_scratch_folder(self.spark)
        copies = {
            file: f"{folder}/copy-{index}"
            for index, file in enumerate(unscannable_files)
        }
        if errors := copy_files(
            self.spark, {copy: [file] for file, copy in copies.items()}
        ):
            raise OSError(f"Could not copy files for reading: {errors}")
        return [copies.get(file, file.path) for file in files]


def _read_lines_without_headers(
    spark: SparkSession, paths: list[str], total_bytes: int
) -> DataFrame:
    """Read every non-header `line`, with its source file path in `scanned`.

    A header is identified as the first row of a task that starts at file offset 0. When reading a
    single file, its first block always comes first in its task because no other block is larger.
    """
    reader_session = (
        spark if len(paths) == 1 else _single_block_task_session(spark, total_bytes)
    )
    lines = (
        reader_session.read.text(
            [folders.escape_glob(path) for path in paths], lineSep="\n"
        )
        .select("value", "_metadata.file_path", "_metadata.file_block_start")
        .withColumn(
            "opens_task", F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
        )
        .filter("file_block_start > 0 OR NOT opens_task")
    )
    # A union inherits its first DataFrame's session, so this binds the result to the caller's.
    empty_df = create_local_relation(spark, [], "line string, scanned string")
    return empty_df.union(lines.select("value", "file_path"))


def _single_block_task_session(spark: SparkSession, total_bytes: int) -> SparkSession:
    """Create a session whose file open cost fills a partition, so each task reads one block."""
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    block_bytes = min(
        spark._jconf.filesMaxPartitionBytes(), max(bytes_per_core, _MIN_BLOCK_BYTES)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", block_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session
