"""Read drops stored as two tables: `drop_files` (file listing) and `drop_lines` (contents)."""

import re
from collections import defaultdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmart.operators.lookup import lookup
from wardmart.sources import folders
from wardmart.sources.files import StoredFile, copy_files, list_files
from wardmart.sources.scratch import (
    create_scratch_folder,
    create_local_relation,
    working_folder,
)

_FILE_SCHEMA = "file_id bigint, run_date date, file_path string"
_LINE_SCHEMA = "line_id bigint, file_id bigint, line_text string"
_PART_FILE_PATTERN = re.compile(
    r"file_id=(?P<file_id>-?\d+)/part-(?P<task>\d+)-.*c(?P<piece>\d+)\.txt"
)


class DropTables:
    """Table-backed reader with the `DropFolder` interface that can also export drops as files.

    As in `DropFolder`, the file listing is held on the driver while the lines stay distributed.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        files = spark.read.schema(_FILE_SCHEMA).parquet(
            f"{data_dir}/drop_files.parquet"
        )
        listing = files.collect()
        self.files = create_local_relation(spark, listing, _FILE_SCHEMA)
        self._file_ids = [file.file_id for file in listing]
        self._lines = spark.read.schema(_LINE_SCHEMA).parquet(
            f"{data_dir}/drop_lines.parquet"
        )

    def first_lines(self, files: DataFrame) -> DataFrame:
        """Return one row per file with its first `line`, blank if the file is empty."""
        headers = self._lines.filter(F.col("line_id").isin(self._first_line_ids))
        return files.join(headers, "file_id", "left").select(
            *files.columns, F.coalesce("line_text", F.lit("")).alias("line")
        )

    def later_lines(self, files: DataFrame) -> DataFrame:
        """Return one row per `line`, skipping each file's header."""
        lines = self._lines_of([file.file_id for file in files.collect()])
        data_lines = lines.filter(~F.col("line_id").isin(self._first_line_ids))
        return lookup(data_lines, files, "file_id").selectExpr(
            *files.columns, "line_text AS line"
        )

    def unpack(self, files: DataFrame | None = None, root: str | None = None) -> str:
        """Write all files, or those selected, as <root>/<run date>/<file path>; return the root.

        The root defaults to a new scratch folder. Lines are range-partitioned, sorted and written
        as part files that are then concatenated, so even a file containing most of the lines is
        written by many tasks in parallel.
        """
        file_rows = (self.files if files is None else files).collect()
        if unsafe_paths := [
            file.file_path for file in file_rows if ".." in file.file_path.split("/")
        ]:
            raise ValueError(
                f"These paths could lead out of their drop's folder: {unsafe_paths}"
            )
        root = (
            folders.qualify_path(self.spark, root)
            if root
            else create_scratch_folder(self.spark)
        )
        with working_folder(self.spark) as staging_folder:
            parts = self._write_parts(
                [file.file_id for file in file_rows], f"{staging_folder}/parts"
            )
            targets = {
                f"{root}/{f.run_date}/{f.file_path}": parts[f.file_id]
                for f in file_rows
            }
            if errors := copy_files(self.spark, targets):
                raise OSError(f"Could not unpack the drops: {errors}")
        return root

    def _lines_of(self, file_ids: list[int]) -> DataFrame:
        return self._lines.filter(F.col("file_id").isin(file_ids))

    @cached_property
    def _first_line_ids(self) -> list[int]:
        min_line_ids = self._lines_of(self._file_ids).groupBy("file_id").min("line_id")
        return [line_id for _, line_id in min_line_ids.collect()]

    def _write_parts(
        self, file_ids: list[int], folder: str
    ) -> dict[int, list[StoredFile]]:
        (
            self._lines_of(file_ids)
            .repartitionByRange("file_id", "line_id")
            .sortWithinPartitions("file_id", "line_id")
            .select("file_id", "line_text")
            .write.partitionBy("file_id")
            .text(folder, compression="none", lineSep="\n")
        )
        matched_parts = [
            (m, part)
            for part in list_files(folder)
            if (m := _PART_FILE_PATTERN.fullmatch(part.name))
        ]
        parts = defaultdict(list)
        for match, part in sorted(
            matched_parts,
            key=lambda pair: (int(pair[0]["task"]), int(pair[0]["piece"])),
        ):
            parts[int(match["file_id"])].append(part)
        return parts
