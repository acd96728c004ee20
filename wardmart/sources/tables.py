"""Parquet tables with declared schemas, and their overwrite and append operations.

Full overwrites alternate between two slots. New rows are written to the inactive slot, then
committed by an empty marker file with the next version number. A table that is only ever written
incrementally is stored directly in its root folder.
"""

from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardmart.functions.dates import isin_dates
from wardmart.operators.projection import distinct_dates
from wardmart.operators.sizing import is_broadcastable
from wardmart.session import run_concurrently, session_settings
from wardmart.sources import folders
from wardmart.sources.scratch import (
    COMPACT_CODEC,
    materialize,
    create_local_relation,
    working_folder,
)

_VERSION_MARKER_PREFIX = "_version-"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Prevents concurrent readers from restoring each other's listing parallelism setting.
_LISTING_LOCK = Lock()


class UnfinishedChangeError(OSError):
    """A job was interrupted while modifying a table and must be rerun before any other write."""


@dataclass(frozen=True)
class Table:
    """A folder of Parquet files, optionally partitioned by one column and clustered."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    publishing_journal: bool = field(default=False, compare=False)

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def pending_note(self) -> str:
        """Path of the marker file that is non-empty until a journaled change is fully published."""
        return f"{self.path}.journal/pending"

    @property
    def folder(self) -> str:
        """Location of the current version's data."""
        version = self._version()
        return self._slot(version) if version else self.path

    def exists(self) -> bool:
        """Return whether the table has been written, ignoring an uncommitted first overwrite."""
        if folders.exists(self.spark, self._slot(1)):
            return self._version() > 0
        return folders.exists(self.spark, self.path)

    def read(self, required: bool = False) -> DataFrame:
        """Read the table. If it doesn't exist, return an empty DataFrame, or raise if `required`.

        The result remains a readable, consistent snapshot through the next full overwrite.
        """
        if not self.exists():
            if required:
                raise FileNotFoundError(f"No such table: {self.path}")
            return create_local_relation(self.spark, [], self.schema)
        # Partition discovery defaults to one task per folder; one per core is enough.
        num_tasks = self.spark.sparkContext.defaultParallelism
        with _LISTING_LOCK, session_settings(
            self.spark, {_LISTING_PARALLELISM_KEY: num_tasks}
        ):
            return (
                self.spark.read.schema(self.schema)
                .parquet(self.folder)
                .select(*self.columns)
            )

    def partitions(self) -> list[date]:
        """Return the dates that have a partition folder, oldest first."""
        prefix = f"{self.partition_by}="
        names = folders.list_subfolders(self.spark, self.folder)
        return [
            date.fromisoformat(n.removeprefix(prefix))
            for n in names
            if n.startswith(prefix)
        ]

    def replace(self, df: DataFrame, catalog_name: str | None = None) -> None:
        """Atomically overwrite the table, registering it under `catalog_name` if given.

        `df` may be derived from the table's current contents.
        """
        version = self._version() + 1
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.save(self._slot(version))
        folders.write_text_file(
            self.spark, f"{self._slot(version)}/{_VERSION_MARKER_PREFIX}{version}", ""
        )
        if catalog_name:
            self._register(catalog_name)

    def forget_previous(self) -> None:
        """Purge the previous version's data from the inactive slot."""
        if version := self._version():
            empty_df = create_local_relation(self.spark, [], self.schema)
            empty_df.write.mode("overwrite").parquet(self._slot(version + 1))

    def append(self, df: DataFrame) -> None:
        """Append rows. Unlike the other writes, this is not idempotent."""
        # The default attempt ID would also commit task output left behind by a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": uuid4().int % 2**31}
        self._writer(df).mode("append").options(**attempt_options).save(self.folder)

    def add_missing(self, df: DataFrame) -> None:
        """Append missing rows so that each occurs in the table at least as often as in `df`."""
        with working_folder(self.spark) as temp_dir:
            df = materialize(df.select(*self.columns), temp_dir)
            if self.exists():
                date_filter = isin_dates(
                    self.partition_by, distinct_dates(df, self.partition_by)
                )
                df = df.exceptAll(self.read().filter(date_filter))
            self.append(df)

    def replace_partition(self, df: DataFrame, value: date | int) -> None:
        """Overwrite one partition without a shuffle, even if `df` is empty."""
        self._check_writable()
        data_columns = [name for name in self.columns if name != self.partition_by]
        folder = f"{self.folder}/{self.partition_by}={value}"
        df.select(*data_columns).write.mode("overwrite").parquet(folder)

    def replace_partitions(
        self, df: DataFrame, covering: Collection[date] = (), grouped: bool = False
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any others listed in `covering`.

        Set `grouped` to skip the shuffle when each task already holds only a few table partitions.
        """
        stale = set(covering).intersection(self.partitions()) if covering else set()
        if stale:
            stale -= distinct_dates(df, self.partition_by)
        # A new table has no data to preserve, so append to avoid moving each partition into place.
        writer = self._writer(df, grouped).mode(
            "overwrite" if self.exists() else "append"
        )
        writer.option("partitionOverwriteMode", "dynamic").save(self.folder)
        run_concurrently(
            self.spark, (partial(self.replace_partition, df.limit(0), d) for d in stale)
        )

    def group(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to reduce the number of files written to a partitioned table."""
        # Spark would coalesce a small input into one task, even if it writes thousands of files.
        many_small_files = not self.cluster_by and is_broadcastable(df)
        num_tasks_arg = (
            [self.spark.sparkContext.defaultParallelism] if many_small_files else []
        )
        # Range partitioning gives each task a few adjacent partitions, keeping the file count low.
        # `spark_partition_id` allows splitting a partition or cluster too large for one task.
        range_columns = [self.partition_by, *self.cluster_by]
        return df.repartitionByRange(
            *num_tasks_arg, *range_columns, F.spark_partition_id()
        )

    def _slot(self, version: int) -> str:
        return f"{self.path}/slot-{version % 2}"

    def _version(self) -> int:
        markers = folders.glob_files(
            self.spark, self.path, f"slot-{{0,1}}/{_VERSION_MARKER_PREFIX}*"
        )
        return max(
            (int(name.removeprefix(_VERSION_MARKER_PREFIX)) for name in markers),
            default=0,
        )

    def _register(self, name: str) -> None:
        """Register the current slot in the catalog as `name`.

        The entry is built under a staging name so that readers never see missing partitions.
        """
        staging_name = f"{name}_{uuid4().hex}"
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {staging_name} ({self.schema}) USING parquet {partition_clause} LOCATION :folder",
            {"folder": folders.qualify_path(self.spark, self.folder)},
        )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(staging_name)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")

    def _check_writable(self) -> None:
        """Raise if a journaled change is pending, as replaying it would undo any newer writes."""
        if not self.publishing_journal and folders.is_nonempty_file(
            self.spark, self.pending_note
        ):
            raise UnfinishedChangeError(
                f"First rerun the job that stopped changing {self.path}"
            )

    def _writer(self, df: DataFrame, grouped: bool = False) -> DataFrameWriter:
        self._check_writable()
        df = df.select(*self.columns)
        output_df = self._sorted(df) if grouped else self._laid_out(df)
        writer = output_df.write.format("parquet").option("compression", COMPACT_CODEC)
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return self._sorted(self.group(df)) if self.partition_by else df

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.partition_by, *self.cluster_by)
