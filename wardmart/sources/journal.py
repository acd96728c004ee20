"""Crash-safe rewrites of table partitions whose new rows are derived from their current rows."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from wardmart.operators.projection import distinct_dates, union_all
from wardmart.operators.sizing import estimate_task_count
from wardmart.sources import folders
from wardmart.sources.scratch import COMPACT_CODEC, create_local_relation
from wardmart.sources.tables import Table

# Compaction threshold in files per partition. Each rewrite can add a small file to a partition.
FRAGMENTS = 4


class PartitionEditor:
    """Writes each change in full to a write-ahead journal before overwriting its source partitions.

    If a job fails during the overwrite, the table's next editor first replays the journal.
    Until then the table rejects other writes. Assumes a single writer at a time.
    """

    def __init__(self, table: Table):
        self._table, self._spark = table, table.spark
        self._journal = f"{table.path}.journal/change"
        # In addition to the data rows, the journal holds one marker row per affected partition.
        self._schema = f"{table.schema}, names_partition boolean"
        if folders.is_nonempty_file(self._spark, table.pending_note):
            self._publish()

    def rewrite(
        self,
        partitions: Collection[date],
        df: DataFrame,
        unchanged_df: DataFrame | None = None,
    ) -> None:
        """Overwrite `partitions` with `df` and `unchanged_df`; some partitions may end up empty.

        `unchanged_df` is read directly from the table's files and is copied without a shuffle,
        unless the partitions need compaction.
        """
        if not partitions:
            return
        if not self._table.exists():
            self._table.replace(df)
            return
        schema = f"{self._table.partition_by} date, names_partition boolean"
        markers_df = create_local_relation(
            self._spark, [(day, True) for day in partitions], schema
        )
        self._save(
            union_all(
                [self._grouped(partitions, df, unchanged_df), markers_df.coalesce(1)]
            )
        )
        folders.write_text_file(
            self._spark, self._table.pending_note, "saved, not yet published"
        )
        self._publish()

    def forget_last_change(self) -> None:
        """Truncate the journal, which otherwise retains a copy of the last rows written."""
        if folders.exists(self._spark, self._journal):
            self._save(create_local_relation(self._spark, [], self._schema))

    def _grouped(
        self,
        partitions: Collection[date],
        df: DataFrame,
        unchanged_df: DataFrame | None,
    ) -> DataFrame:
        table = self._table
        df = df.select(*self._table.columns)
        if unchanged_df is None:
            return table.group(df)
        unchanged_df = unchanged_df.select(*table.columns)
        partition_dirs = {f"{table.partition_by}={day}" for day in partitions}
        num_files = sum(
            file.split("/")[-2] in partition_dirs for file in unchanged_df.inputFiles()
        )
        # Even freshly compacted data has one extra file per task.
        num_tasks = max(
            estimate_task_count(unchanged_df),
            self._spark.sparkContext.defaultParallelism,
        )
        if num_files > FRAGMENTS * len(partitions) + num_tasks:
            return table.group(df.union(unchanged_df))
        return table.group(df).union(unchanged_df)

    def _save(self, journal_df: DataFrame) -> None:
        journal_df.write.mode("overwrite").parquet(
            self._journal, compression=COMPACT_CODEC
        )

    def _publish(self) -> None:
        journal_df = self._spark.read.schema(self._schema).parquet(self._journal)
        partitions = distinct_dates(
            journal_df.filter("names_partition"), self._table.partition_by
        )
        table = replace(self._table, publishing_journal=True)
        data_df = journal_df.filter("names_partition IS NULL")
        table.replace_partitions(data_df, covering=partitions, grouped=True)
        folders.write_text_file(self._spark, self._table.pending_note, "")
