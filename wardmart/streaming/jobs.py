"""Shared sources, sinks and execution helpers for the streaming jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardmart.entities import ADMISSIONS
from wardmart.session import session_settings
from wardmart.sources import folders
from wardmart.sources.tables import Table

MAX_TOTALS_PARTITIONS = 64

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query, with a `result` callable that reads its output.

    The checkpoint is stored next to `table`. The `settings` apply only to this query.
    """

    writer: DataStreamWriter
    table: Table
    result: Callable[[], DataFrame]
    settings: Mapping[str, str | int] = field(default_factory=dict)

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query in the background, using `every` as the trigger interval."""
        return self._start(processingTime=every)

    def run_available(self) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", f"{self.table.path}.progress")
        # A query copies the session configuration at startup.
        with session_settings(self.table.spark, self.settings):
            return writer.trigger(**trigger).start()


def rocksdb_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that use the RocksDB state store unless a provider is already configured."""
    return {
        _STATE_STORE_PROVIDER_KEY: spark.conf.get(
            _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        )
    }


def read_file_stream(
    spark: SparkSession, folder: str, kind: str, schema: str, **options
) -> DataFrame:
    """Stream files of format `kind` from `folder` recursively, regardless of file age."""
    folders.make_folder(spark, folder)
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.load(folder, kind, schema, **options)


def read_raw_admissions_stream(
    spark: SparkSession, input_dir: str, **options
) -> DataFrame:
    """Stream raw admissions from the Parquet files that arrive under `input_dir`."""
    return read_file_stream(
        spark, input_dir, "parquet", ADMISSIONS.raw_schema, **options
    )


def overwrite_each_batch(
    agg_df: DataFrame,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """After each micro-batch, apply `transform` to the streaming aggregate and overwrite `table`.

    Intended for aggregates whose group count grows with the date range, not the record count.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.replace(transform(batch_df))

    writer = agg_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    # Each state partition writes files in every batch, and this small state needs few partitions.
    num_partitions = min(
        table.spark.sparkContext.defaultParallelism, MAX_TOTALS_PARTITIONS
    )
    return StreamJob(
        writer, table, table.read, {"spark.sql.shuffle.partitions": num_partitions}
    )
