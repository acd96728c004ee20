"""Streaming ingestion of admissions, processing each file or record exactly once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import (
    accepted,
    clean_admissions,
    rejected,
    screened_once,
    stamp_ingested_at,
)
from wardmart.entities import ADMISSIONS, STAY_COLUMNS, STAY_SCHEMA
from wardmart.ingest.records import read_csv_records
from wardmart.ingest.validation import inspect_files
from wardmart.operators.projection import distinct_dates
from wardmart.session import run_concurrently
from wardmart.sources.scratch import create_local_relation
from wardmart.sources.tables import Table
from wardmart.sources.warehouse import Warehouse
from wardmart.streaming.jobs import StreamJob, rocksdb_state_settings, read_file_stream

_LINEAGE_COLUMNS = ("run_date", "file_path")
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def distinct_admissions(warehouse: Warehouse, raw_stream: DataFrame) -> StreamJob:
    """Clean, deduplicate and append admissions, however late a duplicate arrives.

    The state store holds every record seen, so it is kept on disk rather than on the heap.
    """
    table = warehouse.table("live/distinct_admissions", STAY_SCHEMA)
    deduplicated_df = (
        clean_admissions(raw_stream).select(*STAY_COLUMNS).dropDuplicates()
    )
    writer = deduplicated_df.writeStream.format("parquet").option("path", table.path)
    return StreamJob(writer, table, table.read, rocksdb_state_settings(warehouse.spark))


def checked_files(warehouse: Warehouse) -> Table:
    """Return the table of admission files `ingest_drops` has processed, with validation status."""
    schema = "run_date date, file_path string, status string, missing_columns string"
    return warehouse.batch_log("live/admission_files", schema)


def stream_dead_letters(warehouse: Warehouse) -> Table:
    """Return the dead-letter table of records rejected by `ingest_drops`."""
    schema = f"{warehouse.dead_letters.schema}, file_path string"
    return warehouse.batch_log("live/dead_letters", schema)


def ingest_drops(warehouse: Warehouse) -> StreamJob:
    """Load each admissions CSV file that lands in the raw folder and passes header validation.

    The stream only detects which drops have new files. These are then split across tasks as in
    the nightly load, and all output is partitioned by batch ID. A rejected file is loaded once
    it is redelivered with a valid header.
    """
    spark = warehouse.spark
    table = warehouse.batch_log(
        "live/admissions", f"{ADMISSIONS.typed_schema}, file_path string"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        drops = warehouse.drops(distinct_dates(batch_df.dropna(), "run_date"))
        processed_df = (
            checked_files(warehouse).read().filter(F.col("batch_id") < batch_id)
        )
        inspected_df = (
            inspect_files(drops)
            .filter(F.col("entity") == ADMISSIONS.name)
            .drop("header")
        )
        unprocessed_df = inspected_df.join(
            processed_df, [*_LINEAGE_COLUMNS, "status"], "anti"
        )
        files_df = create_local_relation(
            spark, unprocessed_df.collect(), unprocessed_df.schema.toDDL()
        )
        records_df = read_csv_records(
            drops, files_df.filter("status = 'OK'"), [ADMISSIONS]
        )
        with screened_once(records_df) as validated_df:
            outputs = [
                (table, stamp_ingested_at(accepted(validated_df, _LINEAGE_COLUMNS))),
                (
                    stream_dead_letters(warehouse),
                    rejected(validated_df, _LINEAGE_COLUMNS),
                ),
                (checked_files(warehouse), files_df.coalesce(1)),
            ]
            writes = (
                partial(sink.replace_partition, df, batch_id) for sink, df in outputs
            )
            run_concurrently(spark, writes)

    listing_df = read_file_stream(
        spark, warehouse.raw_folder, "binaryFile", _LISTING_SCHEMA
    )
    run_dates_df = listing_df.selectExpr(
        "try_cast(split_part(path, '/', -2) AS date) AS run_date"
    )
    return StreamJob(
        run_dates_df.writeStream.foreachBatch(process_batch), table, table.read
    )
