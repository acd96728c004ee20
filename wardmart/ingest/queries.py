"""Ingestion jobs for the drops stored as tables in `data_dir`. File-based jobs use an unpacked copy."""

from collections.abc import Callable
from dataclasses import astuple
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmart.entities import ENTITIES, Entity
from wardmart.ingest import audit, changes, filing, landing, load, records, validation
from wardmart.operators.projection import union_all
from wardmart.session import run_concurrently
from wardmart.sources.drop_folder import DropFolder, list_run_dates
from wardmart.sources.drop_tables import DropTables
from wardmart.sources.scratch import create_local_relation, working_folder
from wardmart.sources.warehouse import Warehouse

_LANDING_SCHEMA = "run_date date, total bigint, success bigint, failed bigint, archived bigint, ignored bigint"


def _unpack_drops(
    spark: SparkSession, data_dir: str, path_pattern: str = "%"
) -> DropFolder:
    tables = DropTables(spark, data_dir)
    matching_files_df = tables.files.filter(F.col("file_path").like(path_pattern))
    return DropFolder(spark, tables.unpack(matching_files_df))


def _union_entities(read_entity: Callable[[Entity], DataFrame]) -> DataFrame:
    return union_all(
        read_entity(e).select(F.lit(e.name).alias("entity"), "*") for e in ENTITIES
    )


def land_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and archive every drop, and return its file counts and landed data volume."""
    warehouse = Warehouse.temporary(spark)
    land_and_archive = partial(landing.land_drop, warehouse, archive=True)
    with working_folder(spark) as source_dir:
        run_dates = list_run_dates(
            spark, DropTables(spark, data_dir).unpack(root=source_dir)
        )
        results = run_concurrently(
            spark,
            (partial(land_and_archive, f"{source_dir}/{d}", d) for d in run_dates),
        )
    results_df = create_local_relation(
        spark, [astuple(result) for result in results], _LANDING_SCHEMA
    )
    return results_df.join(
        landing.measure_landed_volume(warehouse), "run_date", "left"
    ).fillna(0)


def check_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data file's entity and whether its CSV header has the required columns."""
    return validation.check_headers(_unpack_drops(spark, data_dir))


def validate_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drop's file counts by header check status, and whether it passed validation."""
    return validation.summarize_drops(_unpack_drops(spark, data_dir)).select(
        "run_date", "file_count", "ok_files", "failed_files", "skipped_files", "passed"
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records from all CSV files that belong to an entity."""
    drops = _unpack_drops(spark, data_dir, "%.csv")
    return records.read_csv_records(drops, validation.classify_files(drops))


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records from all JSON and JSON Lines files that belong to an entity."""
    drops = _unpack_drops(spark, data_dir, "%.json%")
    return records.read_json_records(drops, validation.classify_files(drops))


def load_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest loadable drop and return the union of the five staging tables."""
    drops = DropTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    if run_dates := validation.get_loadable_dates(drops):
        drops.unpack(
            audit.select_main_files(drops, run_dates[-1:]), warehouse.raw_folder
        )
        load.load_drop(warehouse, run_dates[-1])
    return _union_entities(lambda entity: warehouse.staging(entity).read()).drop(
        "run_date", "ingested_at"
    )


def scan_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all valid drops to the record history and return the latest run date's records."""
    warehouse = Warehouse.temporary(spark)
    DropTables(spark, data_dir).unpack(root=warehouse.raw_folder)
    latest_run_date = max(filing.file_drops(warehouse), default=date.min)
    latest_df = _union_entities(
        lambda entity: filing.scan_run_date(warehouse, entity, latest_run_date)
    )
    return latest_df.select(*latest_df.drop("run_date").columns, "run_date")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail for all drops: status, file and row counts per run date and entity."""
    warehouse = Warehouse.temporary(spark)
    audit.audit_drops(warehouse, DropTables(spark, data_dir))
    return warehouse.load_audit.read()


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return header columns that pass validation but would be ignored or load into the wrong field."""
    return changes.header_drift(DropTables(spark, data_dir))


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admissions that each full refresh adds, removes or changes."""
    return changes.refresh_diff(DropTables(spark, data_dir))
