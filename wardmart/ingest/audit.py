"""Load audit trail: status, file count and row counts for each run date and entity."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import validate_admissions
from wardmart.entities import ADMISSIONS, ENTITIES, MASTERS, Entity
from wardmart.functions.dates import isin_dates
from wardmart.ingest.load import RowCounts
from wardmart.ingest.records import read_csv_lines, read_csv_records
from wardmart.ingest.validation import (
    LOADED,
    DropSource,
    ValidationResult,
    classify_files,
    get_validation_results,
)
from wardmart.operators.projection import distinct_dates, union_all
from wardmart.sources.scratch import create_local_relation
from wardmart.sources.warehouse import Warehouse

# Status of a run that is still in progress or was interrupted.
STARTED = "started"


def _build_audit_rows(
    result: ValidationResult, counts: Mapping[Entity, RowCounts]
) -> list[tuple]:
    rows = []
    for entity in ENTITIES:
        file_count = result.entity_files.get(entity.name, 0)
        row_counts = counts.get(entity, RowCounts())
        run_fields = (result.run_date, entity.name, result.status)
        rows.append(
            (
                *run_fields,
                file_count,
                row_counts.read,
                row_counts.loaded,
                row_counts.rejected,
            )
        )
    return rows


def write_run_audit(
    warehouse: Warehouse, result: ValidationResult, counts: Mapping[Entity, RowCounts]
) -> None:
    """Overwrite the run date's audit rows. The status "loaded" marks the run as complete."""
    table = warehouse.load_audit
    audit_df = create_local_relation(
        warehouse.spark, _build_audit_rows(result, counts), table.schema
    )
    # Coalesce to a single file so that all five rows become visible atomically.
    table.replace_partition(audit_df.coalesce(1), result.run_date)


def get_loaded_run_dates(warehouse: Warehouse) -> set[date]:
    """Return the run dates whose load completed."""
    return distinct_dates(
        warehouse.load_audit.read().filter(F.col("status") == LOADED), "run_date"
    )


def select_main_files(drops: DropSource, run_dates: list[date]) -> DataFrame:
    """Return the classified main files that a load reads for the given run dates."""
    is_main_file = F.col("file_path").isin([entity.main_file for entity in ENTITIES])
    return classify_files(drops).filter(
        is_main_file & isin_dates("run_date", run_dates)
    )


def audit_drops(warehouse: Warehouse, drops: DropSource) -> None:
    """Rebuild the audit rows for past run dates from their drops, without reloading them."""
    results = get_validation_results(drops)
    files_df = select_main_files(
        drops, [result.run_date for result in results if result.status == LOADED]
    )
    admissions_df = validate_admissions(read_csv_records(drops, files_df, [ADMISSIONS]))
    count_rows = (
        union_all([admissions_df, read_csv_lines(drops, files_df, MASTERS)])
        .groupBy("run_date", "entity")
        .agg(F.count_if(F.isnull("reject_reason")), F.count("reject_reason"))
        .collect()
    )
    entities_by_name = {entity.name: entity for entity in ENTITIES}
    counts = {result.run_date: {} for result in results}
    for run_date, entity_name, loaded_count, rejected_count in count_rows:
        counts[run_date][entities_by_name[entity_name]] = RowCounts(
            loaded_count, rejected_count
        )
    rows = [
        row
        for result in results
        for row in _build_audit_rows(result, counts[result.run_date])
    ]
    table = warehouse.load_audit
    table.replace_partitions(create_local_relation(warehouse.spark, rows, table.schema))
