"""Write the records of landed drops to the record history, which the reports read from."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row

from wardmart.entities import ENTITIES, Entity
from wardmart.functions.dates import isin_dates
from wardmart.ingest.records import FILE_COLUMNS, read_all_records
from wardmart.ingest.validation import select_accepted_files
from wardmart.session import run_concurrently
from wardmart.sources.scratch import materialize, create_local_relation, working_folder
from wardmart.sources.tables import Table
from wardmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def corrupt_input(warehouse: Warehouse) -> Table:
    """Return the table of corrupt line counts per JSON file. A whole-file parse failure counts as 1."""
    schema = "run_date date, file_path string, entity string, corrupt bigint"
    return warehouse.table("corrupt_input", schema, "run_date")


def file_drops(
    warehouse: Warehouse, first: date = date.min, last: date = date.max
) -> list[date]:
    """Add the valid drops landed from `first` to `last` to the record history.

    Every CSV and JSON record is stored raw, overwriting the partition for its run date. Corrupt
    JSON yields no record; it is logged and counted in `corrupt_input`. Returns the run dates
    that were written.
    """
    drops = warehouse.drops(warehouse.landed_dates(first, last))
    files_df = select_accepted_files(drops)
    run_dates = {file.run_date for file in files_df.collect()}

    def write_entity_records(entity: Entity) -> list[Row]:
        with working_folder(warehouse.spark) as work_dir:
            records_df = materialize(
                read_all_records(drops, files_df, entity), work_dir
            )
            warehouse.records(entity).replace_partitions(
                records_df.filter("NOT corrupt"), run_dates
            )
            return records_df.filter("corrupt").groupBy(*FILE_COLUMNS).count().collect()

    corrupt_by_entity = run_concurrently(
        warehouse.spark, (partial(write_entity_records, e) for e in ENTITIES)
    )
    corrupt_files = [
        file for entity_files in corrupt_by_entity for file in entity_files
    ]
    table = corrupt_input(warehouse)
    for run_date, file_path, _, count in corrupt_files:
        log.warning("%s of %s is corrupt in %d places", file_path, run_date, count)
    table.replace_partitions(
        create_local_relation(warehouse.spark, corrupt_files, table.schema), run_dates
    )
    return sorted(run_dates)


def scan_run_date(warehouse: Warehouse, entity: Entity, run_date: date) -> DataFrame:
    """Read an entity's raw records for one run date, pruning all other partitions."""
    return warehouse.records(entity).read().filter(isin_dates("run_date", [run_date]))
