"""Load one landed drop into the five typed staging tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import (
    accepted,
    rejected,
    screened_once,
    stamp_ingested_at,
)
from wardmart.cleansing.masters import clean_master
from wardmart.entities import ADMISSIONS, ENTITIES, Entity
from wardmart.ingest.records import read_csv_records
from wardmart.ingest.validation import classify_files
from wardmart.session import run_concurrently
from wardmart.sources.tables import Table
from wardmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BeforeWriteHook = Callable[[date, Table], None]


def log_write(run_date: date, table: Table) -> None:
    log.debug("Writing the drop of %s to %s", run_date, table.path)


@dataclass(frozen=True)
class RowCounts:
    """Loaded and rejected row counts for one entity's main file."""

    loaded: int = 0
    rejected: int = 0

    @property
    def read(self) -> int:
        return self.loaded + self.rejected


def load_drop(
    warehouse: Warehouse,
    run_date: date,
    ingested_at: datetime | None = None,
    superseded: bool = False,
    before_write: BeforeWriteHook = log_write,
) -> dict[Entity, RowCounts]:
    """Overwrite the staging tables with the five main CSV files landed for `run_date`.

    Invalid admissions overwrite that date's dead-letter partition. For a `superseded` drop (one
    older than the staged data), rows are counted and dead letters written, but staging is left
    unchanged. `before_write` is called before each table write and can abort the load by raising.
    Raises FileNotFoundError, before writing anything, if one of the five files is missing.
    """
    drops = warehouse.drops([run_date])
    files_df = classify_files(drops)
    landed_paths = {file.file_path for file in files_df.collect()}
    if missing := [
        entity.main_file for entity in ENTITIES if entity.main_file not in landed_paths
    ]:
        raise FileNotFoundError(f"The drop of {run_date} lacks {', '.join(missing)}")

    def read_main_file(entity: Entity) -> DataFrame:
        return read_csv_records(
            drops, files_df.filter(F.col("file_path") == entity.main_file), [entity]
        )

    def write_staging(entity: Entity, cleaned_df: DataFrame) -> int:
        if superseded:
            return cleaned_df.count()
        table = warehouse.staging(entity)
        before_write(run_date, table)
        return _write_and_count(table.replace, cleaned_df)

    def write_dead_letters(rejected_df: DataFrame) -> int:
        before_write(run_date, warehouse.dead_letters)
        write = partial(warehouse.dead_letters.replace_partition, value=run_date)
        return _write_and_count(write, rejected_df)

    def load_entity(entity: Entity) -> RowCounts:
        if entity != ADMISSIONS:
            return RowCounts(
                write_staging(entity, clean_master(entity, read_main_file(entity)))
            )
        with screened_once(read_main_file(entity)) as validated_df:
            valid_df = stamp_ingested_at(accepted(validated_df), ingested_at)
            writes = [
                partial(write_staging, entity, valid_df),
                partial(write_dead_letters, rejected(validated_df)),
            ]
            valid_count, rejected_count = run_concurrently(warehouse.spark, writes)
        log.info(
            "The drop of %s has %d valid and %d rejected admissions",
            run_date,
            valid_count,
            rejected_count,
        )
        return RowCounts(valid_count, rejected_count)

    counts = run_concurrently(
        warehouse.spark, (partial(load_entity, entity) for entity in ENTITIES)
    )
    return dict(zip(ENTITIES, counts, strict=True))


def _write_and_count(write: Callable[[DataFrame], None], df: DataFrame) -> int:
    """Write `df` and return its row count, using an Observation to avoid a separate count job."""
    observation = Observation()
    write(df.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]
