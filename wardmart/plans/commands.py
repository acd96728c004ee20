"""The four nightly pipeline steps. Each writes a run log entry on success or failure."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.entities import ENTITIES, Entity
from wardmart.ingest.audit import STARTED, write_run_audit
from wardmart.ingest.landing import LandingResult, land_drop
from wardmart.ingest.load import RowCounts, load_drop
from wardmart.ingest.validation import (
    LOADED,
    InvalidDropError,
    ValidationResult,
    get_validation_result,
)
from wardmart.mart.publish import build_mart
from wardmart.operators.projection import union_all
from wardmart.sources import folders
from wardmart.sources.scratch import create_local_relation
from wardmart.sources.warehouse import Warehouse

LAND = "land"
VALIDATE = "validate"
LOAD = "load"
PUBLISH = "publish"
SUCCEEDED, FAILED = "succeeded", "failed"

_LOG_SCHEMA = (
    "run_date date, command string, attempt bigint, status string, items_in bigint, "
    "items_out bigint, started_at timestamp, ended_at timestamp, reason string"
)


def land(
    warehouse: Warehouse, source: str, run_date: date, archive: bool = False
) -> LandingResult:
    """Run `land_drop` and log the eligible and landed file counts."""
    with _log_attempt(warehouse, run_date, LAND) as entry:
        result = land_drop(warehouse, source, run_date, archive)
        entry.items_in, entry.items_out = result.total, result.success
    return result


def validate(
    warehouse: Warehouse, run_date: date, strict: bool = False
) -> ValidationResult:
    """Validate a drop, log the eligible and passing file counts, and raise if it is invalid."""
    with _log_attempt(warehouse, run_date, VALIDATE) as entry:
        validation = get_validation_result(warehouse, run_date, strict)
        entry.items_in = validation.file_count
        entry.items_out = validation.file_count - len(validation.failures)
        if not validation.passed:
            raise InvalidDropError(validation)
    return validation


def load(warehouse: Warehouse, run_date: date, **options) -> dict[Entity, RowCounts]:
    """Run `load_drop` and log the number of records read and loaded."""
    with _log_attempt(warehouse, run_date, LOAD) as entry:
        counts = load_drop(warehouse, run_date, **options)
        entry.items_in = sum(count.read for count in counts.values())
        entry.items_out = sum(count.loaded for count in counts.values())
    return counts


def load_alone(warehouse: Warehouse, run_date: date) -> None:
    """Run `load` as a standalone step, writing the audit rows that a nightly run would."""
    validation = get_validation_result(warehouse, run_date)
    can_start = validation.file_count and not validation.missing_files
    write_run_audit(
        warehouse, replace(validation, status=STARTED) if can_start else validation, {}
    )
    write_run_audit(
        warehouse, replace(validation, status=LOADED), load(warehouse, run_date)
    )


def publish(warehouse: Warehouse, run_date: date, database: str | None = None) -> None:
    """Run `build_mart` on the staging tables and log the staging and model row counts."""
    with _log_attempt(warehouse, run_date, PUBLISH) as entry:
        build_mart(warehouse, database=database)
        stored_rows = union_all(
            warehouse.spark.read.schema("run_date date")
            .option("recursiveFileLookup", True)
            .parquet(*(get_table(entity).folder for entity in ENTITIES))
            .select(F.lit(get_table == warehouse.model).alias("modelled"))
            for get_table in (warehouse.staging, warehouse.model)
        )
        counts = stored_rows.selectExpr("count_if(NOT modelled)", "count_if(modelled)")
        entry.items_in, entry.items_out = counts.first()


def run_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per command attempt, with its counts, timestamps and any failure reason."""
    spark = warehouse.spark
    folder = warehouse.run_log_folder
    if not folders.exists(spark, folder):
        return create_local_relation(spark, [], _LOG_SCHEMA)
    return spark.read.json(folder, _LOG_SCHEMA, recursiveFileLookup=True)


def get_run_progress(warehouse: Warehouse) -> DataFrame:
    """Return each loaded run date and whether it has been `published` since its latest load."""

    def last_ended_at(command: str):
        return F.max(F.when(F.col("command") == command, F.col("ended_at")))

    return (
        run_log(warehouse)
        .filter(F.col("status") == SUCCEEDED)
        .groupBy("run_date")
        .agg(
            last_ended_at(LOAD).alias("loaded_at"),
            last_ended_at(PUBLISH).alias("published_at"),
        )
        .filter("loaded_at IS NOT NULL")
        .selectExpr(
            "run_date", "loaded_at", "(published_at >= loaded_at) IS TRUE AS published"
        )
    )


@dataclass
class _LogEntry:
    run_date: date
    command: str
    started_at: datetime
    status: str = FAILED
    items_in: int = 0
    items_out: int = 0
    reason: str | None = None


@contextmanager
def _log_attempt(
    warehouse: Warehouse, run_date: date, command: str
) -> Iterator[_LogEntry]:
    """Log an attempt to its own JSON file, which can be written even when Spark tasks can't run."""
    entry = _LogEntry(run_date, command, datetime.now(UTC))
    try:
        yield entry
        entry.status = SUCCEEDED
    except BaseException as error:
        entry.reason = f"{type(error).__name__}: {error}"
        raise
    finally:
        folder = f"{warehouse.run_log_folder}/{run_date}"
        attempt = 1 + len(
            folders.glob_files(warehouse.spark, folder, f"{command}-*.json")
        )
        fields = asdict(entry) | {"attempt": attempt, "ended_at": datetime.now(UTC)}
        text = json.dumps(fields, default=lambda value: value.isoformat())
        folders.write_text_file(
            warehouse.spark, f"{folder}/{command}-{attempt}.json", text, new=True
        )
