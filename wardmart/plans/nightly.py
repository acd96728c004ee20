"""End-to-end nightly pipeline."""

import logging
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Row

from wardmart.entities import Entity
from wardmart.ingest.audit import STARTED, write_run_audit
from wardmart.ingest.landing import LandingResult
from wardmart.ingest.load import RowCounts
from wardmart.ingest.validation import LOADED, InvalidDropError, ValidationResult
from wardmart.plans import commands
from wardmart.quality.suite import REPORT_SCHEMA, run_checks
from wardmart.sources.scratch import create_local_relation
from wardmart.sources.tables import Table
from wardmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlyRunResult:
    """Result of a nightly run. Row counts and checks are empty unless the drop was loaded."""

    landing: LandingResult
    verdict: ValidationResult
    row_counts: dict[Entity, RowCounts] = field(default_factory=dict)
    checks: list[Row] = field(default_factory=list)


def quality_history(warehouse: Warehouse) -> Table:
    """Return the table of quality check results for each loaded run date."""
    return warehouse.table(
        "quality_history", f"run_date date, {REPORT_SCHEMA}", "run_date"
    )


def run_nightly_pipeline(
    warehouse: Warehouse,
    source: str,
    run_date: date,
    archive: bool = False,
    database: str | None = None,
    strict: bool = False,
) -> NightlyRunResult:
    """Land, validate and load the drop in `source`, then rebuild and check the star schema.

    A drop that is invalid or lacks a main file is recorded in the audit trail and changes no
    other table. A valid drop triggers a full refresh of the mart, which is also published to
    `database` if given. Failed quality checks are reported but remove no data. A run date is
    safe to rerun. Every step, including a failed landing, writes an entry to the run log.
    `archive` is passed to the landing step and `strict` to the validation step.
    """
    landing = commands.land(warehouse, source, run_date, archive)
    try:
        validation = commands.validate(warehouse, run_date, strict)
    except InvalidDropError as error:
        validation = error.verdict
    if validation.status != LOADED:
        log.warning("%s", validation)
        write_run_audit(warehouse, validation, {})
        return NightlyRunResult(landing, validation)

    write_run_audit(warehouse, replace(validation, status=STARTED), {})
    row_counts = commands.load(warehouse, run_date)
    commands.publish(warehouse, run_date, database)
    check_results = run_nightly_checks(warehouse, run_date)
    write_run_audit(warehouse, validation, row_counts)
    return NightlyRunResult(landing, validation, row_counts, check_results)


def run_nightly_checks(warehouse: Warehouse, run_date: date) -> list[Row]:
    """Run the mart's quality checks and overwrite the `run_date` partition of their history."""
    check_results = run_checks(warehouse)
    results_df = create_local_relation(warehouse.spark, check_results, REPORT_SCHEMA)
    quality_history(warehouse).replace_partition(results_df.coalesce(1), run_date)
    return check_results
