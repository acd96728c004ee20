"""Process a backlog of landed drops and resume interrupted runs."""

import logging
from datetime import date

from wardmart.ingest.audit import get_loaded_run_dates, write_run_audit
from wardmart.ingest.load import BeforeWriteHook, log_write
from wardmart.ingest.validation import LOADED, get_validation_results
from wardmart.operators.projection import distinct_dates
from wardmart.plans import commands
from wardmart.plans.nightly import run_nightly_checks, quality_history
from wardmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def catch_up(
    warehouse: Warehouse,
    before_write: BeforeWriteHook = log_write,
    database: str | None = None,
) -> list[date]:
    """Load all pending landed drops, oldest first, and return the loaded run dates.

    A run is complete once its audit rows are written. All its other writes are idempotent
    overwrites, so an interrupted run can simply be retried. Invalid and incomplete drops are
    skipped, then revalidated on the next call in case they have been fixed. A late-arriving drop
    doesn't overwrite newer data in the staging tables. Finally, the mart is rebuilt and its
    quality checks are run if it is behind the latest loaded run date.
    """
    completed_dates = get_loaded_run_dates(warehouse)
    latest_completed = max(completed_dates, default=date.min)
    backlog = [
        run_date
        for run_date in warehouse.landed_dates()
        if run_date not in completed_dates
    ]
    loaded_dates = []
    for validation in get_validation_results(warehouse.drops(backlog)):
        run_date, counts = validation.run_date, {}
        if validation.status == LOADED:
            options = {
                "superseded": run_date < latest_completed,
                "before_write": before_write,
            }
            counts = commands.load(warehouse, run_date, **options)
            loaded_dates.append(run_date)
        else:
            log.warning("%s", validation)
        write_run_audit(warehouse, validation, counts)
    if latest_date := max([*completed_dates, *loaded_dates], default=None):
        published_runs = commands.get_run_progress(warehouse).filter("published")
        is_mart_stale = latest_date not in distinct_dates(published_runs, "run_date")
        if is_mart_stale:
            commands.publish(warehouse, latest_date, database)
        if is_mart_stale or latest_date not in quality_history(warehouse).partitions():
            run_nightly_checks(warehouse, latest_date)
    return loaded_dates
