"""Backfill admission history from landed drops, since a full refresh doesn't retain history."""

from datetime import date

from pyspark.sql import functions as F

from wardmart.cleansing.admissions import (
    CORRUPT,
    accepted,
    require_admission_id,
    screened_once,
)
from wardmart.entities import ADMISSIONS, STAY_SCHEMA
from wardmart.functions.dates import truncate_to_month
from wardmart.ingest.records import read_all_records
from wardmart.ingest.validation import select_accepted_files
from wardmart.mart.models import current_stays
from wardmart.sources.tables import Table
from wardmart.sources.warehouse import Warehouse


def admission_history(warehouse: Warehouse) -> Table:
    """Return the table of latest admission versions, with first/last run dates and drop counts."""
    audit_schema = "run_date date, first_run_date date, drop_count bigint"
    schema = f"{STAY_SCHEMA}, {audit_schema}, admission_month date"
    return warehouse.table("backfill/admissions", schema, "admission_month")


def set_aside(warehouse: Warehouse) -> Table:
    """Return the last backfill's quarantine table of corrupt, invalid and missing-id records."""
    schema = f"{ADMISSIONS.raw_schema}, file_path string, reject_reason string"
    return warehouse.table("backfill/set_aside", schema)


def backfill_admissions(
    warehouse: Warehouse, first: date = date.min, last: date = date.max
) -> None:
    """Rebuild the history and quarantine tables from valid drops landed from `first` to `last`.

    Defaults to all dates. Unlike a nightly load, this reads every admissions file in a drop, both
    CSV and JSON.
    """
    drops = warehouse.drops(warehouse.landed_dates(first, last))
    with screened_once(
        read_all_records(drops, select_accepted_files(drops), ADMISSIONS)
    ) as validated:
        records = require_admission_id(validated).withColumn(
            "reject_reason",
            F.when(F.col("corrupt"), CORRUPT).otherwise(F.col("reject_reason")),
        )
        set_aside(warehouse).replace(records.filter("reject_reason IS NOT NULL"))
        # collect_set is bounded to one date per drop, regardless of how many duplicates an id has.
        drop_count = F.size(F.collect_set("run_date")).cast("bigint")
        stays = current_stays(accepted(records), drop_count=drop_count)
        stays_with_month = stays.withColumn(
            "admission_month", truncate_to_month("admission_date")
        )
        admission_history(warehouse).replace(stays_with_month)
