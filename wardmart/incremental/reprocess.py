"""Reprocess dead-letter records with more lenient date parsing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import (
    accepted,
    rejected,
    validate_admissions,
    stamp_ingested_at,
)
from wardmart.entities import ADMISSIONS
from wardmart.functions.dates import (
    LENIENT_FORMATS,
    STANDARD_FORMATS,
    DateFormat,
    isin_dates,
)
from wardmart.operators.projection import distinct_dates
from wardmart.sources.journal import PartitionEditor
from wardmart.sources.scratch import materialize, working_folder
from wardmart.sources.tables import Table
from wardmart.sources.warehouse import Warehouse


def repaired_admissions(warehouse: Warehouse) -> Table:
    """Return the typed table of dead letters recovered by a replay, with their original run dates."""
    return warehouse.table("repaired_admissions", ADMISSIONS.typed_schema)


def reprocess_dead_letters(
    warehouse: Warehouse, extra_formats: Sequence[DateFormat] = LENIENT_FORMATS
) -> None:
    """Move dead letters whose dates parse with `extra_formats` to `repaired_admissions`.

    That table persists across nightly refreshes, and any of its rows missing from the admissions
    staging table are added there. Both writes skip existing rows, and the dead letters are
    deleted last, so an interruption, repeated replay or reload of a run date never loses or
    duplicates a row.
    """
    editor = PartitionEditor(warehouse.dead_letters)
    repaired_table = repaired_admissions(warehouse)
    dead_letters_df = validate_admissions(
        warehouse.dead_letters.read(), (*STANDARD_FORMATS, *extra_formats)
    )
    with working_folder(warehouse.spark) as work_dir:
        validated_df = materialize(dead_letters_df.hint("rebalance"), work_dir)
        run_dates = distinct_dates(accepted(validated_df), "run_date")
        run_date_filter = isin_dates("run_date", run_dates)
        existing_df = repaired_table.read().filter(run_date_filter).drop("ingested_at")
        repaired_table.append(
            stamp_ingested_at(accepted(validated_df).exceptAll(existing_df))
        )
        _load_missing_rows(repaired_table.read(), warehouse.staging(ADMISSIONS))
        editor.rewrite(run_dates, rejected(validated_df).filter(run_date_filter))


def _load_missing_rows(repaired_df: DataFrame, staging_table: Table) -> None:
    """Add repaired rows missing from staging, identifying each replay's rows by their shared `ingested_at`."""
    replay_micros = (
        repaired_df.select(F.unix_micros("ingested_at")).distinct().collect()
    )
    replay_timestamps = [
        F.timestamp_micros(F.lit(micros)) for (micros,) in replay_micros
    ]
    write = staging_table.append if staging_table.exists() else staging_table.replace
    write(
        repaired_df.exceptAll(
            staging_table.read().filter(F.col("ingested_at").isin(replay_timestamps))
        )
    )
