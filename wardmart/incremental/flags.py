"""Add admissions to the fact table incrementally and recompute the affected readmission flags."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import stamp_ingested_at
from wardmart.entities import STAY_COLUMNS
from wardmart.functions.dates import (
    isin_dates,
    truncate_to_month,
    get_months_in_offset_range,
)
from wardmart.mart.models import READMISSION_DAYS, STAY_TIEBREAKERS, fact_admissions
from wardmart.operators.projection import distinct_dates, union_all
from wardmart.sources.journal import PartitionEditor
from wardmart.sources.scratch import materialize, working_folder
from wardmart.sources.warehouse import Warehouse


def refresh_readmission_flags(
    warehouse: Warehouse, admissions_df: DataFrame
) -> list[date]:
    """Add cleaned admissions to the fact table and return the months that were rewritten.

    A late-arriving admission can turn an existing one into a readmission, never the reverse;
    that row gets the batch's latest run date as `reflagged_on`. Only month partitions within
    30 days of a new row are read, and only those that change are written.

    A run date may span several batches. Rows already stored for their run date are skipped, so
    reapplying a batch is idempotent. Identical rows for one run date must therefore arrive in
    the same batch.
    """
    editor = PartitionEditor(warehouse.fact)
    admission_month = truncate_to_month("admission_date").alias("admission_month")
    with working_folder(warehouse.spark) as work_dir:
        incoming_df = materialize(
            admissions_df.select(*STAY_COLUMNS, "run_date", admission_month), work_dir
        )
        run_dates, admission_dates = incoming_df.agg(
            *map(F.collect_set, ("run_date", "admission_date"))
        ).first()
        months_to_read = get_months_in_offset_range(
            admission_dates, -READMISSION_DAYS, READMISSION_DAYS
        )
        existing_df = warehouse.fact.read().filter(
            isin_dates("admission_month", months_to_read)
        )
        already_loaded_df = existing_df.filter(
            isin_dates("run_date", run_dates)
        ).select(incoming_df.columns)
        new_df = stamp_ingested_at(
            materialize(incoming_df.exceptAll(already_loaded_df), work_dir)
        )
        if new_df.isEmpty():
            return []
        refreshed_df = materialize(
            _recompute_flags(existing_df, new_df, max(run_dates)), work_dir
        )
        changed_df = refreshed_df.filter(
            "readmission_flag IS DISTINCT FROM stored_flag"
        )
        months_to_rewrite = distinct_dates(changed_df, "admission_month")
        editor.rewrite(
            months_to_rewrite,
            refreshed_df.filter(isin_dates("admission_month", months_to_rewrite)),
        )
    return sorted(months_to_rewrite)


def _recompute_flags(
    existing_df: DataFrame, new_df: DataFrame, latest_run_date: date
) -> DataFrame:
    """Recompute flags across both inputs, keeping the old value as `stored_flag` (null for new rows)."""
    combined_df = union_all(
        [existing_df.withColumnRenamed("readmission_flag", "stored_flag"), new_df]
    )
    became_readmission = F.expr("readmission_flag AND NOT stored_flag")
    return fact_admissions(
        combined_df, [*STAY_TIEBREAKERS, "run_date", "stored_flag"]
    ).withColumns(
        {
            # Never clear an existing flag: the prior admission may be in a partition that wasn't read.
            "readmission_flag": F.expr("readmission_flag OR stored_flag IS TRUE"),
            "reflagged_on": F.when(became_readmission, latest_run_date).otherwise(
                F.col("reflagged_on")
            ),
        }
    )
