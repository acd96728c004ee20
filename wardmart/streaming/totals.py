"""Running totals over a stream of raw admissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import (
    INVALID_DATES,
    MISSING_FIELDS,
    clean_admissions,
    validate_admissions,
)
from wardmart.entities import ADMISSION_DATES
from wardmart.functions.dates import truncate_to_month
from wardmart.mart.models import UNMATCHED, with_cost
from wardmart.operators.intervals import daily_interval_counts, running_load
from wardmart.operators.projection import union_all
from wardmart.sources.scratch import materialize_bucketed
from wardmart.sources.warehouse import Warehouse
from wardmart.streaming.jobs import StreamJob, overwrite_each_batch

# Alert when the reject rate for a run date exceeds 1 / ALERT_ONE_IN.
ALERT_ONE_IN = 20


def weekly_admissions(warehouse: Warehouse, raw_stream: DataFrame) -> StreamJob:
    """Aggregate admissions and bed days by department and week, with each group's last run date."""
    table = warehouse.table(
        "live/weekly_admissions",
        "department_id string, week_start date, admissions bigint, total_days bigint, "
        "last_run_date date",
    )
    totals = (
        clean_admissions(raw_stream)
        .groupBy("department_id", F.trunc("admission_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("admissions"),
            F.sum("length_of_stay").alias("total_days"),
            F.max("run_date").alias("last_run_date"),
        )
    )
    return overwrite_each_batch(totals, table)


def occupancy(warehouse: Warehouse, raw_stream: DataFrame) -> StreamJob:
    """Track admissions, discharges and occupied beds per department for each day with activity.

    Only daily admission and discharge counts are kept in state, so a late-arriving stay updates
    two state rows regardless of its length.
    """
    table = warehouse.table(
        "live/occupancy",
        "department_id string, census_date date, admitted bigint, discharged bigint, "
        "occupied_beds bigint",
    )

    def compute_occupancy(daily_counts: DataFrame) -> DataFrame:
        census = running_load(daily_counts, "department_id")
        return census.select("department_id", "day", "opened", "closed", "load").toDF(
            *table.columns
        )

    daily_counts = daily_interval_counts(
        clean_admissions(raw_stream), "department_id", *ADMISSION_DATES
    )
    return overwrite_each_batch(daily_counts, table, compute_occupancy)


def reject_monitor(warehouse: Warehouse, raw_stream: DataFrame) -> StreamJob:
    """Count valid and rejected rows per run date and flag reject rates above the threshold."""
    table = warehouse.table(
        "live/reject_monitor",
        "run_date date, rows_read bigint, rows_valid bigint, missing_fields bigint, "
        "invalid_dates bigint, reject_rate double, alert boolean",
    )
    row_count = F.count("*")
    reject_count = F.count("reject_reason")
    totals = (
        validate_admissions(raw_stream)
        .groupBy("run_date")
        .agg(
            row_count.alias("rows_read"),
            (row_count - reject_count).alias("rows_valid"),
            F.count_if(F.col("reject_reason") == MISSING_FIELDS).alias(
                "missing_fields"
            ),
            F.count_if(F.col("reject_reason") == INVALID_DATES).alias("invalid_dates"),
            (reject_count / row_count).alias("reject_rate"),
            (reject_count * ALERT_ONE_IN > row_count).alias("alert"),
        )
    )
    return overwrite_each_batch(totals, table)


def treatment_spend(
    warehouse: Warehouse,
    raw_stream: DataFrame,
    patients: DataFrame,
    treatments: DataFrame,
) -> StreamJob:
    """Aggregate monthly spend by age band and cost band, looked up in two static dimensions.

    Each micro-batch is pre-aggregated by patient to remove key skew, then joined to an age band
    lookup that is bucketed once up front. Its totals are merged into the stored totals, which
    record the last applied batch ID so that retries are idempotent.
    """
    group_keys = ("admission_month", "age_band", "cost_band")
    sum_exprs = [
        F.sum(measure).alias(measure) for measure in ("admissions", "total_cost")
    ]
    table = warehouse.table(
        "live/treatment_spend",
        "admission_month date, age_band string, cost_band string, admissions bigint, "
        "total_cost double, last_batch bigint",
    )
    age_bands = materialize_bucketed(
        patients.select("patient_id", "age_band"), "patient_id"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_totals = table.read()
        if not stored_totals.filter(F.col("last_batch") >= batch_id).isEmpty():
            return
        batch_totals = (
            with_cost(batch_df, treatments)
            .groupBy(
                "patient_id",
                truncate_to_month("admission_date").alias("admission_month"),
                "cost_band",
            )
            .agg(
                F.count("*").alias("admissions"),
                F.sum("treatment_cost").alias("total_cost"),
            )
            .join(age_bands, "patient_id", "left")
            .fillna({"age_band": UNMATCHED})
        )
        totals = (
            union_all([stored_totals, batch_totals])
            .groupBy(*group_keys)
            .agg(*sum_exprs)
        )
        table.replace(totals.withColumn("last_batch", F.lit(batch_id).cast("bigint")))

    admissions = clean_admissions(raw_stream).select(
        "patient_id", "treatment_id", "admission_date"
    )
    writer = admissions.writeStream.foreachBatch(merge_batch)
    return StreamJob(writer, table, lambda: table.read().drop("last_batch"))
