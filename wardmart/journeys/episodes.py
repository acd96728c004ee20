"""Group a patient's stays into episodes of care, index windows and readmission chains."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardmart.functions.dates import days_between
from wardmart.mart.models import READMISSION_DAYS
from wardmart.operators.lookup import enrich


def patient_day_window() -> WindowSpec:
    """Return a per-patient window ordered by admission date. Requires one row per patient and day."""
    return Window.partitionBy("patient_id").orderBy("admission_date")


def stay_end_date() -> Column:
    """Return a stay's end date, falling back to the admission date if the dates are reversed."""
    return F.greatest("admission_date", "discharge_date")


def aggregate_patient_days(admissions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `admissions`, `total_days` and any `extra_aggs` per patient and admission date."""
    return admissions.groupBy("patient_id", "admission_date").agg(
        F.count("*").alias("admissions"),
        F.sum("length_of_stay").alias("total_days"),
        *extra_aggs
    )


def with_readmissions(days: DataFrame) -> DataFrame:
    """Add the previous admission date and readmission count to `aggregate_patient_days` output.

    All of a day's admissions are readmissions, except the first if it starts a new chain.
    """
    prev_date = F.lag("admission_date").over(patient_day_window())
    initial_admissions = F.when(
        F.datediff("admission_date", prev_date) <= READMISSION_DAYS, 0
    ).otherwise(1)
    return days.withColumns(
        {
            "prev_admission_date": prev_date,
            "readmissions": F.col("admissions") - initial_admissions,
        }
    )


def readmission_days(days: DataFrame) -> DataFrame:
    """Filter `aggregate_patient_days` output to days with at least one readmission."""
    return (
        with_readmissions(days)
        .filter("readmissions > 0")
        .select(
            "patient_id",
            "admission_date",
            "prev_admission_date",
            "admissions",
            "readmissions",
        )
    )


def readmission_chains(days: DataFrame) -> DataFrame:
    """Sessionize `aggregate_patient_days` output into readmission chains.

    A chain has two or more admissions, each within 30 days of the previous one.
    """
    gap_days = F.datediff(
        "admission_date", F.lag("admission_date").over(patient_day_window())
    )
    return (
        days.withColumn("breaks", gap_days > READMISSION_DAYS)
        .withColumn("chain", F.count_if("breaks").over(patient_day_window()))
        .groupBy("patient_id", "chain")
        .agg(
            F.min("admission_date").alias("chain_start"),
            F.max("admission_date").alias("chain_end"),
            F.sum("admissions").alias("admissions"),
            F.sum("total_days").alias("total_days"),
        )
        .filter("admissions > 1")
        .drop("chain")
    )


def care_episodes(stays: DataFrame) -> DataFrame:
    """Merge a patient's overlapping and back-to-back stays so that a transfer counts once."""
    preceding_days = patient_day_window().rowsBetween(Window.unboundedPreceding, -1)
    continues_episode = F.col("admission_date") <= F.max("last_day").over(
        preceding_days
    )
    episode_window = Window.partitionBy("patient_id", "episode_start")
    episode_lookup = (
        stays.groupBy("patient_id", "admission_date")
        .agg(F.max(stay_end_date()).alias("last_day"))
        .withColumn(
            "opening",
            F.when(continues_episode, None).otherwise(F.col("admission_date")),
        )
        .withColumn("episode_start", F.max("opening").over(patient_day_window()))
        .withColumn("episode_end", F.max("last_day").over(episode_window))
    )
    return (
        enrich(stays, {("patient_id", "admission_date"): episode_lookup})
        .withColumn("episode_days", days_between("episode_start", "episode_end"))
        .groupBy("patient_id", "episode_start", "episode_end", "episode_days")
        .agg(
            F.count("*").alias("stays"),
            F.count_distinct("department_id").alias("departments"),
        )
    )


def index_admissions(fact: DataFrame) -> DataFrame:
    """Return each admission that starts a 30-day window, with the window's readmission count.

    Each window's start depends on the previous one, which window functions cannot express.
    Instead, fold over each patient's admission days, with at most one entry per calendar day.
    """

    def merge_day(windows: Column, day: Column) -> Column:
        current = windows[0]
        merged = current.withField(
            "admissions", current.admissions + day.admissions
        ).withField("total_days", current.total_days + day.total_days)
        in_window = (
            F.datediff(day.admission_date, current.admission_date) <= READMISSION_DAYS
        )
        closed_windows = F.slice(windows, 2, F.size(windows))
        return F.when(in_window, F.concat(F.array(merged), closed_windows)).otherwise(
            F.concat(F.array(day), windows)
        )

    day_struct = F.struct("admission_date", "admission_id", "admissions", "total_days")
    windows_desc = F.aggregate(
        F.slice("days", 2, F.size("days")), F.slice("days", 1, 1), merge_day
    )
    return (
        aggregate_patient_days(fact, F.min("admission_id").alias("admission_id"))
        .groupBy("patient_id")
        .agg(F.sort_array(F.collect_list(day_struct)).alias("days"))
        .select(
            "patient_id", F.posexplode(F.reverse(windows_desc)).alias("index", "opener")
        )
        .selectExpr(
            "patient_id",
            "index + 1L AS index_number",
            "opener.admission_id",
            "opener.admission_date AS index_date",
            "opener.admissions - 1 AS readmissions",
            "opener.total_days",
        )
    )
