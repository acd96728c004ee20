"""Post-discharge return rates and time to readmission."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardmart.functions.dates import days_between, truncate_to_month
from wardmart.journeys.episodes import (
    patient_day_window,
    aggregate_patient_days,
    stay_end_date,
)
from wardmart.mart.models import with_age_band
from wardmart.operators.lookup import enrich
from wardmart.operators.projection import hash_prefixed_keys
from wardmart.sources.scratch import materialize

RETURN_WINDOW_DAYS = 30


def with_return_flag(stays: DataFrame, crowded: bool = True) -> DataFrame:
    """Add each stay's `end_date` and a `returned` flag for an admission 1 to 30 days after it.

    Uses a window over each patient's distinct admission and end dates instead of comparing stays
    pairwise. Pass `crowded=False` if `patient_id` cannot be skewed to window over the stays
    directly. That avoids the join, and also the shuffle if they are partitioned by patient.
    """
    stays_with_end = stays.withColumn("end_date", stay_end_date())
    lookahead_window = (
        Window.partitionBy(hash_prefixed_keys("patient_id"))
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    if not crowded:
        stay_columns = stays_with_end.drop("patient_id").columns
        # Discharges sort before same-day admissions, which keeps those out of their window frame.
        min_admission_date = F.min(F.when(F.col("admits"), F.col("day")))
        next_admission = min_admission_date.over(
            lookahead_window.orderBy(F.desc("day"), "admits")
        )
        stack_args = f"admission_date, true, NULL, end_date, false, struct({', '.join(stay_columns)})"
        in_return_window = F.datediff(next_admission, "day") <= RETURN_WINDOW_DAYS
        return (
            stays_with_end.selectExpr(
                "patient_id", f"stack(2, {stack_args}) AS (day, admits, stay)"
            )
            .withColumn("returned", in_return_window.eqNullSafe(True))
            .filter("NOT admits")
            .select("patient_id", "stay.*", "returned")
        )
    return_flags = (
        stays_with_end.selectExpr(
            "*", "stack(2, admission_date, true, end_date, false) AS (day, admits)"
        )
        .groupBy("patient_id", "day")
        .agg(
            F.expr("IF(any(admits), day, NULL) AS admitted"),
            F.expr("any(NOT admits) AS ends"),
        )
        .withColumn("next_admission", F.min("admitted").over(lookahead_window))
        .filter(
            F.col("ends") & (F.datediff("next_admission", "day") <= RETURN_WINDOW_DAYS)
        )
        .selectExpr("patient_id", "day AS end_date", "true AS returned")
    )
    return enrich(stays_with_end, {("patient_id", "end_date"): return_flags}).fillna(
        {"returned": False}
    )


def returns_after_discharge(stays: DataFrame) -> DataFrame:
    """Compute the 30-day return rate per discharging department and month."""
    return (
        with_return_flag(stays)
        .groupBy("department_id", truncate_to_month("end_date").alias("end_month"))
        .agg(
            F.count("*").alias("discharges"),
            F.count_if("returned").alias("returned_stays"),
        )
        .withColumn("return_rate", F.expr("returned_stays / discharges"))
    )


def adjusted_returns_by_doctor(
    stays: DataFrame, patients: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Compare observed and expected returns per known doctor, adjusting for treatment and age."""
    case_mix_keys = ("treatment_id", "age_band")
    caseloads = materialize(
        with_age_band(with_return_flag(stays), patients)
        .groupBy("doctor_id", *case_mix_keys)
        .agg(F.count("*").alias("stays"), F.count_if("returned").alias("returns"))
    )
    baseline_rates = caseloads.groupBy(*case_mix_keys).agg(
        F.expr("sum(returns) / sum(stays) AS rate")
    )
    return (
        enrich(caseloads, {case_mix_keys: baseline_rates})
        .groupBy("doctor_id")
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("returns").alias("observed_returns"),
            F.expr("sum(stays * rate) AS expected_returns"),
        )
        .join(doctors.select("doctor_id"), "doctor_id")
        .withColumn(
            "return_ratio", F.try_divide("observed_returns", "expected_returns")
        )
    )


def time_to_readmission(
    stays: DataFrame, patients: DataFrame, study_end: date
) -> DataFrame:
    """Estimate Kaplan-Meier readmission-free survival by age band and `gap_days`.

    A patient's last stay is censored at `study_end`, and stays admitted later are ignored.
    """
    patient_days = aggregate_patient_days(
        stays.filter(F.col("admission_date") <= study_end)
    )
    days_with_next = patient_days.withColumn(
        "next_day", F.lead("admission_date").over(patient_day_window())
    )
    follow_up_days = days_between(
        "admission_date", F.coalesce("next_day", F.lit(study_end))
    )
    # Each same-day stay except the last counts as a readmission event with a 0-day gap.
    outcomes = (
        with_age_band(days_with_next.withColumn("waited", follow_up_days), patients)
        .selectExpr(
            "age_band",
            """stack(2, 0L, admissions - 1, admissions - 1, waited, 1L, bigint(isnotnull(next_day)))
               AS (gap_days, stays, events)""",
        )
        .groupBy("age_band", "gap_days")
        .agg(F.sum("stays").alias("stays"), F.sum("events").alias("event_count"))
    )
    band_window = Window.partitionBy("age_band")
    survival = F.product(F.expr("1 - event_count / at_risk")).over(
        band_window.orderBy("gap_days")
    )
    return (
        outcomes.withColumn(
            "at_risk", F.sum("stays").over(band_window.orderBy(F.desc("gap_days")))
        )
        .filter("event_count > 0")
        .select(
            "age_band", "gap_days", "at_risk", "event_count", survival.alias("survival")
        )
    )
