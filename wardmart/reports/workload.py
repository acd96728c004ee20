"""Doctor workload reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.entities import ADMISSION_DATES
from wardmart.functions.dates import days_between
from wardmart.operators.intervals import load_spans


def doctor_load(fact: DataFrame, doctors: DataFrame) -> DataFrame:
    """Return admissions, distinct patients and bed days per known doctor, defaulting to zero."""
    totals = fact.groupBy("doctor_id").agg(
        F.count("*").alias("admissions"),
        F.count_distinct("patient_id").alias("distinct_patients"),
        F.sum("length_of_stay").alias("total_days"),
    )
    return doctors.join(totals, "doctor_id", "left").fillna(0)


def activity_by_doctor(fact: DataFrame) -> DataFrame:
    """Return admissions, readmissions and bed days per department and doctor, even if unknown."""
    return fact.groupBy("department_id", "doctor_id").agg(
        F.count("*").alias("admissions"),
        F.count_if("readmission_flag").alias("readmissions"),
        F.sum("length_of_stay").alias("total_days"),
    )


def doctor_peak_caseload(fact: DataFrame, doctors: DataFrame) -> DataFrame:
    """Return peak concurrent stays, first peak date and days with inpatients per known doctor."""
    peaks = (
        load_spans(fact, "doctor_id", *ADMISSION_DATES)
        .groupBy("doctor_id")
        .agg(
            F.max("load").alias("peak_caseload"),
            F.expr("min_by(day, struct(-load, day)) AS peak_date"),
            F.sum(days_between("day", "next_day")).alias("busy_days"),
        )
    )
    return doctors.select("doctor_id").join(peaks, "doctor_id", "left").fillna(0)
