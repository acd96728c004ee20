"""Pair each admission with the patient's previous admission."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardmart.functions.dates import days_between
from wardmart.mart.models import READMISSION_DAYS, STAY_TIEBREAKERS
from wardmart.operators.sequence import with_position_and_previous


def _with_previous_stay(fact: DataFrame, order_by: list[str]) -> DataFrame:
    return with_position_and_previous(
        fact.select("patient_id", *order_by), "patient_id", order_by
    ).withColumn("gap_days", days_between("previous.admission_date", "admission_date"))


def get_previous_admissions(fact: DataFrame) -> DataFrame:
    """Number each patient's admissions and add the previous admission date and gap in days."""
    return _with_previous_stay(fact, ["admission_date", "admission_id"]).selectExpr(
        "patient_id",
        "position AS stay_number",
        "admission_id",
        "admission_date",
        "previous.admission_date AS prev_admission_date",
        "gap_days",
    )


def get_readmission_transitions(fact: DataFrame) -> DataFrame:
    """Return each readmission with its `previous` stay and the `gap_days` between admissions."""
    sequenced_stays = _with_previous_stay(fact, ["admission_date", *STAY_TIEBREAKERS])
    return sequenced_stays.filter(F.col("gap_days") <= READMISSION_DAYS)


def department_flows(fact: DataFrame) -> DataFrame:
    """Aggregate readmissions by department pair, with each pair's share of the source's total."""
    source_total = F.sum("readmissions").over(Window.partitionBy("from_department_id"))
    return (
        get_readmission_transitions(fact)
        .groupBy(
            F.col("previous.department_id").alias("from_department_id"),
            F.col("department_id").alias("to_department_id"),
        )
        .agg(
            F.count("*").alias("readmissions"),
            F.count_distinct("patient_id").alias("distinct_patients"),
            F.avg("gap_days").alias("avg_gap_days"),
        )
        .withColumn("share", F.col("readmissions") / source_total)
    )
