"""Patient-level hospital utilization metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.mart.models import with_cost
from wardmart.operators.cooccurrence import cooccurrences
from wardmart.operators.lookup import enrich
from wardmart.sources.scratch import materialize


def aggregate_patient_usage(fact: DataFrame, treatments: DataFrame) -> DataFrame:
    """Compute admissions, readmissions, days, cost and main department per admitted patient."""
    sum_columns = ("admissions", "readmissions", "total_days", "total_cost")
    return (
        with_cost(fact, treatments)
        .groupBy("patient_id", "department_id")
        .agg(
            F.count("*").alias("admissions"),
            F.count_if("readmission_flag").alias("readmissions"),
            F.sum("length_of_stay").alias("total_days"),
            F.sum("treatment_cost").alias("total_cost"),
            F.min("admission_date").alias("first_admission"),
            F.max("admission_date").alias("last_admission"),
        )
        .groupBy("patient_id")
        .agg(
            *(F.sum(column).alias(column) for column in sum_columns),
            F.min("first_admission").alias("first_admission"),
            F.max("last_admission").alias("last_admission"),
            F.expr(
                "min(struct(-admissions, department_id)).department_id AS main_department_id"
            ),
        )
    )


def patient_summary(
    fact: DataFrame, patients: DataFrame, treatments: DataFrame
) -> DataFrame:
    """The `patient_usage` of every known patient, with zeros for those never admitted."""
    known_patients = patients.select("patient_id", "age_band", "city")
    return known_patients.join(
        aggregate_patient_usage(fact, treatments), "patient_id", "left"
    ).fillna(0)


def find_treatment_pairs(
    fact: DataFrame, treatments: DataFrame, min_patients: int = 3
) -> DataFrame:
    """Return treatment pairs that co-occur for at least `min_patients` patients, with their lift.

    Only known treatments are included, which bounds each patient's basket by the catalogue size.
    """
    baskets = materialize(
        enrich(fact, {"treatment_id": treatments.select("treatment_id")}, "semi")
        .groupBy("patient_id")
        .agg(F.collect_set("treatment_id").alias("items"))
        .select("items")
    )
    item_counts = (
        baskets.select(F.explode("items").alias("item")).groupBy("item").count()
    )
    expected_overlap = (
        F.col("patients_a") / max(baskets.count(), 1) * F.col("patients_b")
    )
    return (
        cooccurrences(baskets)
        .toDF("treatment_a", "treatment_b", "patients_both")
        .filter(F.col("patients_both") >= min_patients)
        .join(item_counts.toDF("treatment_a", "patients_a"), "treatment_a")
        .join(item_counts.toDF("treatment_b", "patients_b"), "treatment_b")
        .select(
            "treatment_a", "treatment_b", "patients_both", "patients_a", "patients_b"
        )
        .withColumn("lift", F.col("patients_both") / expected_overlap)
    )
