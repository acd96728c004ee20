"""Cross-record consistency audits for admissions that pass row-level validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.entities import ADMISSION_DATES, ADMISSION_IDS
from wardmart.mart.models import STAY_TIEBREAKERS, fact_admissions
from wardmart.operators.intervals import count_overlaps

# At this capacity, the sketch's count error is below 0.2 percent of the total row count.
SKETCH_CAPACITY = 2000
HEAVY_HITTER_THRESHOLD = 0.0075
MERGE_GROUPS = 256


def readmission_flag_audit(admissions: DataFrame) -> DataFrame:
    """Compare the manually entered readmission flag with the computed one, per department."""
    with_source_flag = admissions.withColumnRenamed("readmission_flag", "ticked")
    return (
        fact_admissions(with_source_flag, [*STAY_TIEBREAKERS, "ticked"])
        .groupBy("department_id")
        .agg(
            F.count("*").alias("admissions"),
            F.expr("count_if(ticked AND readmission_flag) AS both_true"),
            F.expr("count_if(ticked AND NOT readmission_flag) AS source_only"),
            F.expr("count_if(NOT ticked AND readmission_flag) AS computed_only"),
            F.expr("count_if(NOT ticked AND NOT readmission_flag) AS both_false"),
        )
        .withColumn("agreement", F.expr("(both_true + both_false) / admissions"))
    )


def overlapping_stays(stays: DataFrame) -> DataFrame:
    """Return the stays that overlap other stays of the same patient, with the overlap count."""
    intervals = stays.select("admission_id", "patient_id", *ADMISSION_DATES)
    return count_overlaps(intervals, "patient_id", *ADMISSION_DATES)


def find_heavy_hitters(
    admissions: DataFrame, columns: Sequence[str] = ADMISSION_IDS[1:]
) -> DataFrame:
    """Find ids that make up about 1 percent or more of a column, such as a placeholder patient.

    All ids above 1 percent are returned and none below 0.5 percent. Fixed-size frequent-items
    sketches are built in one pass and merged in two stages, so the raw ids are never shuffled.
    """
    sketches = [
        F.expr(f"approx_top_k_accumulate({c}, {SKETCH_CAPACITY}) AS {c}")
        for c in columns
    ]
    return (
        admissions.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.count("*").alias("rows"), *sketches)
        .unpivot("rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {SKETCH_CAPACITY}) AS sketch"),
        )
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {SKETCH_CAPACITY}))")
        .filter(F.col("count") >= HEAVY_HITTER_THRESHOLD * F.col("total_rows"))
        .selectExpr(
            "column_name", "item AS key_value", "count AS approx_rows", "total_rows"
        )
    )
