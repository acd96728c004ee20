"""Length-of-stay reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardmart.mart.models import with_age_band
from wardmart.operators.lookup import enrich
from wardmart.operators.percentiles import cumulative_counts, percentile
from wardmart.sources.scratch import materialize

STAY_PERCENTILES = (25, 50, 75, 90, 99)


def avg_stay_by_department(fact: DataFrame, departments: DataFrame) -> DataFrame:
    """Return admission count, total days and average stay per known department with admissions."""
    totals = fact.groupBy("department_id").agg(
        F.count("*").alias("admissions"), F.sum("length_of_stay").alias("total_days")
    )
    return departments.join(totals, "department_id").withColumn(
        "avg_length_of_stay", F.expr("total_days / admissions")
    )


def stay_percentiles(
    fact: DataFrame, patients: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Return exact, outlier-robust length-of-stay percentiles per department and age band."""
    group_keys = ["department_id", "age_band"]
    histogram = (
        with_age_band(fact, patients, ids)
        .groupBy(*group_keys, "length_of_stay")
        .count()
    )
    return (
        cumulative_counts(histogram, group_keys, "length_of_stay")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("admissions"),
            *(
                percentile("length_of_stay", p).alias(f"p{p}_days")
                for p in STAY_PERCENTILES
            ),
            F.max("length_of_stay").alias("max_days"),
        )
    )


def long_stay_outliers(fact: DataFrame) -> DataFrame:
    """Return admissions whose stay exceeds their treatment's trim point (Q3 + 1.5 * IQR)."""
    histogram = fact.groupBy("treatment_id", "length_of_stay").count()
    q1 = percentile("length_of_stay", 25)
    q3 = percentile("length_of_stay", 75)
    # Materialize so Spark knows this table is small and can avoid shuffling the fact table.
    trim_points = materialize(
        cumulative_counts(histogram, ["treatment_id"], "length_of_stay")
        .groupBy("treatment_id")
        .agg((q3 + 1.5 * (q3 - q1)).alias("trim_point"))
    )
    return (
        enrich(fact, {"treatment_id": trim_points})
        .filter("length_of_stay > trim_point")
        .select(
            "admission_id",
            "treatment_id",
            "admission_date",
            "length_of_stay",
            "trim_point",
        )
        .withColumn("excess_days", F.expr("length_of_stay - trim_point"))
    )


def bed_day_concentration(fact: DataFrame) -> DataFrame:
    """Return bed days per patient percentile group, highest usage first.

    Patients with equal totals are interchangeable here, so they are not ranked individually:
    each distinct total covers a range of ranks, which is split arithmetically across the groups.
    The unpartitioned windows process only distinct totals, fewer than sqrt(2 * total bed days).
    """
    days_desc_window = Window.orderBy(F.desc("days"))
    rank_ranges = (
        fact.groupBy("patient_id")
        .agg(F.sum("length_of_stay").alias("days"))
        .groupBy("days")
        .count()
        .select(
            "days",
            (F.sum("count").over(days_desc_window) - F.col("count")).alias("start"),
            F.sum("count").over(days_desc_window).alias("end"),
            F.sum("count").over(Window.partitionBy()).alias("n"),
        )
    )
    # Zero-based group g covers the ranks from ceil(g * n / 100) up to the next group's start.
    group_start = "(g * n + 99) DIV 100"
    group_end = "((g + 1) * n + 99) DIV 100"
    group_allocations = rank_ranges.selectExpr(
        "*", "explode(sequence(100 * start DIV n, 100 * (end - 1) DIV n)) AS g"
    ).selectExpr(
        "g + 1 AS percentile_group",
        "days",
        f"least(end, {group_end}) - greatest(start, {group_start}) AS patients",
    )
    cumulative_days = F.sum("total_days").over(Window.orderBy("percentile_group"))
    grand_total_days = F.sum("total_days").over(Window.partitionBy())
    return (
        group_allocations.filter("patients > 0")
        .groupBy("percentile_group")
        .agg(
            F.sum("patients").alias("patients"),
            F.expr("sum(patients * days) AS total_days"),
            F.min("days").alias("min_days"),
        )
        .withColumn("cumulative_share", F.try_divide(cumulative_days, grand_total_days))
    )
