"""Admission and readmission trends. All window functions run over daily or monthly aggregates."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardmart.functions.dates import truncate_to_month
from wardmart.journeys.episodes import aggregate_patient_days, with_readmissions


def _admission_count_aggs() -> list[Column]:
    return [
        F.count("*").alias("admissions"),
        F.count_if("readmission_flag").alias("readmissions"),
    ]


def _trailing_days_window(date_column: str, window_days: int) -> WindowSpec:
    return (
        Window.partitionBy("department_id")
        .orderBy(F.unix_date(date_column))
        .rangeBetween(1 - window_days, 0)
    )


def readmission_rate(fact: DataFrame) -> DataFrame:
    """Return the share of each month's admissions that are 30-day readmissions."""
    return (
        fact.groupBy(truncate_to_month("admission_date").alias("admission_month"))
        .agg(*_admission_count_aggs())
        .withColumn("readmission_rate", F.expr("readmissions / admissions"))
    )


def readmission_rate_by_days(admissions: DataFrame) -> DataFrame:
    """Return monthly readmission rates from unflagged admissions, sorting only patient days."""
    return (
        with_readmissions(aggregate_patient_days(admissions))
        .groupBy(truncate_to_month("admission_date").alias("admission_month"))
        .agg(*(F.sum(name).alias(name) for name in ("admissions", "readmissions")))
        .withColumn("readmission_rate", F.expr("readmissions / admissions"))
    )


def rolling_readmission_rate(fact: DataFrame, window_days: int = 30) -> DataFrame:
    """Return the trailing `window_days` readmission rate per department and admission date."""
    window = _trailing_days_window("report_date", window_days)
    return (
        fact.groupBy("department_id", F.col("admission_date").alias("report_date"))
        .agg(*_admission_count_aggs())
        .withColumns(
            {name: F.sum(name).over(window) for name in ("admissions", "readmissions")}
        )
        .withColumn("readmission_rate", F.expr("readmissions / admissions"))
    )


def admission_trends(fact: DataFrame) -> DataFrame:
    """Return monthly admission counts with their rank within the year and seasonal index.

    `seasonal_index` is the mean for that calendar month divided by the mean of all months.
    """
    rank_window = Window.partitionBy(F.year("admission_month")).orderBy(
        F.desc("admissions")
    )
    seasonal_mean = F.avg("admissions").over(
        Window.partitionBy(F.month("admission_month"))
    )
    return (
        fact.groupBy(truncate_to_month("admission_date").alias("admission_month"))
        .agg(F.count("*").alias("admissions"))
        .withColumn("overall_mean", F.avg("admissions").over(Window.partitionBy()))
        .select(
            "admission_month",
            "admissions",
            F.rank().over(rank_window).cast("bigint").alias("peak_rank"),
            (seasonal_mean / F.col("overall_mean")).alias("seasonal_index"),
        )
    )


def peak_admission_weeks(fact: DataFrame) -> DataFrame:
    """Return the peak seven-day admission window per department and year (earliest on ties)."""
    return (
        fact.groupBy("department_id", F.col("admission_date").alias("window_end"))
        .count()
        .withColumn(
            "admissions", F.sum("count").over(_trailing_days_window("window_end", 7))
        )
        .groupBy(
            "department_id", F.year("window_end").cast("bigint").alias("admission_year")
        )
        .agg(
            F.expr("min_by(window_end, struct(-admissions, window_end)) AS window_end"),
            F.max("admissions").alias("admissions"),
        )
        .selectExpr(
            "department_id",
            "admission_year",
            "date_sub(window_end, 6) AS window_start",
            "window_end",
            "admissions",
        )
    )
