"""Bed occupancy reports. A stay occupies a bed from admission (inclusive) to discharge (exclusive)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import INVALID_DATES, validate_admissions
from wardmart.entities import ADMISSION_DATES
from wardmart.functions.dates import days_between, truncate_to_month
from wardmart.functions.text import strip
from wardmart.operators.intervals import load_spans
from wardmart.operators.latest import latest_per_key


def department_occupancy(fact: DataFrame, departments: DataFrame) -> DataFrame:
    """Return daily occupied beds for each known department, omitting days with zero occupancy.

    Date ranges are exploded per department rather than per stay, so the extra rows caused by a
    mistyped year are generated only once.
    """
    return (
        departments.join(
            load_spans(fact, "department_id", *ADMISSION_DATES), "department_id"
        )
        .selectExpr("*", "explode(sequence(0, datediff(next_day, day) - 1)) AS elapsed")
        .selectExpr(
            "department_id",
            "department_name",
            "date_add(day, elapsed) AS census_date",
            "load AS occupied_beds",
        )
    )


def open_stays(raw_admissions: DataFrame, as_of_date: date) -> DataFrame:
    """Return the latest record of each admission whose discharge date is still blank.

    These records are dead-lettered, so other reports omit the patients even though they occupy a
    bed. Any record with a parseable discharge date closes the stay, even if it was rejected for
    another field. A large `days_in` most likely means the discharge record was never sent.
    """
    id_columns = ("admission_id", "patient_id", "department_id")
    has_discharge_date = F.isnotnull("discharged")
    is_open = (F.col("reject_reason") == INVALID_DATES) & (
        F.col("discharged_text") == ""
    )
    records = (
        validate_admissions(raw_admissions)
        .filter(has_discharge_date | (is_open & F.isnotnull("admitted")))
        .withColumns({name: strip(name) for name in id_columns})
        .filter("admission_id != ''")
    )
    return (
        latest_per_key(
            records,
            id_columns[:1],
            [*id_columns[1:], "admitted"],
            completed=F.bool_or(has_discharge_date),
        )
        .filter("NOT completed")
        .select(
            *id_columns,
            F.col("admitted").alias("admission_date"),
            "run_date",
            days_between("admitted", F.lit(as_of_date)).alias("days_in"),
        )
    )


def monthly_bed_days(fact: DataFrame) -> DataFrame:
    """Return `bed_days` per department and `report_month`, regardless of admission month."""
    max_month_offset = F.months_between(
        truncate_to_month(F.date_sub("next_day", 1)), truncate_to_month("day")
    )
    overlap_days = days_between(
        F.greatest("day", "report_month"),
        F.least("next_day", F.add_months("report_month", 1)),
    )
    return (
        load_spans(fact, "department_id", *ADMISSION_DATES)
        .withColumn(
            "elapsed", F.explode(F.sequence(F.lit(0), max_month_offset.cast("int")))
        )
        .withColumn("report_month", F.add_months(truncate_to_month("day"), "elapsed"))
        .groupBy("department_id", "report_month")
        .agg(F.sum(F.col("load") * overlap_days).alias("bed_days"))
    )
