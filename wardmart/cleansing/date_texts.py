"""Profile how source date strings are parsed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.entities import ADMISSION_DATES
from wardmart.functions.dates import date_form, is_ambiguous, parse_date
from wardmart.functions.text import strip


def normalize_dates(raw_admissions: DataFrame) -> DataFrame:
    """Return each distinct date string with its parsed date, format, ambiguity flag and count.

    Strings are aggregated first, so each distinct value is parsed only once.
    """
    stripped = F.col("stripped")
    return (
        raw_admissions.select(F.explode(F.array(*ADMISSION_DATES)).alias("date_text"))
        .filter("date_text IS NOT NULL")
        .groupBy("date_text")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("stripped", strip("date_text"))
        .select(
            "date_text",
            parse_date(stripped).alias("parsed_date"),
            date_form(stripped).alias("date_form"),
            is_ambiguous(stripped).alias("ambiguous"),
            "occurrences",
        )
    )
