"""Cleansing queries over the record history in `data_dir`.

Typed tables are written to a temporary warehouse and read back.
"""

from pyspark.sql import DataFrame, SparkSession

from wardmart.cleansing import ambiguous_dates, date_texts
from wardmart.cleansing.admissions import stamp_ingested_at
from wardmart.cleansing.dead_letters import store_dead_letters
from wardmart.entities import (
    ADMISSIONS,
    DEPARTMENTS,
    DOCTORS,
    PATIENTS,
    TREATMENTS,
    Entity,
)
from wardmart.history import History
from wardmart.sources.warehouse import Warehouse


def _load_staging_table(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    table = Warehouse.temporary(spark).staging(entity)
    table.replace(stamp_ingested_at(History(spark, data_dir).cleaned(entity)))
    return table.read().drop("ingested_at")


def clean_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid admissions with typed columns and length of stay."""
    return _load_staging_table(spark, data_dir, ADMISSIONS)


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient records with defaults applied, numeric age and normalized gender and city."""
    return _load_staging_table(spark, data_dir, PATIENTS)


def clean_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doctor records with defaults applied and names in title case."""
    return _load_staging_table(spark, data_dir, DOCTORS)


def clean_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return department records with names in title case."""
    return _load_staging_table(spark, data_dir, DEPARTMENTS)


def clean_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatment records with names in title case and a numeric cost."""
    return _load_staging_table(spark, data_dir, TREATMENTS)


def dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected raw admissions with their rejection reason, partitioned by run date."""
    warehouse = Warehouse.temporary(spark)
    store_dead_letters(warehouse, History(spark, data_dir).raw(ADMISSIONS))
    return warehouse.dead_letters.read()


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date string and flag those that are unparseable or ambiguous."""
    return date_texts.normalize_dates(History(spark, data_dir).raw(ADMISSIONS))


def resolve_ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions with ambiguous slash dates, resolved to the most likely day/month order."""
    return ambiguous_dates.resolve_ambiguous_dates(
        History(spark, data_dir).raw(ADMISSIONS)
    )
