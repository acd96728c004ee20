"""Cleansing of master data. Unlike admissions, master records are never rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart.entities import DEPARTMENTS, DOCTORS, PATIENTS, TREATMENTS, Entity
from wardmart.functions.numbers import parse_decimal, parse_integer
from wardmart.functions.text import capitalize, clean_text, title_case


def _clean_id(field: str) -> Column:
    return clean_text(field).alias(field)


def _clean_name(field: str, default: str = "") -> Column:
    return title_case(clean_text(field, default)).alias(field)


def clean_patients(raw: DataFrame) -> DataFrame:
    """Clean patients, defaulting an unparseable age to 0 and a null gender or city to "Unknown"."""
    return raw.select(
        _clean_id("patient_id"),
        F.coalesce(parse_integer("age"), F.lit(0)).alias("age"),
        capitalize(clean_text("gender", "Unknown")).alias("gender"),
        _clean_name("city", "Unknown"),
        "run_date",
    )


def clean_doctors(raw: DataFrame) -> DataFrame:
    """Clean doctors, defaulting a null specialization to "General"."""
    return raw.select(
        _clean_id("doctor_id"),
        _clean_name("name"),
        _clean_name("specialization", "General"),
        "run_date",
    )


def clean_departments(raw: DataFrame) -> DataFrame:
    """Clean departments, defaulting a null ID or name to an empty string."""
    return raw.select(
        _clean_id("department_id"), _clean_name("department_name"), "run_date"
    )


def clean_treatments(raw: DataFrame) -> DataFrame:
    """Clean treatments, defaulting an unparseable cost to 0.

    Negative costs are preserved so that the quality checks can flag them.
    """
    return raw.select(
        _clean_id("treatment_id"),
        _clean_name("treatment_name"),
        F.coalesce(parse_decimal("treatment_cost"), F.lit(0.0)).alias("treatment_cost"),
        "run_date",
    )


_CLEANERS = {
    PATIENTS: clean_patients,
    DOCTORS: clean_doctors,
    DEPARTMENTS: clean_departments,
    TREATMENTS: clean_treatments,
}


def clean_master(entity: Entity, raw: DataFrame) -> DataFrame:
    """Clean the raw records of any of the four master entities."""
    return _CLEANERS[entity](raw)
