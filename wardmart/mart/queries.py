"""Queries that build the star schema from the history in `data_dir`, store it and read it back."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wardmart.cleansing.admissions import stamp_ingested_at
from wardmart.entities import (
    ADMISSIONS,
    DEPARTMENTS,
    DOCTORS,
    FACT_COLUMNS,
    PATIENTS,
    TREATMENTS,
    Entity,
)
from wardmart.history import History
from wardmart.mart import publish
from wardmart.reports.workload import activity_by_doctor
from wardmart.sources.warehouse import Warehouse

RECENT_DAYS = 90
SCRATCH_DATABASE = "wardmart_scratch"


def _build_warehouse_with_fact(history: History) -> Warehouse:
    warehouse = Warehouse.temporary(history.spark)
    publish.store_model(warehouse, ADMISSIONS, stamp_ingested_at(history.fact))
    return warehouse


def _stored_dimension(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    publish.store_model(warehouse, entity, History(spark, data_dir).dimension(entity))
    return warehouse.model(entity).read()


def fact_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid admission with its computed 30-day readmission flag."""
    return (
        _build_warehouse_with_fact(History(spark, data_dir))
        .fact.read()
        .select(*FACT_COLUMNS)
    )


def dim_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each patient, with an age band."""
    return _stored_dimension(spark, data_dir, PATIENTS)


def dim_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each doctor."""
    return _stored_dimension(spark, data_dir, DOCTORS)


def dim_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each department."""
    return _stored_dimension(spark, data_dir, DEPARTMENTS)


def dim_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each treatment, with a cost band."""
    return _stored_dimension(spark, data_dir, TREATMENTS)


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five models as catalog tables and return them joined as one wide table."""
    history = History(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    publish.build_mart(warehouse, history.staged(), SCRATCH_DATABASE, history.ids)
    return publish.read_star(warehouse).wide()


def scan_fact_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 90 days of activity per department and doctor, using partition pruning."""
    history = History(spark, data_dir)
    end = history.newest_run_date()
    start = end - timedelta(RECENT_DAYS - 1)
    return activity_by_doctor(
        publish.read_fact_period(_build_warehouse_with_fact(history), start, end)
    )
