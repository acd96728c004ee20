"""Write and read the star schema tables."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.entities import ADMISSIONS, ENTITIES, Entity
from wardmart.functions.dates import truncate_to_month
from wardmart.mart.models import Star
from wardmart.session import run_concurrently
from wardmart.sources import folders
from wardmart.sources.warehouse import Warehouse


def store_model(
    warehouse: Warehouse, entity: Entity, rows: DataFrame, database: str | None = None
) -> None:
    """Overwrite a model's table. The fact is partitioned by month; stale partitions are removed."""
    if entity == ADMISSIONS:
        rows = rows.withColumn("admission_month", truncate_to_month("admission_date"))
        rows = rows.withColumn("reflagged_on", F.lit(None).cast("date"))
    table_name = f"{database}.{entity.model}" if database else None
    warehouse.model(entity).replace(rows, table_name)


def build_mart(
    warehouse: Warehouse,
    cleaned: Mapping[Entity, DataFrame] | None = None,
    database: str | None = None,
    ids: DataFrame | None = None,
) -> None:
    """Rebuild all five models from `cleaned` records, which default to the staging tables.

    If `database` is given, each model is also registered there by name, and the cleaned
    records are exposed as temporary views (stg_admissions, stg_patients and so on).
    Passing `ids` avoids computing the cleaned admissions just to sample for hot patient keys.
    """
    spark = warehouse.spark
    if cleaned is None:
        cleaned = {
            entity: warehouse.staging(entity).read(required=True) for entity in ENTITIES
        }
    if database:
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            {
                "name": database,
                "folder": folders.qualify_path(spark, warehouse.mart_folder),
            },
        )
        for entity, records in cleaned.items():
            records.createOrReplaceTempView(f"stg_{entity.name}")
    star = Star.from_cleaned(cleaned, ids)
    run_concurrently(
        spark,
        (partial(store_model, warehouse, e, star.model(e), database) for e in ENTITIES),
    )


def read_star(warehouse: Warehouse, required: bool = True) -> Star:
    """Read the stored models. A missing mart raises if `required`, otherwise reads as empty."""
    return Star(*(warehouse.model(entity).read(required) for entity in ENTITIES))


def read_fact_period(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Read fact rows in an inclusive admission date range, pruning other months' partitions."""
    return warehouse.fact.read(required=True).filter(
        F.col("admission_month").between(start_date.replace(day=1), end_date)
        & F.col("admission_date").between(start_date, end_date)
    )
