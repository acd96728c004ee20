"""Retention, de-identification and certification queries over the record history in `data_dir`.

The source data is never modified.
"""

import secrets
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardmart.cleansing.admissions import stamp_ingested_at
from wardmart.cleansing.dead_letters import store_dead_letters
from wardmart.entities import ADMISSIONS, ENTITIES, PATIENTS
from wardmart.governance import extract, retention
from wardmart.governance.certify import CertifiedMart
from wardmart.history import History
from wardmart.mart.publish import store_model
from wardmart.session import run_concurrently
from wardmart.sources.warehouse import Warehouse


def certify_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rows the certified star schema publishes and why the others fail its checks."""
    history = History(spark, data_dir)
    mart = CertifiedMart(Warehouse.temporary(spark))
    mart.rebuild({entity: history.raw(entity) for entity in ENTITIES})
    return mart.outcomes()


def deidentified_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the research extract of stays, pseudonymized with an ephemeral secret."""
    history = History(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    input_dfs = history.stays, history.patients, history.treatments
    extract.publish_research_extract(warehouse, *input_dfs, secrets.token_bytes())
    return extract.research_extract(warehouse).read()


def purge_expired_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge patients inactive for two years from a copy of each table and report the counts."""
    history = History(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    write_tasks = [
        partial(
            warehouse.records(ADMISSIONS).replace_partitions, history.raw(ADMISSIONS)
        ),
        partial(warehouse.records(PATIENTS).replace_partitions, history.raw(PATIENTS)),
        partial(store_dead_letters, warehouse, history.raw(ADMISSIONS)),
        partial(store_model, warehouse, ADMISSIONS, stamp_ingested_at(history.fact)),
        partial(store_model, warehouse, PATIENTS, history.patients),
    ]
    run_concurrently(spark, write_tasks)
    return retention.purge_expired_patients(warehouse)
