"""Run the incremental jobs on the record history in `data_dir`, in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import clean_admissions, stamp_ingested_at
from wardmart.cleansing.dead_letters import store_dead_letters
from wardmart.entities import ADMISSIONS, ENTITIES, FACT_COLUMNS, PATIENTS
from wardmart.history import History
from wardmart.incremental import flags, merge, reprocess, versions
from wardmart.incremental.cumulative import CumulativeMart
from wardmart.mart.models import STAY_TIEBREAKERS, fact_admissions
from wardmart.mart.publish import store_model
from wardmart.sources.drop_tables import DropTables
from wardmart.sources.warehouse import Warehouse


def merge_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history batch by batch and return the latest version of each admission."""
    warehouse = Warehouse.temporary(spark)
    for batch_df in History(spark, data_dir).batches(ADMISSIONS):
        merge.merge_admissions(warehouse, batch_df)
    return merge.get_merged_admissions_table(warehouse).read().drop("admission_month")


def merge_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history batch by batch and return the patient dimension."""
    warehouse = Warehouse.temporary(spark)
    for batch_df in History(spark, data_dir).batches(PATIENTS):
        merge.merge_patients(warehouse, batch_df)
    return merge.get_merged_patients_dimension(warehouse).read()


def refresh_readmission_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the admissions received in the latest month and return the fact rows with `change_kind`."""
    history = History(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    month_start = history.newest_run_date().replace(day=1)
    raw_df = history.raw(ADMISSIONS)
    is_new = F.col("run_date") >= month_start
    initial_fact_df = fact_admissions(
        clean_admissions(raw_df.filter(~is_new)), [*STAY_TIEBREAKERS, "run_date"]
    )
    store_model(warehouse, ADMISSIONS, stamp_ingested_at(initial_fact_df))
    flags.refresh_readmission_flags(warehouse, clean_admissions(raw_df.filter(is_new)))
    change_kind = (
        F.when(is_new, "added")
        .when(F.col("reflagged_on") >= month_start, "reflagged")
        .otherwise("kept")
    )
    return warehouse.fact.read().select(
        *FACT_COLUMNS, "run_date", change_kind.alias("change_kind")
    )


def reprocess_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter records that load once additional date formats are allowed."""
    warehouse = Warehouse.temporary(spark)
    store_dead_letters(warehouse, History(spark, data_dir).raw(ADMISSIONS))
    reprocess.reprocess_dead_letters(warehouse)
    return warehouse.staging(ADMISSIONS).read().drop("ingested_at")


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each patient's record with its validity period."""
    table = versions.get_history_table(Warehouse.temporary(spark))
    table.replace(versions.patient_history(History(spark, data_dir).cleaned(PATIENTS)))
    return table.read()


def accumulate_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the cumulative mart, merge each valid drop, and return the denormalized star schema."""
    history = History(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    mart = CumulativeMart(warehouse)
    mart.add_history({entity: history.raw(entity) for entity in ENTITIES})
    DropTables(spark, data_dir).unpack(root=warehouse.raw_folder)
    for run_date in warehouse.landed_dates():
        mart.add_drop(run_date)
    return mart.star().wide("run_date")
