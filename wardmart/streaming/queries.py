"""Queries that replay the data in `data_dir` through the streaming jobs.

The input is delivered in several batches. After each one, the job resumes from its checkpoint,
processes the new data and stops. Each query returns the stored output after the last batch.
"""

from collections.abc import Callable
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from wardmart.entities import ADMISSIONS, FACT_COLUMNS
from wardmart.history import History
from wardmart.ingest.landing import land_drop
from wardmart.session import run_concurrently
from wardmart.sources import folders
from wardmart.sources.drop_folder import list_run_dates
from wardmart.sources.drop_tables import DropTables
from wardmart.sources.scratch import materialize, working_folder
from wardmart.sources.warehouse import Warehouse
from wardmart.streaming import intake, readmissions, totals
from wardmart.streaming.jobs import StreamJob, read_raw_admissions_stream

DELIVERIES = 3


def _replay(
    history: History, build_job: Callable[[Warehouse, DataFrame], StreamJob]
) -> DataFrame:
    spark = history.spark
    batches = enumerate(history.batches(ADMISSIONS, DELIVERIES))
    with working_folder(spark) as temp_dir:
        run_concurrently(
            spark, (partial(df.write.parquet, f"{temp_dir}/{n}") for n, df in batches)
        )
        job = build_job(
            Warehouse.temporary(spark),
            read_raw_admissions_stream(spark, f"{temp_dir}/inbox"),
        )
        for batch_index in range(DELIVERIES):
            folders.move(
                spark, f"{temp_dir}/{batch_index}", f"{temp_dir}/inbox/{batch_index}"
            )
            job.run_available()
    return job.result()


def stream_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest admission files as they land and return valid records from files with valid headers."""
    warehouse = Warehouse.temporary(spark)
    job = intake.ingest_drops(warehouse)
    land = partial(land_drop, warehouse)
    with working_folder(spark) as source_dir:
        run_dates = list_run_dates(
            spark, DropTables(spark, data_dir).unpack(root=source_dir)
        )
        for batch in batched(run_dates, max(len(run_dates) // DELIVERIES, 1)):
            run_concurrently(
                spark, (partial(land, f"{source_dir}/{day}", day) for day in batch)
            )
            job.run_available()
    return job.result().select("run_date", "file_path", *FACT_COLUMNS)


def stream_admission_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated admission records."""
    return _replay(History(spark, data_dir), intake.distinct_admissions)


def stream_weekly_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly admission totals per department, including late-arriving records."""
    return _replay(History(spark, data_dir), totals.weekly_admissions)


def stream_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bed movements and occupancy per department."""
    return _replay(History(spark, data_dir), totals.occupancy)


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admission reject rate per run date, with an alert for high rates."""
    return _replay(History(spark, data_dir), totals.reject_monitor)


def stream_treatment_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly treatment spend by age band and cost band."""
    history = History(spark, data_dir)
    patients = materialize(history.patient_ages)
    treatments = materialize(history.treatments)
    build_job = partial(
        totals.treatment_spend, patients=patients, treatments=treatments
    )
    return _replay(history, build_job)


def stream_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final 30-day readmissions after all late-arriving admissions are processed."""
    return _replay(History(spark, data_dir), readmissions.readmissions)


def stream_readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's chains of consecutive readmissions."""
    return _replay(History(spark, data_dir), readmissions.readmission_chains)
