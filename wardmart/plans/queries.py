"""End-to-end runs over the drops stored as tables in `data_dir`, each in its own warehouse."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardmart.entities import ADMISSIONS
from wardmart.ingest.validation import InvalidDropError, get_loadable_dates
from wardmart.mart.publish import read_star
from wardmart.plans import backfill, commands
from wardmart.plans.catch_up import catch_up
from wardmart.plans.nightly import run_nightly_pipeline
from wardmart.sources.drop_folder import list_run_dates
from wardmart.sources.drop_tables import DropTables
from wardmart.sources.scratch import working_folder
from wardmart.sources.tables import Table
from wardmart.sources.warehouse import Warehouse


def _build_warehouse_with_drops(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    DropTables(spark, data_dir).unpack(root=warehouse.raw_folder)
    return warehouse


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for each date in order and return the final star schema, denormalized."""
    warehouse = Warehouse.temporary(spark)
    with working_folder(spark) as source:
        for run_date in list_run_dates(
            spark, DropTables(spark, data_dir).unpack(root=source)
        ):
            run_nightly_pipeline(warehouse, f"{source}/{run_date}", run_date)
    return read_star(warehouse, required=False).wide()


def resume_nightly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure halfway through the backlog, resume, and return all dead letters.

    The failure occurs mid-run, after the dead letters are written but before the admissions are.
    """
    warehouse = _build_warehouse_with_drops(spark, data_dir)
    run_dates = get_loadable_dates(warehouse.drops())

    def inject_failure(run_date: date, table: Table) -> None:
        if run_date == run_dates[len(run_dates) // 2] and table == warehouse.staging(
            ADMISSIONS
        ):
            raise InterruptedError(f"Stopped within the night of {run_date}")

    with suppress(InterruptedError):
        catch_up(warehouse, before_write=inject_failure)
    catch_up(warehouse)
    return warehouse.dead_letters.read().select(
        "run_date", *ADMISSIONS.fields, "reject_reason"
    )


def backfill_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each admission across all valid drops."""
    warehouse = _build_warehouse_with_drops(spark, data_dir)
    backfill.backfill_admissions(warehouse)
    return backfill.admission_history(warehouse).read().drop("admission_month")


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four pipeline commands individually for each date and return the run log.

    The latest date runs twice: first with its drop missing, then with it present.
    """
    warehouse = Warehouse.temporary(spark)
    with working_folder(spark) as source:
        run_dates = list_run_dates(
            spark, DropTables(spark, data_dir).unpack(root=source)
        )
        for run_date in run_dates:
            for folder in (
                ["not-delivered", run_date] if run_date == run_dates[-1] else [run_date]
            ):
                with suppress(FileNotFoundError, InvalidDropError):
                    commands.land(warehouse, f"{source}/{folder}", run_date)
                    commands.validate(warehouse, run_date)
                    commands.load(warehouse, run_date)
                    commands.publish(warehouse, run_date)
    return commands.run_log(warehouse).drop("started_at", "ended_at", "reason")
