"""Storage layout of all folders and tables under the warehouse root."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from wardmart.entities import (
    ADMISSIONS,
    DEPARTMENTS,
    DOCTORS,
    PATIENTS,
    STAY_SCHEMA,
    TREATMENTS,
    Entity,
)
from wardmart.sources.drop_folder import DropFolder, list_run_dates
from wardmart.sources.scratch import create_scratch_folder
from wardmart.sources.tables import Table

_DIMENSION_SCHEMAS = {
    PATIENTS: "patient_id string, age bigint, gender string, city string, age_band string",
    DOCTORS: "doctor_id string, name string, specialization string",
    DEPARTMENTS: "department_id string, department_name string",
    TREATMENTS: (
        "treatment_id string, treatment_name string, treatment_cost double, cost_band string"
    ),
}
_FACT_SCHEMA = (
    f"{STAY_SCHEMA}, readmission_flag boolean, run_date date, ingested_at timestamp, "
    "reflagged_on date, admission_month date"
)
_DEAD_LETTER_SCHEMA = (
    f"{ADMISSIONS.raw_schema}, reject_reason string, missing_fields string"
)
_AUDIT_SCHEMA = (
    "run_date date, entity string, status string, file_count bigint, "
    "rows_read bigint, rows_loaded bigint, rows_rejected bigint"
)


@dataclass(frozen=True)
class Warehouse:
    """Defines the folders and tables under `root`, which must be accessible to all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared scratch storage, deleted on application exit."""
        return cls(spark, create_scratch_folder(spark))

    @property
    def raw_folder(self) -> str:
        """Landing zone for raw files, with one folder per run date."""
        return f"{self.root}/raw"

    @property
    def archive_folder(self) -> str:
        """Archived copies of landed files, with one folder per run date."""
        return f"{self.root}/archive"

    @property
    def history_folder(self) -> str:
        """Raw records of all ingested drops, in the layout that the built-in queries expect."""
        return f"{self.root}/history"

    @property
    def run_log_folder(self) -> str:
        """One small log file per command run, with one folder per run date."""
        return f"{self.root}/run_log"

    @property
    def mart_folder(self) -> str:
        """Location of the star schema tables."""
        return f"{self.root}/mart"

    def landed_dates(self, start: date = date.min, end: date = date.max) -> list[date]:
        """Return the run dates with landed files from `start` to `end` inclusive, oldest first."""
        return [
            day
            for day in list_run_dates(self.spark, self.raw_folder)
            if start <= day <= end
        ]

    def drops(self, run_dates: Iterable[date] | None = None) -> DropFolder:
        """Return the landed drops, optionally filtered to `run_dates`."""
        return DropFolder(self.spark, self.raw_folder, run_dates)

    def part(self, name: str) -> "Warehouse":
        """Return a warehouse rooted in a subfolder, for a mart stored alongside the nightly one."""
        return Warehouse(self.spark, f"{self.root}/{name}")

    def table(self, name: str, schema: str, partition_by: str | None = None) -> Table:
        """Return the table in the folder `name` under the root."""
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by)

    def batch_log(self, name: str, schema: str) -> Table:
        """Return a table partitioned by micro-batch ID, so that batch retries are idempotent."""
        return self.table(name, f"{schema}, batch_id bigint", "batch_id")

    def records(self, entity: Entity) -> Table:
        """Return the entity's raw table, partitioned by run date."""
        path = f"{self.history_folder}/{entity.raw_table}"
        return Table(self.spark, path, entity.raw_schema, "run_date")

    def staging(self, entity: Entity) -> Table:
        """Return the entity's staging table of cleaned, typed records, including duplicates."""
        return self.table(f"staging/{entity.name}", entity.typed_schema)

    def model(self, entity: Entity) -> Table:
        """Return the entity's fact or dimension table in the star schema."""
        path = f"{self.mart_folder}/{entity.model}"
        if entity == ADMISSIONS:
            cluster_columns = ("department_id", "doctor_id")
            return Table(
                self.spark, path, _FACT_SCHEMA, "admission_month", cluster_columns
            )
        return Table(self.spark, path, _DIMENSION_SCHEMAS[entity])

    @property
    def fact(self) -> Table:
        return self.model(ADMISSIONS)

    @property
    def dead_letters(self) -> Table:
        """Rejected admissions in raw form, with the reject reason."""
        return self.table("dead_letters", _DEAD_LETTER_SCHEMA, "run_date")

    @property
    def load_audit(self) -> Table:
        """Load status, file count and row counts per run date and entity."""
        return self.table("load_audit", _AUDIT_SCHEMA, "run_date")
