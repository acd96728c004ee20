"""The record history: five raw tables of past file drops and the models derived from them."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import clean_admissions, stamp_ingested_at
from wardmart.cleansing.masters import clean_master
from wardmart.entities import (
    ADMISSION_IDS,
    ADMISSIONS,
    DEPARTMENTS,
    DOCTORS,
    ENTITIES,
    PATIENTS,
    TREATMENTS,
    Entity,
)
from wardmart.functions.text import clean_text
from wardmart.mart import models
from wardmart.sources.scratch import materialize


@dataclass(frozen=True)
class History:
    """Lazy views over the `raw_<entity>.parquet` tables in `data_dir`."""

    spark: SparkSession
    data_dir: str

    def raw(self, entity: Entity) -> DataFrame:
        """Read the entity's raw records."""
        path = f"{self.data_dir}/{entity.raw_table}"
        return self.spark.read.schema(entity.raw_schema).parquet(path)

    def cleaned(self, entity: Entity) -> DataFrame:
        """Return the entity's valid, typed records without deduplicating them."""
        raw_df = self.raw(entity)
        return (
            clean_admissions(raw_df)
            if entity == ADMISSIONS
            else clean_master(entity, raw_df)
        )

    def staged(self) -> dict[Entity, DataFrame]:
        """Return all five cleaned tables as a load would stage them, with `ingested_at` set to now."""
        cleaned_dfs = {entity: self.cleaned(entity) for entity in ENTITIES}
        return cleaned_dfs | {ADMISSIONS: stamp_ingested_at(cleaned_dfs[ADMISSIONS])}

    def dimension(self, entity: Entity) -> DataFrame:
        return models.dimension(entity, self.cleaned(entity))

    @property
    def admissions(self) -> DataFrame:
        """The fact rows without the readmission flag, avoiding a shuffle when it is not needed."""
        return self.cleaned(ADMISSIONS).drop("readmission_flag")

    @property
    def ids(self) -> DataFrame:
        """The cleaned IDs of all admission records, for detecting skewed keys without parsing."""
        return self.raw(ADMISSIONS).select(
            *(clean_text(field).alias(field) for field in ADMISSION_IDS)
        )

    @property
    def fact(self) -> DataFrame:
        """Every valid admission record, with its computed readmission flag."""
        return models.fact_admissions(self.admissions, ids=self.ids)

    @property
    def fact_for_counting(self) -> DataFrame:
        """The fact table without tie-breakers for a patient's same-day rows, to sort fewer columns.

        Readmission counts match `fact` per patient or date, but not per doctor or department.
        """
        return models.fact_admissions(self.admissions, ties=(), ids=self.ids)

    @property
    def stays(self) -> DataFrame:
        """The latest version of each admission."""
        return models.current_stays(self.admissions)

    def stored_stays(self) -> DataFrame:
        """Materialize `stays` in scratch storage for jobs that read them repeatedly."""
        return materialize(self.stays)

    @property
    def patients(self) -> DataFrame:
        return self.dimension(PATIENTS)

    @property
    def patient_ages(self) -> DataFrame:
        return models.patient_ages(self.cleaned(PATIENTS))

    @property
    def doctors(self) -> DataFrame:
        return self.dimension(DOCTORS)

    @property
    def departments(self) -> DataFrame:
        return self.dimension(DEPARTMENTS)

    @property
    def treatments(self) -> DataFrame:
        return self.dimension(TREATMENTS)

    def run_date_span(self, entity: Entity = ADMISSIONS) -> tuple[date, date]:
        """Return the earliest and latest run dates; both default to today if there are no records."""
        min_date, max_date = (
            self.raw(entity).agg(F.min("run_date"), F.max("run_date")).first()
        )
        return min_date or date.today(), max_date or date.today()

    def newest_run_date(self) -> date:
        """Return the latest admissions run date, which serves as the history's as-of date."""
        return self.run_date_span()[1]

    def batches(self, entity: Entity, num_batches: int = 3) -> list[DataFrame]:
        """Split the raw records into `num_batches` equal run-date ranges, oldest first."""
        min_date, max_date = self.run_date_span(entity)
        span_days = (max_date - min_date).days
        cutoffs = [
            min_date + timedelta(span_days * i // num_batches)
            for i in range(1, num_batches)
        ]
        batches, remaining_df = [], self.raw(entity)
        for cutoff in cutoffs:
            batches.append(remaining_df.filter(F.col("run_date") <= cutoff))
            remaining_df = remaining_df.filter(F.col("run_date") > cutoff)
        return [*batches, remaining_df]
