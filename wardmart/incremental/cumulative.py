"""Cumulative star schema that merges in each nightly drop instead of doing a full refresh.

Keeping the full history detects readmissions across drops, and lets a correction set or clear
the readmission flags of other stays.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import (
    CORRUPT,
    accepted,
    require_admission_id,
    validate_admissions,
)
from wardmart.cleansing.masters import clean_master
from wardmart.entities import ADMISSION_DATES, ADMISSIONS, ENTITIES, MASTERS, Entity
from wardmart.functions.dates import (
    isin_dates,
    length_of_stay,
    truncate_to_month,
    get_months_in_offset_range,
)
from wardmart.functions.text import clean_text
from wardmart.incremental import merge
from wardmart.ingest.audit import STARTED, write_run_audit
from wardmart.ingest.load import RowCounts
from wardmart.ingest.records import read_all_records
from wardmart.ingest.validation import (
    LOADED,
    ValidationResult,
    classify_files,
    get_validation_result,
)
from wardmart.mart.models import READMISSION_DAYS, Star, fact_admissions
from wardmart.operators.projection import distinct_dates, union_all
from wardmart.operators.sieve import sieve, split_by_bloom_filters
from wardmart.session import run_concurrently
from wardmart.sources.journal import PartitionEditor
from wardmart.sources.scratch import COMPACT_CODEC, materialize, working_folder
from wardmart.sources.tables import Table
from wardmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CumulativeMart:
    """The warehouse tables under cumulative/. Drops can be merged in any order and replayed."""

    warehouse: Warehouse

    @property
    def fact(self) -> Table:
        """The latest version and readmission flag of each admission, partitioned by admission month."""
        schema = f"{merge.get_merged_admissions_table(self._own).schema}, readmission_flag boolean"
        return replace(self._own.fact, schema=schema)

    @property
    def audit(self) -> Table:
        """The audit table with the status and row counts of each run date."""
        return self._own.load_audit

    def dimension(self, entity: Entity) -> merge.MergedDimension:
        return merge.MergedDimension.at(self._own, f"mart/{entity.model}", entity)

    def set_aside(self, entity: Entity) -> Table:
        """Return the table of the entity's corrupt, invalid and blank-id records across all runs."""
        schema = f"{entity.raw_schema}, reject_reason string"
        return self._own.table(f"set_aside/{entity.name}", schema, "run_date")

    def star(self) -> Star:
        run_date_columns = ("first_run_date", "last_run_date")
        return Star(
            self.fact.read(),
            *(self.dimension(e).read().drop(*run_date_columns) for e in MASTERS),
        )

    def add_history(self, raw_dfs: Mapping[Entity, DataFrame]) -> None:
        """Merge raw historical records, typically as the mart's initial backfill."""
        self._add(
            {
                entity: raw_dfs[entity].withColumn("corrupt", F.lit(False))
                for entity in raw_dfs
            }
        )

    def add_drop(self, run_date: date) -> ValidationResult:
        """Merge all CSV and JSON records landed for the date, unless the drop fails validation."""
        result = get_validation_result(self.warehouse, run_date)
        if not result.passed:
            log.warning("%s", result)
            write_run_audit(self._own, result, {})
            return result
        write_run_audit(self._own, replace(result, status=STARTED), {})
        drops = self.warehouse.drops([run_date])
        files_df = classify_files(drops)
        present_entities = [
            entity for entity in ENTITIES if result.entity_files[entity.name]
        ]
        with working_folder(self.warehouse.spark) as work_dir:
            jobs = [
                partial(
                    materialize,
                    read_all_records(drops, files_df, e),
                    work_dir,
                    COMPACT_CODEC,
                )
                for e in present_entities
            ]
            parsed_dfs = run_concurrently(self.warehouse.spark, jobs)
            counts = self._add(dict(zip(present_entities, parsed_dfs, strict=True)))
        write_run_audit(self._own, replace(result, status=LOADED), counts)
        return result

    @property
    def _own(self) -> Warehouse:
        return self.warehouse.part("cumulative")

    def _add(self, entity_dfs: Mapping[Entity, DataFrame]) -> dict[Entity, RowCounts]:
        jobs = (partial(self._add_records, *item) for item in entity_dfs.items())
        return dict(
            zip(entity_dfs, run_concurrently(self.warehouse.spark, jobs), strict=True)
        )

    def _add_records(self, entity: Entity, records_df: DataFrame) -> RowCounts:
        """Merge records backed by a stored table, which is rescanned rather than copied."""
        validated_df = _with_reject_reason(entity, records_df)
        with working_folder(self.warehouse.spark) as work_dir:
            rejected_df = materialize(
                validated_df.filter("reject_reason IS NOT NULL"), work_dir
            )
            if rejected_count := rejected_df.count():
                self.set_aside(entity).add_missing(rejected_df)
            if entity == ADMISSIONS:
                patient_ids_df = records_df.select(
                    clean_text("patient_id").alias("patient_id")
                )
                self._add_stays(
                    _get_latest_valid_stays(records_df, work_dir),
                    patient_ids_df,
                    work_dir,
                )
            else:
                self.dimension(entity).merge(
                    clean_master(entity, validated_df.filter("NOT corrupt"))
                )
        return RowCounts(records_df.count() - rejected_count, rejected_count)

    def _add_stays(
        self, incoming_df: DataFrame, patient_ids_df: DataFrame, work_dir: str
    ) -> None:
        """Upsert stays, rewriting the months up to 30 days after each added or removed admission date.

        Flags are recomputed only for patients who gain or lose a stay. Other stays are copied as is.
        """
        editor = PartitionEditor(self.fact)
        if not self.fact.exists():
            self.fact.replace(_with_readmission_flag(incoming_df, patient_ids_df))
            return
        incoming_df = materialize(incoming_df, work_dir, COMPACT_CODEC)
        matched_df = merge.read_existing_versions(
            incoming_df, self.fact, work_dir, "patient_id", "admission_date"
        )
        changes_df = matched_df.union(incoming_df.select(matched_df.columns))
        months_to_rewrite = get_months_in_offset_range(
            distinct_dates(changes_df, "admission_date"), 0, READMISSION_DAYS
        )
        months_to_read = get_months_in_offset_range(
            months_to_rewrite, -READMISSION_DAYS, 0
        )
        existing_df = self.fact.read().filter(
            isin_dates("admission_month", months_to_read)
        )
        affected_df, unaffected_df = split_by_bloom_filters(
            existing_df, {"patient_id": sieve(changes_df, "patient_id", work_dir)}
        )
        affected_ids_df = affected_df.select("patient_id").union(
            incoming_df.select("patient_id")
        )
        flagged_df = _with_readmission_flag(
            union_all(
                merge.merge_stays(affected_df, incoming_df, matched_df, work_dir)
            ),
            affected_ids_df,
        )
        partition_filter = isin_dates("admission_month", months_to_rewrite)
        editor.rewrite(
            months_to_rewrite,
            flagged_df.filter(partition_filter),
            unaffected_df.filter(partition_filter),
        )


def _with_reject_reason(entity: Entity, records_df: DataFrame) -> DataFrame:
    """Add a `reject_reason` column, which is null for records that can be merged."""
    reason = F.when(F.col("corrupt"), CORRUPT)
    if entity == ADMISSIONS:
        records_df = require_admission_id(validate_admissions(records_df))
        reason = reason.otherwise(F.col("reject_reason"))
    return records_df.withColumn("reject_reason", reason)


def _get_latest_valid_stays(records_df: DataFrame, work_dir: str) -> DataFrame:
    """Return the latest valid version of each admission. Unique ids need no deduplication."""
    keyed_df = records_df.withColumn("id", clean_text("admission_id"))
    duplicate_id_filter = sieve(
        keyed_df.groupBy("id").count().filter("count > 1"), "id", work_dir
    )
    duplicates_df, unique_df = (
        accepted(_with_reject_reason(ADMISSIONS, df))
        for df in split_by_bloom_filters(keyed_df, {"id": duplicate_id_filter})
    )
    deduplicated_df = merge.deduplicate_stays(duplicates_df)
    date_columns = {
        "first_run_date": F.col("run_date"),
        "admission_month": truncate_to_month("admission_date"),
    }
    return deduplicated_df.union(
        unique_df.withColumns(date_columns).select(deduplicated_df.columns)
    )


def _with_readmission_flag(stays_df: DataFrame, patient_ids_df: DataFrame) -> DataFrame:
    """Add `readmission_flag`. Date-derived columns are recomputed to keep them out of the shuffle."""
    derived_columns = {
        "length_of_stay": length_of_stay(*ADMISSION_DATES),
        "admission_month": truncate_to_month("admission_date"),
    }
    return fact_admissions(
        stays_df.drop(*derived_columns), ids=patient_ids_df
    ).withColumns(derived_columns)
