"""Upserts that keep the latest record per key, regardless of batch arrival order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import (
    accepted,
    rejected,
    require_admission_id,
    screened_once,
)
from wardmart.cleansing.masters import clean_patients
from wardmart.entities import PATIENTS, STAY_SCHEMA, Entity
from wardmart.functions.dates import isin_dates, truncate_to_month
from wardmart.mart.models import current_stays, with_band
from wardmart.operators.latest import latest_per_key
from wardmart.operators.projection import distinct_dates
from wardmart.operators.sieve import sieve, split_by_bloom_filters
from wardmart.session import run_concurrently
from wardmart.sources.journal import PartitionEditor
from wardmart.sources.scratch import COMPACT_CODEC, materialize, working_folder
from wardmart.sources.tables import Table
from wardmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MergedDimension:
    """A merge-on-read dimension: batches are appended, then deduplicated by key at read time.

    The table is compacted once appended rows outnumber compacted rows, so on average each row
    is written at most a few times, regardless of the dimension's size.
    """

    entity: Entity
    table: Table

    @classmethod
    def at(cls, warehouse: Warehouse, name: str, entity: Entity) -> "MergedDimension":
        schema = f"{entity.typed_schema}, first_run_date date, appended boolean"
        return cls(entity, warehouse.table(name, schema))

    def read(self) -> DataFrame:
        """Return the latest row for each id, with its first_run_date and last_run_date."""
        latest_df = with_band(self.entity, self._settle(self.table.read()))
        dimension_columns = latest_df.drop("first_run_date", "run_date").columns
        return latest_df.selectExpr(
            *dimension_columns, "first_run_date", "run_date AS last_run_date"
        )

    def merge(self, records_df: DataFrame) -> None:
        """Upsert cleaned records. Replaying all or part of a batch is idempotent."""
        if not self.table.exists():
            self._store_settled(records_df)
            return
        self.table.append(self._settle(records_df).withColumn("appended", F.lit(True)))
        if self.table.read().selectExpr("2 * count_if(appended) > count(*)").first()[0]:
            self._store_settled(self.table.read())

    def _settle(self, records_df: DataFrame) -> DataFrame:
        return latest_per_key(records_df, [self.entity.key], self.entity.fields[1:])

    def _store_settled(self, records_df: DataFrame) -> None:
        self.table.replace(
            self._settle(records_df).withColumn("appended", F.lit(False))
        )


def get_merged_admissions_table(warehouse: Warehouse) -> Table:
    """Return the table of each admission's latest version, partitioned by admission month."""
    schema = f"{STAY_SCHEMA}, run_date date, first_run_date date, admission_month date"
    return warehouse.table("merged/admissions", schema, "admission_month")


def get_rejected_admissions_table(warehouse: Warehouse) -> Table:
    """Return the table of invalid and blank-id rows from all merged batches, in raw form."""
    return warehouse.table(
        "merged/set_aside", warehouse.dead_letters.schema, "run_date"
    )


def get_merged_patients_dimension(warehouse: Warehouse) -> MergedDimension:
    """Return the dimension holding the latest record for each patient."""
    return MergedDimension.at(warehouse, "merged/patients", PATIENTS)


def merge_admissions(warehouse: Warehouse, raw_admissions_df: DataFrame) -> None:
    """Upsert raw admissions from full or partial drops, quarantining invalid and blank-id rows."""
    with screened_once(raw_admissions_df) as validated_df:
        validated_df = require_admission_id(validated_df)
        writes = [
            lambda: _upsert(
                get_merged_admissions_table(warehouse), accepted(validated_df)
            ),
            lambda: get_rejected_admissions_table(warehouse).add_missing(
                rejected(validated_df)
            ),
        ]
        run_concurrently(warehouse.spark, writes)


def merge_patients(warehouse: Warehouse, raw_patients_df: DataFrame) -> None:
    """Upsert raw patient records. A late-arriving older record never overwrites a newer one."""
    get_merged_patients_dimension(warehouse).merge(clean_patients(raw_patients_df))


def deduplicate_stays(admissions_df: DataFrame) -> DataFrame:
    """Return the latest version of each admission, with `admission_month` added."""
    return current_stays(admissions_df).withColumn(
        "admission_month", truncate_to_month("admission_date")
    )


def read_existing_versions(
    incoming_df: DataFrame, table: Table, work_dir: str, *columns: str
) -> DataFrame:
    """Read only `admission_id` and `columns` for the existing stays that match an incoming id."""
    existing_df = table.read().select("admission_id", *columns)
    candidates_df, _ = split_by_bloom_filters(
        existing_df, {"admission_id": sieve(incoming_df, "admission_id", work_dir)}
    )
    return materialize(
        candidates_df.join(incoming_df, "admission_id", "semi"), work_dir
    )


def merge_stays(
    existing_df: DataFrame, incoming_df: DataFrame, matched_df: DataFrame, work_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Merge two deduplicated sets of stays and return (new or merged rows, unaffected rows).

    `matched_df` holds the ids present in both sets. Bloom filters keep most other stays out of
    the shuffle.
    """
    bloom_filters = {"admission_id": sieve(matched_df, "admission_id", work_dir)}
    existing_candidates_df, unaffected_df = split_by_bloom_filters(
        existing_df.select(incoming_df.columns), bloom_filters
    )
    incoming_candidates_df, new_df = split_by_bloom_filters(incoming_df, bloom_filters)
    return (
        new_df.unionByName(
            deduplicate_stays(
                existing_candidates_df.unionByName(incoming_candidates_df)
            )
        ),
        unaffected_df,
    )


def _upsert(table: Table, admissions_df: DataFrame) -> None:
    """Rewrite the month partitions that receive an incoming stay or hold an existing version of one."""
    editor = PartitionEditor(table)
    if not table.exists():
        table.replace(deduplicate_stays(admissions_df))
        return
    with working_folder(table.spark) as work_dir:
        incoming_df = materialize(
            deduplicate_stays(admissions_df), work_dir, COMPACT_CODEC
        )
        partition_column = table.partition_by
        matched_df = read_existing_versions(
            incoming_df, table, work_dir, partition_column
        )
        months_to_rewrite = distinct_dates(
            matched_df.union(incoming_df.select(matched_df.columns)), partition_column
        )
        existing_df = table.read().filter(
            isin_dates(partition_column, months_to_rewrite)
        )
        editor.rewrite(
            months_to_rewrite,
            *merge_stays(existing_df, incoming_df, matched_df, work_dir),
        )
