"""Streaming readmission results per patient, which late-arriving records can update.

Each micro-batch is pre-aggregated by patient and day before the stateful aggregation, so the skewed
placeholder patient key adds daily totals to the state instead of raw rows. The state store returns
daily totals only for the patients in the batch. Their results are recomputed and the delta is
written to a changelog. A batch reads no other data written by earlier batches.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import clean_admissions
from wardmart.journeys import episodes
from wardmart.sources.scratch import materialize, working_folder
from wardmart.sources.warehouse import Warehouse
from wardmart.streaming.jobs import StreamJob, rocksdb_state_settings

_DAY = ["patient_id", "admission_date"]
_TOTALS = ["admissions", "total_days"]
_DAY_SCHEMA = (
    "patient_id string, admission_date date, admissions bigint, total_days bigint"
)

# Per Python task: rows to buffer before aggregating, and patient-day totals to retain after a flush.
MAX_BUFFERED_ROWS = 200_000
MAX_RETAINED_DAYS = 20_000


def readmissions(warehouse: Warehouse, raw_stream: DataFrame) -> StreamJob:
    """Build a job that tracks each patient's readmission dates and preceding admission dates."""
    schema = (
        "patient_id string, admission_date date, prev_admission_date date, admissions bigint, "
        "readmissions bigint"
    )
    return _build_changelog_job(
        warehouse, raw_stream, "readmissions", schema, episodes.readmission_days
    )


def readmission_chains(warehouse: Warehouse, raw_stream: DataFrame) -> StreamJob:
    """Build a job that tracks readmission chains. A late record can extend a chain or merge two."""
    schema = "patient_id string, chain_start date, chain_end date, admissions bigint, total_days bigint"
    return _build_changelog_job(
        warehouse, raw_stream, "readmission_chains", schema, episodes.readmission_chains
    )


def _build_changelog_job(
    warehouse: Warehouse,
    raw_stream: DataFrame,
    table_name: str,
    schema: str,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Build a job that logs result rows with a `change` of 1 for inserts and -1 for retractions."""
    changelog = warehouse.batch_log(f"live/{table_name}", f"{schema}, change bigint")

    def compute_results(patient_days: DataFrame, change: int) -> DataFrame:
        totals = patient_days.groupBy(_DAY).agg(
            *(F.sum(measure).alias(measure) for measure in _TOTALS)
        )
        return transform(totals).withColumn("change", F.lit(change))

    def write_changes(batch_df: DataFrame, batch_id: int) -> None:
        with working_folder(warehouse.spark) as scratch_dir:
            patient_days = materialize(batch_df, scratch_dir)
            changes = compute_results(patient_days, 1).union(
                compute_results(patient_days.filter("NOT is_new"), -1)
            )
            changelog.replace_partition(_net_changes(changes), batch_id)

    def read_current_results() -> DataFrame:
        return _net_changes(changelog.read().drop("batch_id")).drop("change")

    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    batch_time = F.current_timestamp()
    updated_patient_days = (
        _patient_day_totals_per_batch(clean_admissions(raw_stream))
        .withColumn("arrived", batch_time)
        .groupBy("patient_id")
        .agg(
            F.collect_list(F.struct("admission_date", *_TOTALS, "arrived")).alias(
                "days"
            )
        )
        .select("patient_id", F.inline("days"))
        .select(*_DAY, *_TOTALS, (F.col("arrived") == batch_time).alias("is_new"))
    )
    writer = updated_patient_days.writeStream.outputMode("update").foreachBatch(
        write_changes
    )
    return StreamJob(
        writer, changelog, read_current_results, rocksdb_state_settings(warehouse.spark)
    )


def _patient_day_totals_per_batch(admissions: DataFrame) -> DataFrame:
    """Sum each micro-batch by patient and day, using `mapInArrow` to avoid a stateful aggregate."""
    return (
        admissions.selectExpr(*_DAY, "1L AS admissions", "length_of_stay AS total_days")
        .mapInArrow(_preaggregate_patient_days, _DAY_SCHEMA)
        .repartition(*_DAY)
        .mapInArrow(_preaggregate_patient_days, _DAY_SCHEMA)
    )


def _preaggregate_patient_days(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate by patient and day in bounded memory. A key may yield several partial sums.

    The most frequent keys stay buffered across flushes, so a placeholder patient's daily totals
    are not split.
    """
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_BUFFERED_ROWS:
            totals = _sum_by_patient_day(buffer).sort_by([("admissions", "descending")])
            yield from totals[MAX_RETAINED_DAYS:].to_batches()
            buffer = totals[:MAX_RETAINED_DAYS].to_batches()
    if buffer:
        yield from _sum_by_patient_day(buffer).to_batches()


def _sum_by_patient_day(batches: list[pa.RecordBatch]) -> pa.Table:
    table = pa.Table.from_batches(batches)
    totals = table.group_by(_DAY, use_threads=False).aggregate(
        [(measure, "sum") for measure in _TOTALS]
    )
    return totals.rename_columns([*_DAY, *_TOTALS]).cast(table.schema)


def _net_changes(changes: DataFrame) -> DataFrame:
    group_keys = changes.drop("change").columns
    return (
        changes.groupBy(group_keys)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
