"""Purging of patients whose retention period has expired.

The purge covers the record history, the dead-letter table and the mart. Landed files and the
outputs of other jobs are not modified.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.entities import ADMISSIONS, PATIENTS
from wardmart.functions.dates import isin_dates
from wardmart.functions.text import strip
from wardmart.operators.lookup import enrich
from wardmart.operators.projection import union_all
from wardmart.operators.sieve import sieve, split_by_bloom_filters
from wardmart.session import run_concurrently
from wardmart.sources.journal import PartitionEditor
from wardmart.sources.scratch import materialize, create_local_relation, working_folder
from wardmart.sources.tables import Table
from wardmart.sources.warehouse import Warehouse

RETENTION_DAYS = 730

_PURGE_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_erased bigint, patients_erased bigint, "
    "rows_kept bigint, patients_kept bigint"
)


def purge_expired_patients(
    warehouse: Warehouse,
    retention_days: int = RETENTION_DAYS,
    database: str | None = None,
) -> DataFrame:
    """Delete every row that references an expired patient and return per-table counts.

    A patient expires once their latest record is more than `retention_days` older than the latest
    record overall. Expiry is derived from the history, which is purged last so that rerunning an
    interrupted purge finds the same patients. Pass the `database` the mart is published in, if any.
    """
    derived_tables = {"dead_letter": warehouse.dead_letters}
    derived_tables |= {
        entity.model: warehouse.model(entity) for entity in (ADMISSIONS, PATIENTS)
    }
    history_tables = {
        f"raw_{entity.name}": warehouse.records(entity)
        for entity in (ADMISSIONS, PATIENTS)
    }
    editors = {
        name: PartitionEditor(table)
        for name, table in (derived_tables | history_tables).items()
    }
    table_dfs = {
        name: table.read() for name, table in (derived_tables | history_tables).items()
    }

    def purge_table(name: str, table: Table) -> tuple:
        rows_before = table_dfs[name].count()
        candidate_df, unaffected_df = split_by_bloom_filters(
            _with_patient_key(table_dfs[name]), bloom_filters
        )
        flagged_df = enrich(candidate_df, {"patient": expired_df})
        *deleted_counts, affected_partitions = flagged_df.selectExpr(
            "count(expired)",
            "count(DISTINCT IF(expired, patient, NULL))",
            f"collect_set(IF(expired, {table.partition_by or 'NULL'}, NULL))",
        ).first()
        retained_df = flagged_df.filter("expired IS NULL")
        if table.partition_by:
            predicate = isin_dates(table.partition_by, affected_partitions)
            editors[name].rewrite(
                affected_partitions,
                retained_df.filter(predicate),
                unaffected_df.filter(predicate),
            )
        elif rows_before:
            table.replace(
                union_all([retained_df, unaffected_df]),
                database and f"{database}.{name}",
            )
        editors[name].forget_last_change()
        table.forget_previous()
        retained_counts = (
            _with_patient_key(table.read())
            .agg(F.count("*"), F.count_distinct("patient"))
            .first()
        )
        return name, rows_before, *deleted_counts, *retained_counts

    report_rows = []
    with working_folder(warehouse.spark) as work_dir:
        history_df = union_all(table_dfs[name] for name in history_tables)
        expired_df = _find_expired_patients(history_df, retention_days, work_dir)
        bloom_filters = {"patient": sieve(expired_df, "patient", work_dir)}
        for tables in (derived_tables, history_tables):
            report_rows += run_concurrently(
                warehouse.spark,
                (partial(purge_table, *item) for item in tables.items()),
            )
    return create_local_relation(warehouse.spark, report_rows, _PURGE_REPORT_SCHEMA)


def _with_patient_key(df: DataFrame) -> DataFrame:
    """Add the stripped patient ID as the `patient` join key. Null and blank IDs yield null."""
    return df.withColumn("patient", F.nullif(strip("patient_id"), F.lit("")))


def _find_expired_patients(
    history_df: DataFrame, retention_days: int, work_dir: str
) -> DataFrame:
    last_seen_df = materialize(
        _with_patient_key(history_df)
        .groupBy("patient")
        .agg(F.max("run_date").alias("seen")),
        work_dir,
    )
    as_of_date = last_seen_df.agg(F.max("seen")).first()[0] or date.today()
    is_expired = F.isnotnull("patient") & (
        F.datediff(F.lit(as_of_date), "seen") > retention_days
    )
    return last_seen_df.filter(is_expired).select(
        "patient", F.lit(True).alias("expired")
    )
