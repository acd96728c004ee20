"""Test that table replacement is atomic."""

from contextlib import contextmanager

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import make_admission, raw, collect_sorted_rows
from wardmart.cleansing.admissions import clean_admissions, stamp_ingested_at
from wardmart.entities import ADMISSIONS
from wardmart.mart.publish import store_model
from wardmart.sources.tables import Table


@contextmanager
def writes_fail_midway():
    """Make the write task fail at the synthetic admission "bad", after processing earlier rows."""
    apply_layout = Table._laid_out
    row_check = F.assert_true(
        (F.col("admission_id") != "bad") | (F.rand() > 1.0 + F.rand())
    )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            Table,
            "_laid_out",
            lambda *args: apply_layout(*args).filter(row_check.isNull()),
        )
        yield


@pytest.fixture(params=["staging", "fact"])
def table_and_replace(request, spark, warehouse):
    table = warehouse.fact if request.param == "fact" else warehouse.staging(ADMISSIONS)

    def replace(*ids: str) -> None:
        records = [
            make_admission(id, f"2024-0{month}-01") for month, id in enumerate(ids, 1)
        ]
        df = stamp_ingested_at(clean_admissions(raw(spark, records)))
        if table == warehouse.fact:
            store_model(warehouse, ADMISSIONS, df)
        else:
            table.replace(df)

    return table, replace


def collect_admission_ids(df) -> list[str]:
    return [id for (id,) in collect_sorted_rows(df, "admission_id")]


def test_failed_replace_preserves_existing_rows(table_and_replace):
    table, replace = table_and_replace
    for committed_ids in (["A1"], ["A2", "A3"]):
        replace(*committed_ids)
        with writes_fail_midway():
            replace("X1", "X2", "bad")
        assert collect_admission_ids(table.read(required=True)) == committed_ids
    replace()
    assert collect_admission_ids(table.read(required=True)) == []


def test_failed_first_write_does_not_create_table(table_and_replace):
    table, replace = table_and_replace
    with writes_fail_midway():
        replace("X1", "X2", "bad")
    with pytest.raises(FileNotFoundError):
        table.read(required=True)


def test_reader_keeps_snapshot_during_replace(table_and_replace):
    table, replace = table_and_replace
    replace("A1", "A2")
    snapshot = table.read()
    replace("A3")
    assert (collect_admission_ids(snapshot), collect_admission_ids(table.read())) == (
        ["A1", "A2"],
        ["A3"],
    )


def test_append_ignores_uncommitted_files_from_killed_job(spark, warehouse):
    table = warehouse.table("inbox", ADMISSIONS.raw_schema)
    raw(spark, [make_admission("X1")]).write.parquet(
        f"{table.path}/_temporary/0/task_0_0_m_0"
    )
    table.append(raw(spark, [make_admission("A1")]))
    assert collect_admission_ids(table.read()) == ["A1"]


def test_partition_discovery_task_count_is_bounded(spark, warehouse):
    table = warehouse.table("nights", "id bigint, night date", "night")
    table.replace(
        spark.range(100).selectExpr("id", "date_from_unix_date(int(id)) AS night")
    )
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    original_conf = spark.conf.getAll
    existing_job_ids = set(tracker.getJobIdsForGroup())
    assert table.read().count() == 100
    jobs = [
        tracker.getJobInfo(job)
        for job in set(tracker.getJobIdsForGroup()) - existing_job_ids
    ]
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    assert max(stage.numTasks for stage in stages) <= context.defaultParallelism + 1
    assert spark.conf.getAll == original_conf
