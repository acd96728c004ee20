"""Tests for star schema storage, publishing and data quality checks, using synthetic records."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    RUN_DATE,
    make_admission,
    assert_same_table,
    run_reference_query,
    raw,
    collect_sorted_rows,
)
from wardmart.cleansing.admissions import clean_admissions, stamp_ingested_at
from wardmart.cleansing.dead_letters import store_dead_letters
from wardmart.entities import ADMISSIONS, ENTITIES, STAY_SCHEMA
from wardmart.history import History
from wardmart.mart.models import Star, fact_admissions
from wardmart.mart.publish import build_mart, read_fact_period, store_model
from wardmart.quality import checks, suite
from wardmart.reports.publish import publish_reports
from wardmart.sources.scratch import create_local_relation


@pytest.fixture
def history(spark, data_root) -> History:
    return History(spark, str(data_root / "sf0.001"))


def write_fact_table(warehouse, *admission_dates: str) -> None:
    raw_df = raw(
        warehouse.spark, [make_admission(day, day, day) for day in admission_dates]
    )
    fact_df = fact_admissions(clean_admissions(raw_df))
    store_model(warehouse, ADMISSIONS, stamp_ingested_at(fact_df))


def test_day_30_is_a_readmission_and_day_31_is_not(spark):
    records = [
        make_admission("A1", "2024-01-01", "2024-02-20", readmission_flag="true"),
        make_admission("A2", "2024-01-31"),
        make_admission("A4", "2024-03-02", department_id="W2"),
        make_admission("A3", "2024-03-02"),
        make_admission("A5", "2024-03-03", patient_id="p1"),
    ]
    fact_df = fact_admissions(clean_admissions(raw(spark, records)))
    assert collect_sorted_rows(fact_df.filter("readmission_flag"), "admission_id") == [
        ("A2",),
        ("A4",),
    ]


def test_fact_table_is_partitioned_by_month_and_clustered(warehouse, history):
    build_mart(warehouse, history.staged())
    files = list(Path(warehouse.fact.folder).glob("*/*.parquet"))
    assert 36 <= len(files) <= len(warehouse.fact.partitions()) + 8
    for file in files:
        rows = pq.ParquetFile(file).read().to_pylist()
        months = {f"admission_month={row['admission_date']:%Y-%m}-01" for row in rows}
        cluster_keys = [(row["department_id"], row["doctor_id"]) for row in rows]
        assert months == {file.parent.name}
        assert cluster_keys == sorted(cluster_keys)
        assert all(row["ingested_at"] for row in rows)


def test_rebuild_removes_stale_partitions(warehouse):
    write_fact_table(warehouse, "2024-01-15", "2024-02-15")
    write_fact_table(warehouse, "0001-01-01", "2024-02-20", "9999-12-31")
    assert warehouse.fact.partitions() == [
        date.min,
        date(2024, 2, 1),
        date(9999, 12, 1),
    ]
    admission_dates = collect_sorted_rows(warehouse.fact.read(), "admission_date")
    assert admission_dates == [(date.min,), (date(2024, 2, 20),), (date.max,)]


def test_read_fact_period_prunes_partitions(warehouse):
    write_fact_table(
        warehouse, "2024-01-31", "2024-02-09", "2024-02-10", "2024-03-05", "2024-04-01"
    )
    for month in ("2024-01-01", "2024-04-01"):
        for file in Path(warehouse.fact.folder, f"admission_month={month}").glob(
            "*.parquet"
        ):
            file.write_text("made unreadable for this test")
    period_df = read_fact_period(warehouse, date(2024, 2, 10), date(2024, 3, 5))
    assert collect_sorted_rows(period_df, "admission_id") == [
        ("2024-02-10",),
        ("2024-03-05",),
    ]


def test_models_are_published_as_tables_and_staging_as_views(spark, warehouse, history):
    staged = history.staged()
    build_mart(
        warehouse, {entity: df.limit(3) for entity, df in staged.items()}, "published"
    )
    build_mart(warehouse, staged, "published")
    for entity in ENTITIES:
        stored_count = warehouse.model(entity).read().count()
        assert spark.table(f"published.{entity.model}").count() == stored_count > 3
        assert spark.table(f"stg_{entity.name}").count() == staged[entity].count()


def test_reports_are_published_from_stored_mart(warehouse, history):
    build_mart(warehouse, history.staged())
    published = publish_reports(warehouse)
    assert not published.pop("patient_sketches").read().isEmpty()
    for name, table in published.items():
        assert_same_table(table.read(), run_reference_query(name, history.data_dir))


def test_rerun_overwrites_only_its_dead_letter_partition(spark, warehouse):
    other_run_date = date(2024, 6, 2)
    invalid_rows = [
        make_admission("A1", "soon"),
        make_admission("A2", None, doctor_id=None, run_date=other_run_date),
    ]
    store_dead_letters(warehouse, raw(spark, invalid_rows))
    assert warehouse.dead_letters.partitions() == [RUN_DATE, other_run_date]
    store_dead_letters(warehouse, raw(spark, [make_admission("A1")]))
    dead_letters = collect_sorted_rows(
        warehouse.dead_letters.read(), "admission_id", "missing_fields"
    )
    assert dead_letters == [("A2", "doctor_id,admission_date")]


def test_only_not_null_check_reports_nulls(spark):
    rows = [(None, None), (None, None), ("", -1), ("", 0), ("a", 9)]
    df = create_local_relation(spark, rows, "k string, n int")
    parent_df = create_local_relation(spark, [("a",)], "k string")
    assert collect_sorted_rows(checks.check_unique(df, "k")) == [("", 2)]
    assert checks.check_not_null(df, "k", "n").count() == 4
    assert collect_sorted_rows(
        checks.check_relationships(df, {"k": parent_df}), "missing_id"
    ) == [("",), ("",)]
    assert collect_sorted_rows(checks.check_accepted_values(df, "k", ["a"])) == [
        ("", 2)
    ]
    assert collect_sorted_rows(
        checks.check_accepted_range(df, "n", minimum=0), "n"
    ) == [(-1,)]
    assert collect_sorted_rows(checks.check_accepted_range(df, "n", 0, 8), "n") == [
        (-1,),
        (9,),
    ]


def test_quality_suite_detects_each_violation_type(spark, history):
    day = date(2024, 1, 1)
    star = Star.from_cleaned(history.staged())
    stay_rows = [
        ("A", None, "?", "?", "?", day, day, -1),
        ("A", "P", "?", "?", "?", day, day, None),
    ]
    patient_rows = [("P", "M"), ("P", "M"), (None, None), (None, "Male")]
    invalid_star = replace(
        star,
        fact=create_local_relation(spark, stay_rows, STAY_SCHEMA),
        patients=create_local_relation(
            spark, patient_rows, "patient_id string, gender string"
        ),
        treatments=star.treatments.limit(0),
    )
    failed_checks_df = (
        suite.quality_report(invalid_star).filter("NOT passed").drop("passed")
    )
    assert collect_sorted_rows(failed_checks_df) == [
        ("dim_patients", "gender", "accepted_values", 1),
        ("dim_patients", "patient_id", "not_null", 2),
        ("dim_patients", "patient_id", "unique", 1),
        ("fact_admissions", "admission_id", "unique", 1),
        ("fact_admissions", "department_id", "relationships", 2),
        ("fact_admissions", "doctor_id", "relationships", 2),
        ("fact_admissions", "length_of_stay", "accepted_range", 1),
        ("fact_admissions", "length_of_stay", "not_null", 1),
        ("fact_admissions", "patient_id", "not_null", 1),
        ("fact_admissions", "treatment_id", "relationships", 2),
    ]


def test_failed_checks_raise_without_modifying_warehouse(warehouse, history):
    def get_file_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns for path in Path(warehouse.root).rglob("*")
        }

    build_mart(warehouse, history.staged())
    mtimes_before = get_file_mtimes()
    with pytest.raises(suite.QualityError) as exc_info:
        suite.verify_mart(warehouse)
    assert len(exc_info.value.results) == 22
    assert get_file_mtimes() == mtimes_before
