"""Test on synthetic data that updating, flagging or purging a few rows doesn't shuffle the rest."""

from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame

from tests.support import RUN_DATE, make_admission, raw, collect_sorted_rows
from wardmart.entities import ADMISSIONS
from wardmart.governance.retention import purge_expired_patients
from wardmart.incremental import merge
from wardmart.incremental.cumulative import CumulativeMart
from wardmart.sources import journal

LATER_RUN_DATE = date(2024, 7, 1)
STAYS = [make_admission(f"A{i}", patient_id=f"P{i}") for i in range(100)]


@pytest.fixture
def regrouped(spark, monkeypatch) -> list[int]:
    """Record the row count of each `repartitionByRange` shuffle used to lay out a table."""
    counts, dataframe_cls = [], type(spark.range(0))
    original_repartition = dataframe_cls.repartitionByRange

    def count_and_repartition(df: DataFrame, *args) -> DataFrame:
        counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartitionByRange", count_and_repartition)
    return counts


def test_merge_shuffles_only_upserted_rows(spark, warehouse, regrouped):
    merge.merge_admissions(warehouse, raw(spark, STAYS))
    regrouped.clear()
    batch = [
        make_admission(id, "2024-02-07", run_date=LATER_RUN_DATE)
        for id in ("A1", "new")
    ]
    merge.merge_admissions(warehouse, raw(spark, batch))
    assert sum(regrouped) == 2
    merged = merge.get_merged_admissions_table(warehouse).read()
    upserted = collect_sorted_rows(
        merged.filter(merged.run_date == LATER_RUN_DATE),
        "admission_id",
        "first_run_date",
    )
    assert (merged.count(), upserted) == (
        101,
        [("A1", RUN_DATE), ("new", LATER_RUN_DATE)],
    )


def test_repeated_merges_keep_partition_file_count_bounded(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(journal, "FRAGMENTS", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    for i in range(5):
        batch = [make_admission(f"A{i}", run_date=RUN_DATE + timedelta(i))]
        merge.merge_admissions(warehouse, raw(spark, batch))
    merged = merge.get_merged_admissions_table(warehouse).read()
    assert merged.count() == 5 and len(merged.inputFiles()) <= 3


def test_merge_is_exact_with_saturated_bloom_filters(spark, warehouse, monkeypatch):
    monkeypatch.setattr("wardmart.operators.sieve.WORDS", 1)
    batch = [
        make_admission(f"A{i}", "2024-02-07", run_date=LATER_RUN_DATE)
        for i in range(70, 130)
    ]
    for rows in (batch, STAYS):
        merge.merge_admissions(warehouse, raw(spark, rows))
    merged = collect_sorted_rows(
        merge.get_merged_admissions_table(warehouse).read(), "admission_id", "run_date"
    )
    assert merged == sorted(
        (f"A{n}", RUN_DATE if n < 70 else LATER_RUN_DATE) for n in range(130)
    )


def test_incremental_load_recomputes_flags_only_for_affected_patients(
    spark, warehouse, regrouped
):
    mart = CumulativeMart(warehouse)
    mart.add_history(
        {ADMISSIONS: raw(spark, [*STAYS, make_admission("again", "2024-01-20")])}
    )
    assert collect_sorted_rows(
        mart.fact.read().filter("readmission_flag"), "admission_id"
    ) == [("again",)]
    regrouped.clear()
    mart.add_history(
        {
            ADMISSIONS: raw(
                spark, [make_admission("A1", patient_id="P2", run_date=LATER_RUN_DATE)]
            )
        }
    )
    assert sum(regrouped) == 3
    assert collect_sorted_rows(
        mart.fact.read().filter("readmission_flag"), "admission_id"
    ) == [("A2",)]
    assert mart.fact.read().count() == 101


def test_purge_copies_retained_rows_without_shuffle(spark, warehouse, regrouped):
    table = warehouse.records(ADMISSIONS)
    resent_stays = [(*stay[:-1], LATER_RUN_DATE) for stay in STAYS[1:]]
    table.replace_partitions(raw(spark, STAYS + resent_stays))
    regrouped.clear()
    purge_report = collect_sorted_rows(purge_expired_patients(warehouse, 10))
    assert ("raw_admissions", 199, 1, 1, 198, 99) in purge_report
    assert sum(regrouped) == 0
