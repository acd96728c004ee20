"""Check that incremental jobs are order-independent, idempotent and recover from interruption."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    RUN_DATE,
    make_admission,
    assert_same_table,
    make_complete_drop,
    run_reference_query,
    raw,
    collect_sorted_rows,
    write_files,
)
from wardmart.cleansing.admissions import clean_admissions
from wardmart.cleansing.dead_letters import store_dead_letters
from wardmart.entities import ADMISSIONS, FACT_COLUMNS, PATIENTS
from wardmart.functions.dates import DateFormat
from wardmart.history import History
from wardmart.incremental import merge
from wardmart.incremental.cumulative import CumulativeMart
from wardmart.incremental.flags import refresh_readmission_flags
from wardmart.incremental.reprocess import repaired_admissions, reprocess_dead_letters
from wardmart.plans.nightly import run_nightly_pipeline
from wardmart.sources.tables import Table, UnfinishedChangeError

LATER_RUN_DATE = date(2024, 7, 1)


@pytest.fixture
def history(spark, data_root) -> History:
    return History(spark, str(data_root / "sf0.001"))


@contextmanager
def stop_while_overwriting(table: Table, method_name: str):
    """Simulate a crash mid-overwrite, after old rows are deleted but before new ones are written."""
    original_method = getattr(Table, method_name)

    def truncate_and_raise(self, df, **kwargs):
        if self != table:
            return original_method(self, df, **kwargs)
        for (partition_value,) in df.select(self.partition_by).distinct().collect():
            self.replace_partition(df.limit(0), partition_value)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, method_name, truncate_and_raise)
        yield


def list_partition_files(table: Table, month: str) -> set[Path]:
    return set(Path(table.path, f"{table.partition_by}={month}").glob("*.parquet"))


def test_merges_are_order_independent_and_idempotent(warehouse, history):
    admission_batches = history.batches(ADMISSIONS)
    patient_batches = history.batches(PATIENTS)
    for batch_index in (2, 0, 1, 0):
        merge.merge_admissions(warehouse, admission_batches[batch_index])
        merge.merge_patients(warehouse, patient_batches[batch_index])
    for name, table in [
        ("merge_admissions", merge.get_merged_admissions_table(warehouse)),
        ("merge_patients", merge.get_merged_patients_dimension(warehouse)),
    ]:
        merged_df = table.read().drop("admission_month")
        assert_same_table(merged_df, run_reference_query(name, history.data_dir))


def test_correction_moves_row_across_partitions_after_interrupted_merge(
    spark, warehouse
):
    table = merge.get_merged_admissions_table(warehouse)
    initial_rows = [
        make_admission(f"A{month}", f"2024-0{month}-05") for month in (1, 2, 3)
    ]
    merge.merge_admissions(warehouse, raw(spark, initial_rows))
    files_before = list_partition_files(table, "2024-03-01")
    corrections = [("A1", "2024-02-07"), ("A3", "never"), (" ", "2024-02-07")]
    batch_df = raw(
        spark,
        [make_admission(*fields, run_date=LATER_RUN_DATE) for fields in corrections],
    )
    with stop_while_overwriting(table, "replace_partitions"):
        merge.merge_admissions(warehouse, batch_df)
    merge.merge_admissions(warehouse, batch_df)
    assert collect_sorted_rows(table.read(), "admission_id", "admission_date") == [
        ("A1", date(2024, 2, 7)),
        ("A2", date(2024, 2, 5)),
        ("A3", date(2024, 3, 5)),
    ]
    assert list_partition_files(table, "2024-03-01") == files_before
    rejected_rows = collect_sorted_rows(
        merge.get_rejected_admissions_table(warehouse).read(),
        "admission_id",
        "reject_reason",
    )
    assert rejected_rows == [(" ", "blank_id"), ("A3", "invalid_dates")]


def test_incremental_fact_matches_full_refresh(warehouse, history):
    batches = [clean_admissions(batch_df) for batch_df in history.batches(ADMISSIONS)]
    for batch_index in (1, 2, 0):
        assert refresh_readmission_flags(warehouse, batches[batch_index])
    assert refresh_readmission_flags(warehouse, batches[2]) == []
    fact_df = warehouse.fact.read().select(*FACT_COLUMNS)
    assert_same_table(fact_df, run_reference_query("fact_admissions", history.data_dir))


def test_late_admission_rewrites_only_affected_partitions(spark, warehouse):
    initial_rows = [
        make_admission("reflagged", "2023-03-02"),
        make_admission("first", "2022-12-20", patient_id="P2"),
        make_admission("stays flagged", "2023-01-05", patient_id="P2"),
        make_admission("bystander", "2023-02-15", patient_id="P3"),
    ]
    refresh_readmission_flags(warehouse, clean_admissions(raw(spark, initial_rows)))
    files_before = list_partition_files(warehouse.fact, "2023-02-01")
    late_df = clean_admissions(
        raw(spark, [make_admission("late", "2023-01-31", run_date=LATER_RUN_DATE)])
    )
    with stop_while_overwriting(warehouse.fact, "replace_partitions"):
        refresh_readmission_flags(warehouse, late_df)
    refresh_readmission_flags(warehouse, late_df)
    assert collect_sorted_rows(
        warehouse.fact.read(), "admission_id", "readmission_flag", "reflagged_on"
    ) == [
        ("bystander", False, None),
        ("first", False, None),
        ("late", False, None),
        ("reflagged", True, LATER_RUN_DATE),
        ("stays flagged", True, None),
    ]
    assert list_partition_files(warehouse.fact, "2023-02-01") == files_before


def test_reprocessing_loads_each_repaired_row_exactly_once(spark, warehouse):
    def get_staged_and_dead_letter_ids() -> list[list[str]]:
        tables = [warehouse.staging(ADMISSIONS), warehouse.dead_letters]
        return [
            [id for (id,) in collect_sorted_rows(table.read(), "admission_id")]
            for table in tables
        ]

    dead_letters = [
        *[make_admission("twice", "2024/01/01", "3.1.2024")] * 2,
        make_admission("worded", "1 of 1 in 2024"),
        make_admission(
            "no doctor", "2024/01/01", doctor_id=None, run_date=LATER_RUN_DATE
        ),
    ]
    store_dead_letters(warehouse, raw(spark, dead_letters))
    with stop_while_overwriting(warehouse.dead_letters, "replace_partitions"):
        reprocess_dead_letters(warehouse)
    with pytest.raises(UnfinishedChangeError):
        store_dead_letters(warehouse, raw(spark, dead_letters))
    for _ in range(2):
        reprocess_dead_letters(warehouse)
        assert get_staged_and_dead_letter_ids() == [
            ["twice", "twice"],
            ["no doctor", "worded"],
        ]
    reprocess_dead_letters(
        warehouse, [DateFormat("worded", "{day} of {month} in {year}")]
    )
    assert get_staged_and_dead_letter_ids() == [
        ["twice", "twice", "worded"],
        ["no doctor"],
    ]


def test_redelivered_dead_letters_are_not_reloaded(spark, warehouse):
    for _ in range(2):
        store_dead_letters(warehouse, raw(spark, [make_admission("A1", "2024/01/01")]))
        reprocess_dead_letters(warehouse)
    assert collect_sorted_rows(
        warehouse.staging(ADMISSIONS).read(), "admission_id"
    ) == [("A1",)]
    assert warehouse.dead_letters.read().isEmpty()


def test_repaired_row_is_retained_after_next_nightly_run(warehouse, tmp_path):
    def run_pipeline(run_date: date, line: str) -> None:
        run_nightly_pipeline(
            warehouse,
            write_files(tmp_path / str(run_date), make_complete_drop(line)),
            run_date,
        )

    run_pipeline(RUN_DATE, "A1,P1,D1,W1,T1,2024/01/01,2024-01-03")
    reprocess_dead_letters(warehouse)
    run_pipeline(LATER_RUN_DATE, "A2,P1,D1,W1,T1,2024-02-01,2024-02-03")
    repaired_rows = collect_sorted_rows(
        repaired_admissions(warehouse).read(), "admission_id", "run_date"
    )
    assert repaired_rows == [("A1", RUN_DATE)]
    reprocess_dead_letters(warehouse)
    assert collect_sorted_rows(
        warehouse.staging(ADMISSIONS).read(), "admission_id"
    ) == [("A1",), ("A2",)]


def test_supports_multiple_batches_per_run_date(spark, warehouse):
    batches = [
        [make_admission("A1"), make_admission("X1", "?")],
        [make_admission("A2", "2024-01-20")],
    ]
    batches += [[make_admission("A3", "2023-05-01"), make_admission("X3", "?")]]
    for batch in [*batches, batches[0]]:
        refresh_readmission_flags(warehouse, clean_admissions(raw(spark, batch)))
        merge.merge_admissions(warehouse, raw(spark, batch))
    flags = collect_sorted_rows(
        warehouse.fact.read(), "admission_id", "readmission_flag"
    )
    assert flags == [("A1", False), ("A2", True), ("A3", False)]
    rejected_rows = collect_sorted_rows(
        merge.get_rejected_admissions_table(warehouse).read(), "admission_id"
    )
    assert rejected_rows == [("X1",), ("X3",)]
    assert not warehouse.dead_letters.exists()


def test_patient_merge_writes_only_incoming_rows(spark, warehouse):
    def merge_batch(
        patient_numbers: range, age: str, run_date: date
    ) -> dict[Path, int]:
        records = [
            (f"P{number}", age, "male", "oslo", run_date) for number in patient_numbers
        ]
        merge.merge_patients(warehouse, raw(spark, records, PATIENTS))
        files = Path(warehouse.root).rglob("*.parquet")
        return {file: pq.read_metadata(file).num_rows for file in files}

    counts_before = merge_batch(range(100), "30", RUN_DATE)
    counts_after = merge_batch(range(97, 102), "31", LATER_RUN_DATE)
    assert counts_before.keys() < counts_after.keys()
    assert sum(counts_after.values()) - sum(counts_before.values()) == 5
    merge_batch(range(100), "29", date(2024, 1, 1))
    dimension = merge.get_merged_patients_dimension(warehouse)
    assert dimension.table.read().count() == 102
    assert collect_sorted_rows(dimension.read().groupBy("age").count()) == [
        (30, 97),
        (31, 5),
    ]


def test_admissions_merge_reads_only_ids_from_unaffected_partitions(spark, warehouse):
    table = merge.get_merged_admissions_table(warehouse)
    merge.merge_admissions(
        warehouse,
        raw(spark, [make_admission("A1"), make_admission("A2", "2024-03-05")]),
    )
    batch_df = raw(spark, [make_admission("A1", "2024-02-07", run_date=LATER_RUN_DATE)])
    # Deliberately corrupt this partition so that reading patient_id fails with a type mismatch.
    for file in list_partition_files(table, "2024-03-01"):
        pq.write_table(
            pa.table({"admission_id": ["A9"], "patient_id": [1.5]}), f"{file}.parquet"
        )
    merge.merge_admissions(warehouse, batch_df)
    moved_df = table.read().filter("admission_month < '2024-03-01'")
    assert collect_sorted_rows(moved_df, "admission_id", "admission_date") == [
        ("A1", date(2024, 2, 7))
    ]


def test_cumulative_mart_recomputes_flags_for_out_of_order_drops(warehouse):
    def make_admission_line(admission_id: str, admission_date: str) -> str:
        return f"{admission_id},P1,D1,W1,T1,{admission_date},2024-05-01"

    first_date = RUN_DATE
    second_date = date(2024, 6, 2)
    third_date = date(2024, 6, 3)
    drops = {
        first_date: make_complete_drop(
            make_admission_line("A1", "2024-01-31"),
            make_admission_line("A2", "2024-03-01"),
            make_admission_line("X", "?"),
        ),
        # The correction clears the readmission flag on A2 and sets it on A1.
        second_date: make_complete_drop(
            make_admission_line("A1", "2024-03-31"),
            make_admission_line(" ", "2024-03-01"),
        )
        | {"patients.jsonl": "deliberately not JSON\n"},
        third_date: make_complete_drop(make_admission_line("A3", "2024-03-02"))
        | {"doctors.csv": ""},
    }
    for run_date, drop in drops.items():
        write_files(f"{warehouse.raw_folder}/{run_date}", drop)
    mart = CumulativeMart(warehouse)
    mart.add_drop(first_date)
    assert collect_sorted_rows(
        mart.fact.read().filter("readmission_flag"), "admission_id"
    ) == [("A2",)]
    with stop_while_overwriting(mart.fact, "replace_partitions"):
        mart.add_drop(second_date)
    for run_date in (third_date, second_date, first_date):
        mart.add_drop(run_date)
    wide_rows = collect_sorted_rows(
        mart.star().wide("run_date"), "admission_id", "readmission_flag", "run_date"
    )
    assert wide_rows == [("A1", True, second_date), ("A2", False, first_date)]
    reject_reasons = [
        collect_sorted_rows(mart.set_aside(e).read(), "reject_reason")
        for e in (ADMISSIONS, PATIENTS)
    ]
    assert reject_reasons == [[("blank_id",), ("invalid_dates",)], [("corrupt",)]]
    audit_df = mart.audit.read().filter("entity = 'admissions'")
    assert collect_sorted_rows(
        audit_df, "run_date", "status", "rows_loaded", "rows_rejected"
    ) == [
        (first_date, "loaded", 2, 1),
        (second_date, "loaded", 1, 1),
        (third_date, "invalid", 0, 0),
    ]
