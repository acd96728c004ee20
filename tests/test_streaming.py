"""Test that streams publish each micro-batch, handle late data and survive mid-batch failures."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    RUN_DATE,
    make_admission,
    assert_same_table,
    make_csv_text,
    run_reference_query,
    raw,
    collect_sorted_rows,
    write_files,
)
from wardmart.entities import ADMISSIONS
from wardmart.history import History
from wardmart.ingest.landing import land_drop
from wardmart.session import session_settings
from wardmart.sources.tables import Table
from wardmart.streaming import intake, readmissions, totals
from wardmart.streaming.jobs import StreamJob, read_raw_admissions_stream


@pytest.fixture
def history(spark, data_root) -> History:
    return History(spark, str(data_root / "sf0.001"))


@pytest.fixture
def inbox(warehouse) -> Table:
    return warehouse.table("inbox", ADMISSIONS.raw_schema)


def fail_before_batch_commit(job: StreamJob) -> None:
    """Run the job and fail the next batch after it writes the job's table but before it commits."""

    def fail_after(write):
        def wrapped(self, *args):
            write(self, *args)
            if self == job.table:
                raise InterruptedError("stopped by the test")

        return wrapped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace", fail_after(Table.replace))
        patch.setattr(Table, "replace_partition", fail_after(Table.replace_partition))
        job.run_available()


@pytest.mark.parametrize(
    ("name", "define"),
    [
        ("stream_weekly_admissions", totals.weekly_admissions),
        ("stream_occupancy", totals.occupancy),
        ("stream_reject_monitor", totals.reject_monitor),
        ("stream_treatment_spend", totals.treatment_spend),
        ("stream_readmissions", readmissions.readmissions),
        ("stream_readmission_chains", readmissions.readmission_chains),
    ],
)
def test_result_is_unaffected_by_arrival_order_and_replay(
    warehouse, history, inbox, name, define
):
    if define is totals.treatment_spend:
        define = partial(
            define, patients=history.patients, treatments=history.treatments
        )
    for batch_index in range(3):
        inbox.append(history.raw(ADMISSIONS).where(f"pmod(hash(*), 3) = {batch_index}"))
        job = define(warehouse, read_raw_admissions_stream(warehouse.spark, inbox.path))
        if batch_index == 1:
            fail_before_batch_commit(job)
        else:
            job.run_available()
    assert_same_table(job.result(), run_reference_query(name, history.data_dir))


def test_late_admission_merges_two_chains(spark, warehouse, inbox):
    job = readmissions.readmission_chains(
        warehouse, read_raw_admissions_stream(spark, inbox.path)
    )
    query = job.start(every="100 milliseconds")

    def ingest_and_collect_chains(*days: str) -> list[tuple]:
        inbox.append(
            raw(spark, [make_admission(day, day, day) for day in days]).coalesce(1)
        )
        query.processAllAvailable()
        return collect_sorted_rows(job.result(), "chain_start", "admissions")

    try:
        chains = ingest_and_collect_chains(
            "2024-01-01", "2024-01-10", "2024-03-01", "2024-03-05"
        )
        assert chains == [(date(2024, 1, 1), 2), (date(2024, 3, 1), 2)]
        assert ingest_and_collect_chains("2024-02-05") == [(date(2024, 1, 1), 5)]
    finally:
        query.stop()
    changelog = job.table.read().where("batch_id = 1")
    assert collect_sorted_rows(changelog, "change", "admissions") == [
        (-1, 2),
        (-1, 2),
        (1, 5),
    ]


@pytest.mark.parametrize(
    "define", [readmissions.readmission_chains, totals.treatment_spend]
)
def test_file_reads_per_batch_are_bounded(
    spark, warehouse, history, inbox, monkeypatch, define
):
    if define is totals.treatment_spend:
        define = partial(
            define, patients=history.patients, treatments=history.treatments
        )
    job = define(warehouse, read_raw_admissions_stream(spark, inbox.path))
    original_read, files_read = Table.read, []

    def count_files_and_read(table: Table):
        files_read[-1] += len(original_read(table).inputFiles())
        return original_read(table)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", count_files_and_read)
        for i in range(10):
            files_read.append(0)
            inbox.append(
                raw(spark, [make_admission("A", f"2024-01-{20 - i}")]).coalesce(1)
            )
            job.run_available()
    assert max(files_read) == files_read[1] <= 1
    assert collect_sorted_rows(job.result(), "admissions") == [(10,)]


def test_deduplicates_records_across_restarts(spark, warehouse, inbox):
    resent = make_admission(
        " A1", "01/01/2024", readmission_flag="true", run_date=date(2030, 1, 1)
    )
    for batch in (
        [make_admission(), make_admission()],
        [resent, make_admission(doctor_id="D2")],
    ):
        inbox.append(raw(spark, batch))
        job = intake.distinct_admissions(
            warehouse, read_raw_admissions_stream(spark, inbox.path)
        )
        job.run_available()
    assert collect_sorted_rows(job.result(), "admission_id", "doctor_id") == [
        ("A1", "D1"),
        ("A1", "D2"),
    ]
    assert "RocksDB" in Path(f"{job.table.path}.progress/offsets/0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_each_landed_file_is_loaded_exactly_once(warehouse):
    def land_file(name: str, text: str) -> None:
        write_files(f"{warehouse.raw_folder}/{RUN_DATE}", {name: text})

    # Two synthetic records: one valid and one without dates.
    text = make_csv_text(ADMISSIONS, "A1,P1,D1,W1,T1,2024-01-01,2024-01-03", "A2")
    land_file("admissions.csv", text)
    # This limit makes the stream fail if its source reads file contents instead of only paths.
    with session_settings(
        warehouse.spark, {"spark.sql.sources.binaryFile.maxLength": 1}
    ):
        intake.ingest_drops(warehouse).run_available()
    land_file("admissions_late.csv", text)
    land_file("admissions_shouted.csv", text.upper())
    fail_before_batch_commit(intake.ingest_drops(warehouse))
    job = intake.ingest_drops(warehouse)
    job.run_available()

    expected = [("admissions.csv",), ("admissions_late.csv",)]
    assert (
        collect_sorted_rows(job.result().where("ingested_at IS NOT NULL"), "file_path")
        == expected
    )
    assert (
        collect_sorted_rows(intake.stream_dead_letters(warehouse).read(), "file_path")
        == expected
    )
    failed_files = intake.checked_files(warehouse).read().where("status = 'FAIL'")
    assert collect_sorted_rows(failed_files, "file_path") == [
        ("admissions_shouted.csv",)
    ]


def test_corrected_file_is_loaded_despite_underscore_prefix(warehouse, tmp_path):
    text = make_csv_text(ADMISSIONS, "A1,P1,D1,W1,T1,2024-01-01,2024-01-03")
    job = intake.ingest_drops(warehouse)
    for content, expected_count in [(text.upper(), 0), (text, 1), (text, 1)]:
        land_drop(
            warehouse,
            write_files(tmp_path / "drop", {"_admissions.csv": content}),
            RUN_DATE,
        )
        job.run_available()
        assert job.result().count() == expected_count


def test_preaggregation_emits_output_before_consuming_all_input():
    def make_batch(batch_index: int) -> pa.RecordBatch:
        patient_ids = ["placeholder"] * 2 + [
            f"P{batch_index}-{i}" for i in range(9_998)
        ]
        constants = {"admission_date": RUN_DATE, "admissions": 1, "total_days": 3}
        columns = {
            name: pa.repeat(value, len(patient_ids))
            for name, value in constants.items()
        }
        return pa.record_batch({"patient_id": patient_ids} | columns)

    unread = list(range(70))
    batches = readmissions._preaggregate_patient_days(
        make_batch(unread.pop()) for _ in range(70)
    )
    first_batch = next(batches)
    assert len(unread) > 35
    day_totals = (
        pa.Table.from_batches([first_batch, *batches])
        .to_pandas()
        .set_index("patient_id")
    )
    assert len(day_totals) == 70 * 9_998 + 1
    assert (day_totals.admissions.sum(), day_totals.total_days.sum()) == (
        700_000,
        2_100_000,
    )
    assert day_totals.loc["placeholder"].tolist() == [RUN_DATE, 140, 420]
