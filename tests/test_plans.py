"""End-to-end tests for pipeline runs and CLI commands, using synthetic drops."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    assert_same_table,
    make_complete_drop,
    run_reference_query,
    collect_sorted_rows,
    write_files,
)
from wardmart import cli
from wardmart.entities import ADMISSIONS, ENTITIES
from wardmart.mart.publish import read_star
from wardmart.plans import backfill, commands
from wardmart.plans.catch_up import catch_up
from wardmart.plans.nightly import quality_history, run_nightly_pipeline

FIRST, SECOND, THIRD, FOURTH = (date(2024, 6, day) for day in (1, 2, 3, 4))


def make_drop(*admission_ids: str) -> dict[str, str]:
    """Build a complete drop with one valid and one invalid admission for each ID."""
    lines = [
        f"{id},P1,D1,W1,T1,2024-01-01,{discharged}"
        for id in admission_ids
        for discharged in ("2024-01-03", "")
    ]
    return make_complete_drop(*lines)


def land(warehouse, drops: dict[date, dict[str, str]]) -> None:
    for run_date, drop in drops.items():
        write_files(f"{warehouse.raw_folder}/{run_date}", drop)


def collect_admission_audit(warehouse) -> list[tuple]:
    audit_df = warehouse.load_audit.read().filter("entity = 'admissions'")
    return collect_sorted_rows(
        audit_df, "run_date", "status", "rows_read", "rows_loaded", "rows_rejected"
    )


def test_only_valid_complete_drop_overwrites_mart(warehouse, tmp_path):
    def run_pipeline(run_date: date, drop: dict[str, str]):
        return run_nightly_pipeline(
            warehouse, write_files(tmp_path / str(run_date), drop), run_date
        )

    def collect_mart_rows() -> list[tuple]:
        return collect_sorted_rows(
            read_star(warehouse).wide(), "admission_id", "readmission_flag", "city"
        )

    result = run_pipeline(FIRST, make_drop("A1", "A1"))
    failed_checks = [
        (check.column_name, check.check_name)
        for check in result.checks
        if not check.passed
    ]
    assert (len(result.checks), failed_checks) == (22, [("admission_id", "unique")])
    run_pipeline(FIRST, make_drop("A1", "A1"))
    run_pipeline(SECOND, make_drop("A2") | {"doctors.csv": "doctor_id\n"})
    run_pipeline(THIRD, {"admissions.csv": make_drop("A3")["admissions.csv"]})
    assert collect_mart_rows() == [("A1", False, "Oslo"), ("A1", True, "Oslo")]

    run_pipeline(FOURTH, make_drop("A4"))
    assert collect_mart_rows() == [("A4", False, "Oslo")]
    assert collect_admission_audit(warehouse) == [
        (FIRST, "loaded", 4, 2, 2),
        (SECOND, "invalid", 0, 0, 0),
        (THIRD, "incomplete", 0, 0, 0),
        (FOURTH, "loaded", 2, 1, 1),
    ]
    check_counts_df = quality_history(warehouse).read().groupBy("run_date").count()
    assert collect_sorted_rows(check_counts_df) == [(FIRST, 22), (FOURTH, 22)]


def test_interrupted_rerun_resets_audit_status_to_started(
    warehouse, tmp_path, monkeypatch
):
    def interrupt(*_, **__):
        raise InterruptedError

    source = write_files(tmp_path / "drop", make_drop("A1"))
    run_nightly_pipeline(warehouse, source, FIRST)
    monkeypatch.setattr(commands, "build_mart", interrupt)
    with pytest.raises(InterruptedError):
        run_nightly_pipeline(warehouse, source, FIRST)
    assert collect_admission_audit(warehouse) == [(FIRST, "started", 0, 0, 0)]


def test_run_log_records_failed_landing_and_retry(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_nightly_pipeline(warehouse, str(tmp_path / "drop"), FIRST)
    commands.land(warehouse, write_files(tmp_path / "drop", make_drop("A1")), FIRST)
    failed, retry = commands.run_log(warehouse).orderBy("attempt").collect()
    assert (failed.attempt, failed.status, failed.items_in) == (1, "failed", 0)
    assert (retry.attempt, retry.status, retry.items_out) == (2, "succeeded", 5)
    assert "No such folder" in failed.reason and retry.reason is None
    assert failed.started_at <= failed.ended_at <= retry.started_at


def test_catch_up_rebuilds_stale_mart(warehouse, tmp_path, monkeypatch):
    def interrupt(*_, **__):
        raise InterruptedError

    run_nightly_pipeline(
        warehouse, write_files(tmp_path / "first", make_drop("A1")), FIRST
    )
    with monkeypatch.context() as patch:
        patch.setattr(commands, "build_mart", interrupt)
        assert catch_up(warehouse) == []
        with pytest.raises(InterruptedError):
            run_nightly_pipeline(
                warehouse, write_files(tmp_path / "second", make_drop("A2")), SECOND
            )
        with pytest.raises(InterruptedError):
            catch_up(warehouse)
    assert collect_sorted_rows(warehouse.fact.read(), "admission_id") == [("A1",)]
    assert catch_up(warehouse) == []
    assert collect_sorted_rows(warehouse.fact.read(), "admission_id") == [("A2",)]
    assert quality_history(warehouse).partitions() == [FIRST, SECOND]


@pytest.mark.parametrize(
    "stop_at", ["dead_letters", "staging/admissions", "staging/treatments"]
)
def test_catch_up_resumes_after_interruption(warehouse, stop_at):
    land(
        warehouse,
        {FIRST: make_drop("A1"), SECOND: make_drop("A2"), THIRD: make_drop("A3")},
    )
    land(warehouse, {FOURTH: {"admissions.csv": ""}})

    def interrupt(run_date, table):
        if run_date == SECOND and table.path.endswith(stop_at):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        catch_up(warehouse, before_write=interrupt)
    assert catch_up(warehouse) == [SECOND, THIRD]
    assert catch_up(warehouse) == []
    dead_letters = collect_sorted_rows(
        warehouse.dead_letters.read(), "run_date", "admission_id"
    )
    assert dead_letters == [(FIRST, "A1"), (SECOND, "A2"), (THIRD, "A3")]
    for entity in ENTITIES:
        assert collect_sorted_rows(warehouse.staging(entity).read(), "run_date") == [
            (THIRD,)
        ]


def test_corrected_older_drop_does_not_roll_back_staging(warehouse):
    land(
        warehouse,
        {FIRST: make_drop("A1") | {"doctors.csv": ""}, SECOND: make_drop("A2")},
    )
    assert catch_up(warehouse) == [SECOND]
    land(warehouse, {FIRST: make_drop("A1")})
    assert catch_up(warehouse) == [FIRST]
    assert collect_sorted_rows(
        warehouse.staging(ADMISSIONS).read(), "admission_id"
    ) == [("A2",)]
    assert collect_admission_audit(warehouse) == [
        (FIRST, "loaded", 2, 1, 1),
        (SECOND, "loaded", 2, 1, 1),
    ]


def test_backfill_reads_date_range_and_quarantines_invalid_records(warehouse):
    land(
        warehouse,
        {FIRST: make_drop("A1"), SECOND: make_drop("A1", " "), FOURTH: make_drop("A4")},
    )
    # The second line is deliberately truncated.
    json_lines = '{"admission_id": "A5"}\n{"adm\n'
    land(warehouse, {THIRD: make_drop("A1") | {"admissions.jsonl": json_lines}})
    backfill.backfill_admissions(warehouse, SECOND, THIRD)
    history_df = backfill.admission_history(warehouse).read()
    actual = collect_sorted_rows(
        history_df, "admission_id", "first_run_date", "run_date", "drop_count"
    )
    assert actual == [("A1", SECOND, THIRD, 2)]
    reject_counts = dict(
        backfill.set_aside(warehouse).read().groupBy("reject_reason").count().collect()
    )
    assert reject_counts == {
        "blank_id": 1,
        "corrupt": 1,
        "invalid_dates": 3,
        "missing_fields": 1,
    }


@pytest.fixture
def command(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda _: spark)
    return lambda *args: cli.main([*map(str, args), "--warehouse", warehouse.root])


def test_cli_runs_nightly_pipeline_step_by_step(command, warehouse, tmp_path):
    source = write_files(tmp_path / "drop", make_drop("A1"))
    assert command("validate", "--run-date", FIRST) == 1
    assert command("land", "--source", tmp_path / "nowhere") == 1
    assert command("land", "--source", source, "--run-date", FIRST, "--archive") == 0
    assert command("validate", "--run-date", FIRST) == 0
    assert command("load", "--run-date", FIRST) == 0
    assert collect_admission_audit(warehouse) == [(FIRST, "loaded", 2, 1, 1)]
    assert collect_sorted_rows(
        commands.get_run_progress(warehouse), "run_date", "published"
    ) == [(FIRST, False)]
    assert [command(name) for name in ("reprocess", "build", "test", "backfill")] == [
        0,
        0,
        0,
        0,
    ]
    assert collect_sorted_rows(warehouse.fact.read(), "admission_id") == [("A1",)]


def test_cli_fails_when_inputs_are_missing(command, warehouse):
    assert [command(name) for name in ("load", "build", "test", "reports")] == [
        1,
        1,
        1,
        1,
    ]
    assert {path.name for path in Path(warehouse.root).iterdir()} == {
        "run_log",
        "load_audit",
    }
    assert collect_sorted_rows(commands.run_log(warehouse), "command", "status") == [
        ("load", "failed"),
        ("publish", "failed"),
    ]


def test_cli_lists_and_runs_queries_by_name(
    spark, command, data_root, tmp_path, capsys
):
    assert cli.main(["queries"]) == 0
    assert "readmission_rate: The 30-day readmission rate" in capsys.readouterr().out
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "readmission_rate", "--data", data_dir, "--output", output_dir]
        )
        == 0
    )
    assert_same_table(
        spark.read.parquet(output_dir),
        run_reference_query("readmission_rate", data_dir),
    )


def test_cli_exits_nonzero_on_incomplete_drop_and_failed_checks(command, tmp_path):
    incomplete_source = write_files(tmp_path / "incomplete", {"admissions.json": "[]"})
    source_with_duplicates = write_files(tmp_path / "repeated", make_drop("A1", "A1"))
    assert command("night", "--source", incomplete_source, "--run-date", FIRST) == 1
    assert (
        command("night", "--source", source_with_duplicates, "--run-date", SECOND) == 0
    )
    assert command("test") == 1


def test_cli_runs_governance_commands_on_ingested_history(command, warehouse, tmp_path):
    # Dummy secret, used only by this test.
    secret_file = Path(
        write_files(tmp_path / "keys", {"secret": "only for this test"}), "secret"
    )
    land(warehouse, {FIRST: make_drop("A1")})
    assert command("certify") == 1
    assert [command(name) for name in ("file", "certify")] == [0, 0]
    assert command("release", "--secret-file", secret_file, "--smallest-group", 1) == 0
    assert command("purge", "--retention-days", 30) == 0
    assert [
        command("accumulate", "--run-date", run_date) for run_date in (FIRST, SECOND)
    ] == [0, 1]
