"""Tests for landing, validating, reading and loading files on disk, using synthetic data."""

import json
import random
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tests.awkward_data import BOM
from tests.support import (
    RUN_DATE,
    make_complete_drop,
    make_csv_text,
    collect_sorted_rows,
    write_files,
    write_tables,
)
from wardmart.entities import ADMISSIONS, DEPARTMENTS, ENTITIES, PATIENTS
from wardmart.ingest.filing import corrupt_input, file_drops, scan_run_date
from wardmart.ingest.landing import LandingResult, LandingError, land_drop
from wardmart.ingest.load import RowCounts, load_drop
from wardmart.ingest.records import read_csv_records, read_json_records
from wardmart.ingest.validation import (
    INCOMPLETE,
    InvalidDropError,
    classify_files,
    validate_drop,
)
from wardmart.reports.queries import avg_stay_by_department
from wardmart.session import session_settings
from wardmart.sources import files, folders
from wardmart.sources.drop_folder import DropFolder
from wardmart.sources.drop_tables import DropTables
from wardmart.sources.json_arrays import read_json_splits

VALID_LINE = "A1,P1,D1,W1,T1,2024-01-01,2024-01-03,TRUE"
INVALID_LINE = "A2,P1,D1,W1,T1,2024-01-01"


def land(warehouse, drop: dict[str, str], run_date: date = RUN_DATE) -> DropFolder:
    write_files(f"{warehouse.raw_folder}/{run_date}", drop)
    return warehouse.drops()


def read_file_contents(root: str) -> dict[str, str]:
    paths = Path(root, str(RUN_DATE)).iterdir()
    return {path.name: path.read_bytes().decode() for path in paths if path.is_file()}


def test_landing_copies_data_files_unchanged(warehouse, tmp_path):
    data_files = {"a.csv": f"{BOM}x\r\ny", "_b.json": "", "c d:é.jsonl": "{}\n"}
    ignored_files = {"notes.txt": "", "old/a.csv": "", "B.CSV": "", ".csv": ""}
    source = write_files(tmp_path / "drop", data_files | ignored_files)
    assert land_drop(warehouse, source, RUN_DATE) == LandingResult(
        RUN_DATE, 3, 3, 0, 0, 4
    )
    assert read_file_contents(warehouse.raw_folder) == data_files
    assert not Path(warehouse.archive_folder).exists()

    data_files["a.csv"] = "z"
    write_files(source, data_files)
    assert land_drop(warehouse, source, RUN_DATE, archive=True).archived == 3
    assert (
        read_file_contents(warehouse.raw_folder)
        == read_file_contents(warehouse.archive_folder)
        == data_files
    )


def test_landing_copies_remaining_files_before_raising(warehouse, tmp_path):
    source = write_files(tmp_path / "drop", {"a.csv": "1", "b.csv": "2", "c.csv": "3"})
    write_files(f"{warehouse.raw_folder}/{RUN_DATE}/b.csv", {"folder in the way": ""})
    with pytest.raises(LandingError, match="b.csv") as exc_info:
        land_drop(warehouse, source, RUN_DATE, archive=True)
    assert exc_info.value.landing == LandingResult(RUN_DATE, 3, 2, 1, 2, 0)
    landed = {"a.csv": "1", "c.csv": "3"}
    assert (
        read_file_contents(warehouse.raw_folder)
        == read_file_contents(warehouse.archive_folder)
        == landed
    )


def test_landing_requires_source_folder(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        land_drop(warehouse, str(tmp_path / "nowhere"), RUN_DATE)
    empty_source = write_files(tmp_path / "empty", {})
    assert land_drop(warehouse, empty_source, RUN_DATE) == LandingResult(
        RUN_DATE, 0, 0, 0, 0, 0
    )


@pytest.fixture
def joined_parts(spark, monkeypatch) -> list[str]:
    """Enable HDFS-style concatenation of local files and record the part files written by tasks."""
    locate = folders.locate
    concatenate = folders.concatenate
    part_files = []

    def locate_without_checksums(*args):
        file_system, path = locate(*args)
        return file_system.getRawFileSystem(), path

    monkeypatch.setattr(folders, "locate", locate_without_checksums)
    monkeypatch.setattr(
        folders,
        "concatenate",
        lambda *args: part_files.extend(args[2]) or concatenate(*args),
    )
    return part_files


@pytest.mark.parametrize(
    "storage", ["writes at offsets", "joins parts", "only appends"]
)
def test_copy_files_supports_each_storage_type(
    spark, tmp_path, monkeypatch, joined_parts, storage
):
    monkeypatch.setattr(
        files, "_can_write_at_offsets", lambda _: storage == "writes at offsets"
    )
    if storage == "only appends":
        monkeypatch.setattr(folders, "can_concatenate", lambda *_: False)
    contents = {"1": "abcdefghij" * 10, "2": "", "3": "é" * 33}
    sources = files.list_files(f"file:{write_files(tmp_path / 'parts', contents)}")
    missing_file = files.StoredFile("4", f"file:{tmp_path}/parts/4", 5)
    merged_path, failing_path = (
        f"file:{tmp_path}/out/{name}" for name in ("whole", "broken")
    )
    write_files(tmp_path / "out", {"broken": "older copy"})
    targets = {
        merged_path: sources,
        failing_path: [sources[0], missing_file],
        f"{merged_path}-1": sources[:1],
    }
    errors = files.copy_files(spark, targets, range_bytes=7)
    assert list(errors) == [failing_path]
    actual = {path.name: path.read_text() for path in (tmp_path / "out").iterdir()}
    assert actual.pop("whole-1") == contents["1"]
    assert actual == {"whole": "".join(contents.values()), "broken": "older copy"}
    assert len(joined_parts) == (25 + 15 if storage == "joins parts" else 0)


def test_parallel_unpack_preserves_line_order(spark, tmp_path):
    drop = {"long.csv": "".join(f"{i} é\r\n\n" for i in range(3000)), "empty.csv": ""}
    tables = DropTables(spark, write_tables(tmp_path, {}, {RUN_DATE: drop}))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        tables.unpack(root=str(tmp_path / "unpacked"))
    assert read_file_contents(tmp_path / "unpacked") == drop


def test_unpack_rejects_path_traversal(spark, tmp_path):
    tables = DropTables(
        spark, write_tables(tmp_path, {}, {RUN_DATE: {"../outside.csv": ""}})
    )
    with pytest.raises(ValueError, match="outside.csv"):
        tables.unpack()


def test_validation_reports_every_failed_file(warehouse):
    invalid_files = {
        "patients.csv": "patient_id,Age, gender,city\n",
        "x_departments.csv": "",
    }
    land(warehouse, make_complete_drop() | invalid_files)
    with pytest.raises(
        InvalidDropError, match="patients.csv lacks age,gender"
    ) as exc_info:
        validate_drop(warehouse, RUN_DATE)
    assert exc_info.value.verdict.failures == {
        "patients.csv": "age,gender",
        "x_departments.csv": "department_id,department_name",
    }


def test_only_strict_validation_enforces_column_order(warehouse):
    header_without_flag = ",".join(ADMISSIONS.required) + "\n"
    reordered_header = "doctor_id,specialization,name,room\n"
    land(
        warehouse,
        make_complete_drop()
        | {"admissions.csv": header_without_flag, "doctors.csv": reordered_header},
    )
    assert validate_drop(warehouse, RUN_DATE).passed
    with pytest.raises(InvalidDropError) as exc_info:
        validate_drop(warehouse, RUN_DATE, strict=True)
    assert exc_info.value.verdict.failures == {"doctors.csv": "name,specialization"}


def test_validation_requires_data_file_but_allows_missing_entities(warehouse):
    with pytest.raises(InvalidDropError, match="no CSV or JSON files"):
        validate_drop(warehouse, RUN_DATE)
    land(warehouse, {"admissions.json": "never looked at"})
    result = validate_drop(warehouse, RUN_DATE)
    assert result.status == INCOMPLETE
    assert "admissions.csv is missing" in str(result)


@pytest.mark.parametrize("file_count", [1, 5])
@pytest.mark.parametrize("max_partitions", [2, 1000])
def test_split_csv_skips_header_once_per_file(warehouse, file_count, max_partitions):
    header = ",".join(DEPARTMENTS.fields)
    lines = [header if i % 3 == 0 else f"W{i},ward" for i in range(200)]
    names = [f"departments_{i}.csv" for i in range(file_count)]
    drops = land(warehouse, dict.fromkeys(names, make_csv_text(DEPARTMENTS, *lines)))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 500,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.files.maxPartitionNum": max_partitions,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with session_settings(warehouse.spark, small_split_conf):
        records_df = read_csv_records(drops, classify_files(drops), [DEPARTMENTS])
        actual = collect_sorted_rows(records_df, "file_path", *DEPARTMENTS.fields)
    assert actual == sorted(
        (name, *line.split(",")) for name in names for line in lines
    )


def test_csv_lines_end_only_at_line_feeds(warehouse):
    drops = land(
        warehouse,
        {"departments.csv": "\nW1,a\rb\r\r\n\r\n \nW2,last without line feed"},
    )
    records_df = read_csv_records(drops, classify_files(drops), [DEPARTMENTS])
    expected = [(" ", ""), ("W1", "a\rb\r"), ("W2", "last without line feed")]
    assert collect_sorted_rows(records_df, *DEPARTMENTS.fields) == expected


def make_edge_case_objects() -> list[dict]:
    rng = random.Random(17)
    names = [
        "".join(rng.choices('\\\\""[]{},é\n', k=rng.randrange(12))) for _ in range(60)
    ]
    return [
        {
            "department_id": f"W{i}",
            "department_name": name,
            "more": [{"a": 1}, {"b": [2, 3]}],
        }
        for i, name in enumerate(names)
    ]


@pytest.mark.parametrize("piece_bytes", [1, 13, 400])
def test_large_json_array_is_read_in_splits(warehouse, piece_bytes):
    objects = make_edge_case_objects()
    array_files = {
        "departments_flat.json": json.dumps(
            objects, separators=(",", ":"), ensure_ascii=False
        ),
        "departments_pretty.json": json.dumps(objects, indent=2),
    }
    drops = land(
        warehouse, array_files | {"departments_one.json": json.dumps(objects[0])}
    )
    assert read_json_splits(drops.files, piece_bytes).count() > 20
    records_df = read_json_records(
        drops, classify_files(drops), [DEPARTMENTS], piece_bytes
    )
    inputs = [
        ("departments_one.json", objects[0]),
        *((name, obj) for name in array_files for obj in objects),
    ]
    expected = [
        (name, False, obj["department_id"], obj["department_name"])
        for name, obj in inputs
    ]
    assert collect_sorted_rows(
        records_df, "file_path", "corrupt", *DEPARTMENTS.fields
    ) == sorted(expected)


@pytest.mark.parametrize("piece_bytes", [1, 10**6])
def test_single_error_marks_entire_json_file_corrupt(warehouse, piece_bytes):
    # Deliberately malformed; each * is a placeholder for two valid objects.
    templates = [
        "[*,]",
        "[,*]",
        "[*,,*]",
        "[* *]",
        "[*,3,*]",
        "[*,null]",
        "[*",
        "[*]]",
        "[*],[*]",
    ]
    templates += ["*", "[[*]]", f"{BOM}[*]", "[*] x", '[*,"]']
    templates += [
        '[*,{"a":1,}]',
        '[{,"a":1},*]',
        '[*,{"a":[1,,2]}]',
        '[{"a":[1,2}],*]',
        '{"a":[*],1}',
    ]
    templates += ["{},{}", '{"a":[*]}\n{"a":[*]}', '[*,{"a":1,"b"}]', '[{"a":[1,]},*]']
    valid_objects = '{"department_id": "W1"},\n{"department_id": "W2"}'
    drop = {
        f"departments_{i}.json": text.replace("*", valid_objects)
        for i, text in enumerate(templates)
    }
    drops = land(warehouse, drop | {"departments.jsonl": BOM + "{}\n"})
    records_df = read_json_records(
        drops, classify_files(drops), [DEPARTMENTS], piece_bytes
    )
    expected = sorted((name, True, None) for name in [*drop, "departments.jsonl"])
    assert (
        collect_sorted_rows(records_df, "file_path", "corrupt", "department_id")
        == expected
    )


@pytest.mark.parametrize("piece_bytes", [1, 60])
def test_malformed_and_nested_json_is_read_in_bounded_splits(warehouse, piece_bytes):
    array_json = json.dumps(
        [{"department_id": f"W{i}", "department_name": "a, b"} for i in range(30)]
    )
    nested_json = f'{{"department_id":1,"department_name":"old","all":{array_json},"department_name":null}}'
    drop = {
        "departments_lost_quote.json": array_json.replace('"W3"', 'W3"'),
        "departments_lost_quotes.json": array_json.replace('"W3"', '"W3').replace(
            '"W28"', '"W28'
        ),
        "departments_truncated.json": array_json[:-9],
        "departments_wrapped.json": nested_json,
        "departments_wrapped_twice.json": f'[{nested_json},{{"all":{array_json},"department_name":"new"}}]',
    }
    drops = land(warehouse, drop)
    assert (
        read_json_splits(drops.files, piece_bytes)
        .filter("length(text) > 200")
        .isEmpty()
    )
    records_df = read_json_records(
        drops, classify_files(drops), [DEPARTMENTS], piece_bytes
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            records_df, "file_path", "corrupt", *DEPARTMENTS.fields
        )
    ] == [
        *[(True, None, None)] * 3,
        (False, "1", None),
        (False, None, "new"),
        (False, "1", None),
    ]


def test_negative_zero_preserves_sign(warehouse):
    text = r'{"department_name": "a\": -0, b", "x": [-0, {"y":-0.5}], "department_id": -0 }'
    drops = land(
        warehouse, {"departments.jsonl": f"{text}\n", "departments.json": f"[{text}]"}
    )
    records_df = read_json_records(drops, classify_files(drops), [DEPARTMENTS])
    assert (
        collect_sorted_rows(records_df, *DEPARTMENTS.fields)
        == [("-0", 'a": -0, b')] * 2
    )


def test_load_overwrites_staging_and_retains_dead_letters_by_run_date(warehouse):
    next_date = date(2024, 6, 2)
    loaded_at = datetime(2024, 6, 2, 1, tzinfo=UTC)
    second_file = {"admissions_2.csv": make_csv_text(ADMISSIONS, VALID_LINE)}
    land(
        warehouse,
        make_complete_drop(VALID_LINE, VALID_LINE, INVALID_LINE) | second_file,
    )
    counts = load_drop(warehouse, RUN_DATE)
    assert (counts[ADMISSIONS], counts[PATIENTS]) == (RowCounts(2, 1), RowCounts(1, 0))

    next_drop = make_complete_drop(VALID_LINE.replace("A1", "A9")) | {
        "patients.csv": make_csv_text(PATIENTS)
    }
    land(warehouse, next_drop, next_date)
    load_drop(warehouse, next_date, loaded_at)
    columns = ("admission_id", "readmission_flag", "ingested_at")
    assert collect_sorted_rows(warehouse.staging(ADMISSIONS).read(), *columns) == [
        ("A9", True, loaded_at)
    ]
    assert warehouse.staging(PATIENTS).read().isEmpty()
    assert collect_sorted_rows(
        warehouse.dead_letters.read(), "run_date", "admission_id"
    ) == [(RUN_DATE, "A2")]

    land(warehouse, make_complete_drop(VALID_LINE))
    load_drop(warehouse, RUN_DATE)
    assert warehouse.dead_letters.read().isEmpty()


def test_file_drops_builds_queryable_history(warehouse):
    next_date = date(2024, 6, 2)
    invalid_drop_date = date(2024, 6, 3)
    land(warehouse, make_complete_drop(VALID_LINE, INVALID_LINE))
    json_line = json.dumps(
        dict(zip(ADMISSIONS.fields, VALID_LINE.split(","), strict=True))
    )
    land(warehouse, {"admissions.jsonl": f"{json_line}\nnot JSON\n"}, next_date)
    land(
        warehouse,
        make_complete_drop(VALID_LINE) | {"doctors.csv": ""},
        invalid_drop_date,
    )
    assert file_drops(warehouse) == file_drops(warehouse) == [RUN_DATE, next_date]
    corrupt_files = collect_sorted_rows(corrupt_input(warehouse).read())
    assert corrupt_files == [(next_date, "admissions.jsonl", "admissions", 1)]
    report_df = avg_stay_by_department(warehouse.spark, warehouse.history_folder)
    assert collect_sorted_rows(report_df) == [("W1", "Icu", 2, 4, 2.0)]

    land(warehouse, {"admissions.jsonl": ""}, next_date)
    assert file_drops(warehouse, first=next_date) == [next_date]
    counts = [
        scan_run_date(warehouse, ADMISSIONS, run_date).count()
        for run_date in (RUN_DATE, next_date)
    ]
    assert counts == [2, 0]
    assert corrupt_input(warehouse).read().isEmpty()


def test_load_with_missing_file_writes_nothing(warehouse):
    drop = make_complete_drop(VALID_LINE)
    del drop["doctors.csv"]
    land(warehouse, drop)
    with pytest.raises(FileNotFoundError, match="doctors.csv"):
        load_drop(warehouse, RUN_DATE)
    assert [path.name for path in Path(warehouse.root).iterdir()] == ["raw"]


def test_load_of_empty_files_produces_empty_tables(warehouse):
    land(warehouse, {entity.main_file: "" for entity in ENTITIES})
    assert load_drop(warehouse, RUN_DATE) == dict.fromkeys(ENTITIES, RowCounts())
