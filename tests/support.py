"""Helpers for building test inputs and comparing results."""

import math
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardmart import sql_definitions
from wardmart.entities import ADMISSIONS, ENTITIES, Entity
from wardmart.sources.scratch import create_local_relation

RUN_DATE = date(2024, 6, 1)
INPUT_TABLES = [
    *(f"raw_{entity.name}" for entity in ENTITIES),
    "drop_files",
    "drop_lines",
]


def make_admission(
    admission_id="A1", admitted="2024-01-01", discharged="2024-01-03", **overrides
) -> tuple:
    """Build a synthetic raw admission record. Any field can be overridden by name."""
    values = (
        admission_id,
        "P1",
        "D1",
        "W1",
        "T1",
        admitted,
        discharged,
        "false",
        RUN_DATE,
    )
    record = dict(zip([*ADMISSIONS.fields, "run_date"], values, strict=True))
    assert overrides.keys() <= record.keys()
    return tuple((record | overrides).values())


def raw(
    spark: SparkSession, rows: list[tuple], entity: Entity = ADMISSIONS
) -> DataFrame:
    return create_local_relation(spark, rows, entity.raw_schema)


def make_csv_text(entity: Entity, *lines: str) -> str:
    return "".join(f"{line}\n" for line in [",".join(entity.fields), *lines])


def make_complete_drop(*admission_lines: str) -> dict[str, str]:
    """Build the five main files of a synthetic drop, with one record per master data file."""
    lines = [
        admission_lines,
        ["P1,45,male,oslo"],
        ["D1,dr. a,ent"],
        ["W1,icu"],
        ["T1,scan,900"],
    ]
    return {
        e.main_file: make_csv_text(e, *body)
        for e, body in zip(ENTITIES, lines, strict=True)
    }


def write_files(directory: Path | str, files: dict[str, str]) -> str:
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        path = Path(directory, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(directory)


def write_tables(
    directory: Path,
    records: dict[Entity, list[tuple]],
    drops: dict[date, dict[str, str]],
) -> str:
    """Write records and drops as the seven Parquet input tables. Omitted tables are empty."""

    def write_parquet(
        name: str, rows: list[tuple], /, **column_types: pa.DataType
    ) -> None:
        row_dicts = [dict(zip(column_types, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, pa.schema(column_types)),
            directory / f"{name}.parquet",
        )

    for entity in ENTITIES:
        fields = dict.fromkeys(entity.fields, pa.string())
        write_parquet(
            f"raw_{entity.name}",
            records.get(entity, []),
            **fields,
            run_date=pa.date32(),
        )
    files, lines = [], []
    for run_date, drop in drops.items():
        for path, text in drop.items():
            files.append((len(files), run_date, path))
            for line in text.split("\n")[:-1]:
                lines.append((3 * len(lines) - 50, len(files) - 1, line))
    write_parquet(
        "drop_files",
        files,
        file_id=pa.int64(),
        run_date=pa.date32(),
        file_path=pa.string(),
    )
    write_parquet(
        "drop_lines",
        lines[::-1],
        line_id=pa.int64(),
        file_id=pa.int64(),
        line_text=pa.string(),
    )
    return str(directory)


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_query(name: str, data_dir: Path | str) -> pa.Table:
    return run_sql(sql_definitions.build_statement(name), data_dir)


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and float columns as the last sort keys."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    table = table.select(columns) if columns else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    sorted_table = table.sort_by(sort_keys, null_placement="at_start")
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a tolerance to allow for summation error.
    """
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=False
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
