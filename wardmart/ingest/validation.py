"""Validate a drop's headers so that an invalid drop fails before any data is loaded."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, fields
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart.entities import ENTITIES, Entity
from wardmart.functions.dates import isin_dates
from wardmart.functions.records import strip_carriage_return, split_csv
from wardmart.ingest.landing import LANDABLE_PATH
from wardmart.operators.projection import evaluate_once, union_all
from wardmart.sources.drop_folder import DropFolder
from wardmart.sources.drop_tables import DropTables
from wardmart.sources.warehouse import Warehouse

DropSource = DropFolder | DropTables

# Possible load statuses of a drop.
LOADED = "loaded"
INCOMPLETE = "incomplete"
INVALID = "invalid"


@dataclass(frozen=True)
class ValidationResult:
    """Validation status and details for one drop.

    `entity_files` holds the file count per entity, `failures` maps each failed file to its
    missing columns, and `missing_files` lists the main files that were not delivered.
    """

    run_date: date
    status: str = INVALID
    entity_files: dict[str, int] = field(default_factory=dict)
    failures: dict[str, str] = field(default_factory=dict)
    missing_files: list[str] = field(default_factory=list)
    file_count: int = 0

    @property
    def passed(self) -> bool:
        return self.status != INVALID

    def __str__(self) -> str:
        problems = [
            f"{path} lacks {columns}" for path, columns in sorted(self.failures.items())
        ]
        if self.status == INVALID and not problems:
            problems = ["it has no CSV or JSON files"]
        problems += [f"{name} is missing" for name in self.missing_files]
        return "; ".join(
            [f"The drop of {self.run_date} counts as {self.status}", *problems]
        )


class InvalidDropError(ValueError):
    """Raised when a drop fails validation."""

    def __init__(self, result: ValidationResult):
        super().__init__(str(result))
        self.verdict = result


def names_by_entity(get_names: Callable[[Entity], Sequence[str]]) -> Column:
    """Build an array column holding the result of `get_names` for each row's `entity`."""
    entries = ", ".join(
        f"'{e.name}', split('{','.join(get_names(e))}', ',')" for e in ENTITIES
    )
    return F.expr(f"map({entries})[entity]")


def classify_files(drops: DropSource) -> DataFrame:
    """List all files with a `landable` flag and, if landable, the first `entity` matching the path."""
    entity_cases = " ".join(
        f"WHEN file_path RLIKE '(?i){e.name}' THEN '{e.name}'" for e in ENTITIES
    )
    files = drops.files.selectExpr(
        "*", rf"file_path RLIKE r'\A{LANDABLE_PATH}\z' AS landable"
    )
    return files.selectExpr(
        "*", f"CASE WHEN NOT landable THEN NULL {entity_cases} END AS entity"
    )


def inspect_files(drops: DropSource, strict: bool = False) -> DataFrame:
    """Return all files with their `header`, `missing_columns` and validation `status`.

    An entity's CSV files are OK or FAIL: column names must match exactly, but order and extra
    columns are ignored. Other landable files are SKIP, and the rest have a null status. In
    `strict` mode, a column also counts as missing if it is not at its expected position.
    """
    files = classify_files(drops)
    has_header = F.expr("entity IS NOT NULL AND endswith(file_path, '.csv')")
    required_columns = names_by_entity(lambda entity: entity.required)
    schema_columns = names_by_entity(lambda entity: entity.fields)
    present_columns = (
        F.zip_with("header", schema_columns, lambda a, b: F.when(a == b, a))
        if strict
        else "header"
    )
    first_lines = drops.first_lines(files.filter(has_header))
    checked = (
        evaluate_once(
            first_lines, header=split_csv(strip_carriage_return(F.col("line")))
        )
        .withColumn(
            "missing", F.array_sort(F.array_except(required_columns, present_columns))
        )
        .selectExpr(
            *files.columns,
            "header",
            "IF(size(missing) = 0, 'OK', 'FAIL') AS status",
            "array_join(missing, ',') AS missing_columns",
        )
    )
    unchecked = files.filter(~has_header).selectExpr(
        "*", "IF(landable, 'SKIP', NULL) AS status", "'' AS missing_columns"
    )
    return union_all([checked, unchecked])


def check_headers(drops: DropSource) -> DataFrame:
    """Return the header validation result for each landable file."""
    return (
        inspect_files(drops)
        .filter("landable")
        .select("run_date", "file_path", "entity", "status", "missing_columns")
    )


def summarize_drops(drops: DropSource, strict: bool = False) -> DataFrame:
    """Return one row per drop with file counts, a `passed` flag and the `ValidationResult` fields.

    A drop passes if it has at least one landable file and no failures. A passing drop is loaded
    only if every entity's main file is present; otherwise it is incomplete.
    """
    entity_count_entries = (
        expr
        for e in ENTITIES
        for expr in (F.lit(e.name), F.expr(f"count_if(entity = '{e.name}')"))
    )
    main_files = F.lit([entity.main_file for entity in ENTITIES])
    failure = F.expr("IF(status = 'FAIL', struct(file_path, missing_columns), NULL)")
    return (
        inspect_files(drops, strict)
        .groupBy("run_date")
        .agg(
            F.count("status").alias("file_count"),
            F.expr("count_if(status = 'OK') AS ok_files"),
            F.expr("count_if(status = 'FAIL') AS failed_files"),
            F.expr("count_if(status = 'SKIP') AS skipped_files"),
            F.create_map(*entity_count_entries).alias("entity_files"),
            F.map_from_entries(F.collect_list(failure)).alias("failures"),
            F.array_except(main_files, F.collect_list("file_path")).alias(
                "missing_files"
            ),
        )
        .withColumn("passed", F.expr("file_count > 0 AND failed_files = 0"))
        .withColumn(
            "status",
            F.when(~F.col("passed"), INVALID)
            .when(F.size("missing_files") > 0, INCOMPLETE)
            .otherwise(LOADED),
        )
    )


def get_validation_results(
    drops: DropSource, strict: bool = False
) -> list[ValidationResult]:
    """Return the validation result for each drop with at least one file, oldest first."""
    rows = (
        summarize_drops(drops, strict)
        .select(*(f.name for f in fields(ValidationResult)))
        .collect()
    )
    return sorted(
        (ValidationResult(*row) for row in rows), key=lambda result: result.run_date
    )


def get_loadable_dates(drops: DropSource) -> list[date]:
    """Return the run dates of valid, complete drops, oldest first."""
    return [
        result.run_date
        for result in get_validation_results(drops)
        if result.status == LOADED
    ]


def select_accepted_files(drops: DropSource) -> DataFrame:
    """Return the classified files of the drops that pass validation."""
    passed_dates = [
        result.run_date for result in get_validation_results(drops) if result.passed
    ]
    return classify_files(drops).filter(isin_dates("run_date", passed_dates))


def get_validation_result(
    warehouse: Warehouse, run_date: date, strict: bool = False
) -> ValidationResult:
    """Return the validation result for `run_date`, which is invalid if no files have landed."""
    results = get_validation_results(warehouse.drops([run_date]), strict)
    return results[0] if results else ValidationResult(run_date)


def validate_drop(
    warehouse: Warehouse, run_date: date, strict: bool = False
) -> ValidationResult:
    """Validate every file landed for `run_date` and raise InvalidDropError if the drop fails.

    `strict` mode also rejects files whose columns would load into the wrong fields.
    """
    result = get_validation_result(warehouse, run_date, strict)
    if not result.passed:
        raise InvalidDropError(result)
    return result
