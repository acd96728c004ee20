"""Detect changes between drops that don't fail a load: header drift and admission changes."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import clean_admissions
from wardmart.entities import ADMISSION_DATES, ADMISSION_IDS, ADMISSIONS
from wardmart.ingest.audit import select_main_files
from wardmart.ingest.records import FILE_COLUMNS, read_csv_lines, read_csv_records
from wardmart.ingest.validation import (
    DropSource,
    classify_files,
    inspect_files,
    get_loadable_dates,
    names_by_entity,
)
from wardmart.sources.scratch import create_local_relation


def header_drift(drops: DropSource) -> DataFrame:
    """Return the positions where an accepted header differs from the expected column order.

    Validation ignores column order but loading is positional, so a "misplaced" column passes
    and then loads into the wrong field. `record_count` is the number of records affected.
    """
    record_counts_df = (
        read_csv_lines(drops, classify_files(drops))
        .groupBy(*FILE_COLUMNS)
        .agg(F.count("*").alias("record_count"))
    )
    return (
        inspect_files(drops)
        .filter("status = 'OK'")
        .withColumn("expected", names_by_entity(lambda entity: entity.fields))
        .selectExpr(
            *FILE_COLUMNS, "posexplode(arrays_zip(expected, header)) AS (index, names)"
        )
        .filter("names.expected IS DISTINCT FROM names.header")
        .join(record_counts_df, list(FILE_COLUMNS), "left")
        .selectExpr(
            *FILE_COLUMNS,
            "index + 1L AS field_position",
            "names.expected AS expected_name",
            "names.header AS found_name",
            """CASE WHEN names.header IS NULL THEN 'absent'
                    WHEN names.expected IS NULL THEN 'extra'
                    ELSE 'misplaced' END AS drift_kind""",
            "coalesce(record_count, 0) AS record_count",
        )
    )


def refresh_diff(drops: DropSource) -> DataFrame:
    """Return the admissions that each load adds, removes or changes relative to the previous load.

    Each id is compared on its set of distinct cleaned records. A two-stage aggregation compares
    the sets record by record, so a heavily skewed id's records are never collected into one row.
    """
    run_dates = get_loadable_dates(drops)
    comparison_rows = [
        (run_date, newer, older)
        for older, newer in pairwise(run_dates)
        for run_date in (older, newer)
    ]
    comparisons_df = create_local_relation(
        drops.spark, comparison_rows, "run_date date, newer date, older date"
    )
    return (
        clean_admissions(
            read_csv_records(drops, select_main_files(drops, run_dates), [ADMISSIONS])
        )
        .join(comparisons_df, "run_date")
        .groupBy("newer", "older", *ADMISSION_IDS, *ADMISSION_DATES)
        .agg(
            F.expr("any(run_date = newer) AS in_newer"),
            F.expr("any(run_date = older) AS in_older"),
        )
        .groupBy("newer", "older", "admission_id")
        .agg(
            F.when(~F.bool_or("in_older"), "added")
            .when(~F.bool_or("in_newer"), "removed")
            .when(F.expr("any(in_newer != in_older)"), "changed")
            .alias("change_kind")
        )
        .filter("change_kind IS NOT NULL")
        .withColumnsRenamed({"newer": "run_date", "older": "previous_run_date"})
    )
