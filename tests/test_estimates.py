"""Tests for sketch error bounds and the accuracy of ambiguous date resolution."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_admission,
    run_reference_query,
    raw,
    collect_sorted_rows,
    run_sql,
)
from wardmart import sql_definitions
from wardmart.cleansing.ambiguous_dates import resolve_ambiguous_dates
from wardmart.entities import ADMISSION_DATES, ADMISSION_IDS, ADMISSIONS
from wardmart.history import History
from wardmart.quality.consistency import find_heavy_hitters
from wardmart.quality.queries import approx_heavy_keys
from wardmart.reports.dashboards import patient_sketches, roll_up_patient_sketches
from wardmart.reports.queries import approx_distinct_patients
from wardmart.sources.scratch import create_local_relation


@pytest.fixture(params=["sf0.001", "sf0.1"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


def test_approx_distinct_patients_is_within_tolerance(spark, data_dir):
    reference_table = run_sql(
        f"""SELECT department_id, date_trunc('month', admission_date)::DATE AS admission_month,
                   count(*), count(DISTINCT patient_id)
            FROM ({sql_definitions.build_statement("clean_admissions")})
            GROUP BY CUBE (department_id, admission_month)""",
        data_dir,
    )
    exact_counts = {row[:3]: row[3] for row in collect_sorted_rows(reference_table)}
    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(approx_distinct_patients(spark, data_dir))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_sketch_counts_blank_patient_id(spark):
    rows = [("", date(2024, 1, 1), patient_id) for patient_id in ("", "", "P1")]
    fact_df = create_local_relation(
        spark, rows, "department_id string, admission_date date, patient_id string"
    )
    totals_df = roll_up_patient_sketches(patient_sketches(fact_df))
    assert (
        collect_sorted_rows(totals_df, "admissions", "approx_patients") == [(3, 2)] * 4
    )


def test_finds_heavy_hitters_and_excludes_infrequent_keys(spark, data_dir):
    admissions = run_reference_query("clean_admissions", data_dir)
    total = len(admissions)
    exact_counts = Counter(
        (column, id)
        for column in ADMISSION_IDS[1:]
        for id in admissions[column].to_pylist()
    )
    heavy_hitters = collect_sorted_rows(approx_heavy_keys(spark, data_dir))
    assert {row[:2] for row in heavy_hitters} >= {
        key for key, n in exact_counts.items() if n >= total / 100
    }
    for column, id, estimate, total_rows in heavy_hitters:
        assert exact_counts[column, id] >= total / 200
        assert abs(estimate - exact_counts[column, id]) <= total / 500
        assert total_rows == total


def test_finds_heavy_hitter_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 201 = 1 THEN 'light' ELSE string(id) END AS key"
    heavy_hitters_df = find_heavy_hitters(
        spark.range(400_000, numPartitions=20).selectExpr(key_expr), ["key"]
    )
    assert collect_sorted_rows(heavy_hitters_df) == [
        ("key", "", pytest.approx(4000, abs=800), 400_000)
    ]


def test_infers_day_month_order_of_reformatted_dates(spark, data_root):
    """Reformat ISO sample dates with slashes, some month-first, and check the inferred order."""
    raw_df = History(spark, str(data_root / "sf0.01")).raw(ADMISSIONS)
    unambiguous_df = raw_df.filter(
        " AND ".join(f"{column} LIKE '20__-__-__'" for column in ADMISSION_DATES)
    )
    bucket = F.pmod(F.hash("admission_id"), F.lit(10))
    date_format = (
        F.when(bucket == 0, "MM/dd/yyyy")
        .when(bucket < 4, "dd/MM/yyyy")
        .otherwise("yyyy-MM-dd")
    )
    reformatted_df = unambiguous_df.withColumns(
        {
            column: F.to_char(F.try_to_date(column), date_format)
            for column in ADMISSION_DATES
        }
        | {"patient_id": (bucket == 0).cast("string")}
    )
    resolved_rows = collect_sorted_rows(
        resolve_ambiguous_dates(reformatted_df), "patient_id", "month_first"
    )
    confusion_matrix = Counter(
        (label == "true", month_first) for label, month_first in resolved_rows
    )
    assert confusion_matrix[True, True] > 500
    assert confusion_matrix[True, False] < 0.02 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] < 0.02 * confusion_matrix[False, False]


def test_resolves_ambiguity_from_paired_date_or_plausible_stay_length(spark):
    rng = random.Random(19)
    baseline_rows = []
    for _ in range(300):
        admitted = date(2024, 1, 1) + timedelta(rng.randrange(300))
        discharged = admitted + timedelta(rng.randrange(1, 9))
        run_date = discharged + timedelta(1)
        baseline_rows.append(
            make_admission("U", str(admitted), str(discharged), run_date=run_date)
        )
    ambiguous_rows = [
        make_admission(
            "plausible as loaded", "03/04/2024", "06/04/2024", run_date=date(2024, 4, 7)
        ),
        make_admission(
            "plausible swapped", "04/03/2024", " 4/6/2024", run_date=date(2024, 4, 7)
        ),
        make_admission("proven", "04/03/2024", "04/13/2024", run_date=date(1990, 1, 1)),
        make_admission("rejected", "04/03/2024", None),
        make_admission("symmetric", "04/04/2024", "05/05/2024"),
    ]
    resolved_df = resolve_ambiguous_dates(
        raw(spark, baseline_rows + ambiguous_rows)
    ).filter("confidence > 0.99")
    columns = ("admission_id", "month_first", "admission_date", "length_of_stay")
    assert collect_sorted_rows(resolved_df, *columns, "loaded_length_of_stay") == [
        ("plausible as loaded", False, date(2024, 4, 3), 3, 3),
        ("plausible swapped", True, date(2024, 4, 3), 3, 92),
        ("proven", True, date(2024, 4, 3), 10, 40),
    ]
