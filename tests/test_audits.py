"""Tests for audit queries on a week of synthetic records, small enough to verify by hand."""

from datetime import date

import pytest

from tests.support import (
    make_admission,
    make_complete_drop,
    collect_sorted_rows,
    write_tables,
)
from wardmart.catalog import discover_queries
from wardmart.entities import ADMISSIONS, DEPARTMENTS, DOCTORS, PATIENTS, TREATMENTS

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
FIRST, SECOND, EIGHTH = (date(2024, 6, day) for day in (1, 2, 8))

RECORDS = {
    ADMISSIONS: [
        # doctor_id is corrected, then reverted.
        make_admission("A1", "2024-05-30", "2024-05-31"),
        make_admission(
            "A1", "2024-05-30", "2024-05-31", doctor_id="D2", run_date=SECOND
        ),
        make_admission("A1", "2024-05-30", "2024-05-31", run_date=EIGHTH),
        # Valid despite four data quality issues, then resent with an unparseable date.
        make_admission(
            "A2", "05/06/2024", "2024-06-03", patient_id="p1", readmission_flag="yes"
        ),
        make_admission("A2", "?", "2024-06-03", run_date=EIGHTH),
        # Three open stays: A3 is closed, A4's closing record is rejected, and A5 is never closed.
        make_admission("A3", "2024-05-20", ""),
        make_admission("A3", "2024-05-20", "2024-06-01", run_date=EIGHTH),
        make_admission("A4", "2024-05-25", ""),
        make_admission(
            "A4", "2024-05-25", "2024-06-01", doctor_id=None, run_date=SECOND
        ),
        make_admission("A5", "2024-05-28", " ", run_date=SECOND),
    ],
    PATIENTS: [
        ("P1", "40", "male", "oslo", FIRST),
        ("P1", "41", "male", "oslo", SECOND),
        ("P1", "n/a", None, "rome", SECOND),
        ("P1", "40", "MALE", " oslo", EIGHTH),
    ],
    DOCTORS: [("D1", "a", None, FIRST), ("D2", "b", "ent", EIGHTH)],
    DEPARTMENTS: [("W1", "icu", FIRST)],
    TREATMENTS: [("T1", "scan", "1,200", FIRST)],
}

STAY_CSV_FIELDS = "P1,D1,W1,T1,2024-01-01,2024-01-03"
DROPS = {
    FIRST: make_complete_drop(
        f"A1,{STAY_CSV_FIELDS}", f"A2,{STAY_CSV_FIELDS}", f"A3,{STAY_CSV_FIELDS}"
    ),
    SECOND: make_complete_drop(
        " A1,P1,D1,W1,T1,1/1/2024,3/1/2024",
        f"A2,x{STAY_CSV_FIELDS}",
        f"A4,{STAY_CSV_FIELDS}",
    )
    | {"doctors.csv": "doctor_id,specialization,name,room\nD1,ent,a,7\n"},
}

EXPECTED = {
    "admission_corrections": [("doctor_id", JUNE, 1, 2, 3.5, 6)],
    "open_stays": [("A5", "P1", "W1", date(2024, 5, 28), SECOND, 11)],
    "dead_letter_recovery": [
        ("A2", 1, EIGHTH, EIGHTH, None, "loaded_earlier", None),
        ("A3", 1, FIRST, FIRST, EIGHTH, "recovered", 7),
        ("A4", 2, FIRST, SECOND, None, "open", 7),
        ("A5", 1, SECOND, SECOND, None, "open", 6),
    ],
    "arrival_lag": [(MAY, 1, 0, 1, 1, 1, 1, 1, 1), (JUNE, 2, 1, 0, 1, 1, -2, 7, 7)],
    "late_dimension_keys": [
        ("department_id", JUNE, 5, 5, 0, 0, None),
        ("doctor_id", JUNE, 5, 4, 1, 0, 6),
        ("patient_id", JUNE, 5, 4, 0, 1, None),
        ("treatment_id", JUNE, 5, 5, 0, 0, None),
    ],
    "orphan_key_repairs": [("patient_id", "p1", 1, "P1")],
    "dimension_conflicts": [("patients", "P1", SECOND, 2, False)],
    "patient_history": [
        ("P1", 1, 40, "Male", "Oslo", FIRST, SECOND, False),
        ("P1", 2, 0, "Unknown", "Rome", SECOND, EIGHTH, False),
        ("P1", 3, 40, "Male", "Oslo", EIGHTH, None, True),
    ],
    "coercion_audit": [
        ("age_zeroed", JUNE, 1),
        ("cost_zeroed", JUNE, 1),
        ("date_ambiguous", JUNE, 1),
        ("flag_unrecognized", JUNE, 1),
        ("gender_defaulted", JUNE, 1),
        ("specialization_defaulted", JUNE, 1),
        ("stay_floored", JUNE, 1),
    ],
    "nightly_volume": [
        (FIRST, 4, None, False),
        (SECOND, 3, None, False),
        *[(date(2024, 6, day), 0, None, False) for day in range(3, 8)],
        (EIGHTH, 3, 4.0, False),
    ],
    "long_stay_outliers": [("A3", "T1", date(2024, 5, 20), 12, 1.0, 11.0)],
    "header_drift": [
        (SECOND, "doctors.csv", "doctors", 2, "name", "specialization", "misplaced", 1),
        (SECOND, "doctors.csv", "doctors", 3, "specialization", "name", "misplaced", 1),
        (SECOND, "doctors.csv", "doctors", 4, None, "room", "extra", 1),
    ],
    "refresh_diff": [
        (SECOND, FIRST, "A2", "changed"),
        (SECOND, FIRST, "A3", "removed"),
        (SECOND, FIRST, "A4", "added"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("week"), RECORDS, DROPS)


@pytest.mark.parametrize("name", EXPECTED)
def test_audit_query_returns_expected_rows(spark, data_dir, name):
    assert (
        collect_sorted_rows(discover_queries()[name](spark, data_dir)) == EXPECTED[name]
    )


def test_raw_column_profile(spark, data_dir):
    profile = collect_sorted_rows(
        discover_queries()["raw_column_profile"](spark, data_dir)
    )
    assert len(profile) == 20
    assert set(profile) >= {
        ("admissions", "discharge_date", 10, 0, 3, 0, 10, 3, "2024-05-31", 3),
        ("patients", "city", 4, 0, 0, 1, 5, 2, "oslo", 3),
        ("patients", "gender", 4, 1, 0, 0, 4, 2, "male", 2),
        ("doctors", "name", 2, 0, 0, 0, 1, 2, "a", 1),
    }


def test_late_and_corrected_records_restate_earlier_months(spark, tmp_path):
    march_end = date(2024, 3, 31)
    april_end = date(2024, 4, 30)
    june_end = date(2024, 6, 30)
    records = [
        make_admission("A2", "2024-02-10", "2024-02-12", run_date=date(2024, 3, 1)),
        # Late-arriving A1 makes A2 a readmission, until a correction moves A1 after A2.
        make_admission("A1", "2024-01-11", "2024-01-14", run_date=april_end),
        make_admission("A1", "2024-03-12", "2024-03-13", run_date=FIRST),
    ]
    data_dir = write_tables(tmp_path, {ADMISSIONS: records}, {})
    restatements = collect_sorted_rows(
        discover_queries()["report_restatements"](spark, data_dir)
    )
    assert [
        (cutoff, month.month, *metrics) for cutoff, month, *metrics in restatements
    ] == [
        (march_end, 2, 1, 0, 2, 1, 0, 2),
        (april_end, 1, 1, 0, 3, 1, 0, 3),
        (april_end, 2, 1, 1, 2, 0, 1, 0),
        (june_end, 1, 0, 0, 0, -1, 0, -3),
        (june_end, 2, 1, 0, 2, 0, -1, 0),
        (june_end, 3, 1, 0, 1, 1, 0, 1),
    ]
