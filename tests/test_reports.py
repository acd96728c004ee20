"""Test report and journey queries against hand-computed results for a small synthetic dataset."""

from datetime import date

import pytest

from tests.support import RUN_DATE, make_admission, collect_sorted_rows, write_tables
from wardmart.catalog import discover_queries
from wardmart.entities import ADMISSIONS, DEPARTMENTS, DOCTORS, PATIENTS, TREATMENTS

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

# P1 is admitted, transferred on the discharge date, then readmitted after 29 and 3 more days.
# P2 has two overlapping stays, the second in an unknown department. P3 has no admissions.
STAYS = [
    ("A1", "P1", "D1", "W1", "T1", "2024-01-01", "2024-01-03"),
    ("A2", "P1", "D2", "W2", "T2", "2024-01-03", "2024-01-04"),
    ("A3", "P1", "D1", "W1", "T1", "2024-02-01", "2024-02-02"),
    ("A4", "P1", "D1", "W1", "T1", "2024-02-04", "2024-02-03"),
    ("A5", "P2", "D1", "W1", "T2", "2024-01-30", "2024-02-02"),
    ("A6", "P2", "D2", "W9", "T9", "2024-01-31", "2024-02-01"),
]
RECORDS = {
    ADMISSIONS: [
        *((*stay, "false", RUN_DATE) for stay in STAYS),
        make_admission("A7", "2024-05-29", ""),
    ],
    PATIENTS: [
        (f"P{n}", "70" if n == 1 else "9", "other", "oslo", RUN_DATE) for n in (1, 2, 3)
    ],
    DOCTORS: [(f"D{n}", "name", "field", RUN_DATE) for n in (1, 2, 3)],
    DEPARTMENTS: [
        ("W1", "icu", RUN_DATE),
        ("W2", "x-ray", RUN_DATE),
        ("W3", "closed", RUN_DATE),
    ],
    TREATMENTS: [
        ("T1", "scan", "100", date(2024, 1, 2)),
        ("T1", "scan", "200", date(2024, 2, 4)),
        ("T2", "surgery", "50000", JANUARY),
    ],
}

EXPECTED = {
    "avg_stay_by_department": [("W1", "Icu", 4, 6, 1.5), ("W2", "X-Ray", 1, 1, 1.0)],
    "readmission_rate": [(JANUARY, 4, 2, 0.5), (FEBRUARY, 2, 2, 1.0)],
    "doctor_load": [
        ("D1", "Name", "Field", 4, 2, 6),
        ("D2", "Name", "Field", 2, 2, 2),
        ("D3", "Name", "Field", 0, 0, 0),
    ],
    "admission_trends": [(JANUARY, 4, 1, 4 / 3), (FEBRUARY, 2, 2, 2 / 3)],
    "treatment_cost_by_band": [("Critical", 2, 100_000, 50_000), ("Low", 3, 600, 200)],
    "readmission_flag_audit": [
        ("W1", 4, 0, 0, 2, 2, 0.5),
        ("W2", 1, 0, 0, 1, 0, 0.0),
        ("W9", 1, 0, 0, 1, 0, 0.0),
    ],
    "rolling_readmission_rate": [
        ("W1", JANUARY, 1, 0, 0.0),
        ("W1", date(2024, 1, 30), 2, 0, 0.0),
        ("W1", FEBRUARY, 2, 1, 0.5),
        ("W1", date(2024, 2, 4), 3, 2, 2 / 3),
        ("W2", date(2024, 1, 3), 1, 1, 1.0),
        ("W9", date(2024, 1, 31), 1, 1, 1.0),
    ],
    "peak_admission_weeks": [
        ("W1", 2024, date(2024, 1, 29), date(2024, 2, 4), 3),
        ("W2", 2024, date(2023, 12, 28), date(2024, 1, 3), 1),
        ("W9", 2024, date(2024, 1, 25), date(2024, 1, 31), 1),
    ],
    "doctor_peak_caseload": [
        ("D1", 2, FEBRUARY, 5),
        ("D2", 1, date(2024, 1, 3), 2),
        ("D3", 0, None, 0),
    ],
    "top_treatments_by_department": [
        ("W1", 1, "T1", "Scan", 3, 0.75, 600),
        ("W1", 2, "T2", "Surgery", 1, 0.25, 50_000),
        ("W2", 1, "T2", "Surgery", 1, 1.0, 50_000),
    ],
    "approx_cost_quantiles": [
        (None, 5, 200, 50_000, 50_000),
        ("W1", 4, 200, 50_000, 50_000),
        ("W2", 1, 50_000, 50_000, 50_000),
    ],
    "department_flows": [
        ("W1", "W1", 1, 1, 3.0, 1 / 3),
        ("W1", "W2", 1, 1, 2.0, 1 / 3),
        ("W1", "W9", 1, 1, 1.0, 1 / 3),
        ("W2", "W1", 1, 1, 29.0, 1.0),
    ],
    "adjusted_returns_by_doctor": [("D1", 4, 2, 2.0, 1.0), ("D2", 2, 1, 1.0, 1.0)],
    "department_occupancy": [
        ("W1", "Icu", date(2024, 1, 1), 1),
        ("W1", "Icu", date(2024, 1, 2), 1),
        ("W1", "Icu", date(2024, 1, 30), 1),
        ("W1", "Icu", date(2024, 1, 31), 1),
        ("W1", "Icu", date(2024, 2, 1), 2),
        ("W2", "X-Ray", date(2024, 1, 3), 1),
    ],
    "department_scorecard": [
        ("W1", "Icu", JANUARY, 2, 2.5, 0.0, 50_200, 4, None),
        ("W1", "Icu", FEBRUARY, 2, 0.5, 1.0, 400, 2, None),
        ("W2", "X-Ray", JANUARY, 1, 1.0, 1.0, 50_000, 1, None),
    ],
    "cost_at_admission": [
        ("A1", "T1", date(2024, 1, 1), None, None, 200),
        ("A2", "T2", date(2024, 1, 3), JANUARY, 50_000, 50_000),
        ("A3", "T1", date(2024, 2, 1), date(2024, 1, 2), 100, 200),
        ("A4", "T1", date(2024, 2, 4), date(2024, 2, 4), 200, 200),
        ("A5", "T2", date(2024, 1, 30), JANUARY, 50_000, 50_000),
        ("A6", "T9", date(2024, 1, 31), None, None, None),
    ],
    "bed_day_concentration": [(1, 1, 4, 4, 0.5), (51, 1, 4, 4, 1.0)],
    "open_stays": [("A7", "P1", "W1", date(2024, 5, 29), RUN_DATE, 3)],
    "overlapping_stays": [
        ("A5", "P2", date(2024, 1, 30), date(2024, 2, 2), 1),
        ("A6", "P2", date(2024, 1, 31), date(2024, 2, 1), 1),
    ],
    "care_episodes": [
        ("P1", date(2024, 1, 1), date(2024, 1, 4), 3, 2, 2),
        ("P1", date(2024, 2, 1), date(2024, 2, 2), 1, 1, 1),
        ("P1", date(2024, 2, 4), date(2024, 2, 4), 0, 1, 1),
        ("P2", date(2024, 1, 30), date(2024, 2, 2), 3, 2, 2),
    ],
    # A3 is a readmission after A2, but is 31 days after A1, and A2 does not extend A1's window.
    "index_admissions": [
        ("P1", 1, "A1", JANUARY, 1, 3),
        ("P1", 2, "A3", FEBRUARY, 1, 1),
        ("P2", 1, "A5", date(2024, 1, 30), 1, 4),
    ],
    "returns_after_discharge": [
        ("W1", JANUARY, 1, 1, 1.0),
        ("W1", FEBRUARY, 3, 1, 1 / 3),
        ("W2", JANUARY, 1, 1, 1.0),
        ("W9", FEBRUARY, 1, 0, 0.0),
    ],
    "time_to_readmission": [
        ("Paediatric", 1, 2, 1, 0.5),
        ("Senior", 2, 4, 1, 0.75),
        ("Senior", 3, 3, 1, 0.5),
        ("Senior", 29, 2, 1, 0.25),
    ],
    "care_networks": [("D1", "D1", 2, 1), ("D2", "D1", 2, 1), ("D3", "D3", 1, 0)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), RECORDS, {})


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, data_dir, name):
    actual = collect_sorted_rows(discover_queries()[name](spark, data_dir))
    assert actual == [pytest.approx(row) for row in EXPECTED[name]]


def test_dashboard_cube_grouping_sets(spark, data_dir):
    cube = collect_sorted_rows(discover_queries()["dashboard_cube"](spark, data_dir))
    # With and without year: 1 total, 3 + 2 + 3 single-dimension rows, 4 per other grouping set.
    assert len(cube) == 2 * (1 + 8 + 4 * 4)
    assert set(cube) >= {
        (None, None, None, None, 6, 2, 4, 8, 100_600),
        (2024, "W1", None, None, 4, 2, 2, 6, 50_600),
        (None, None, "Senior", None, 4, 1, 3, 4, 50_600),
        (None, None, None, "Critical", 2, 2, 1, 4, 100_000),
        (2024, "W9", "Paediatric", "Unmatched", 1, 1, 1, 1, 0),
    }
