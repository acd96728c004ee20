"""Tests for data retention, de-identified extracts and certification on synthetic records."""

import hmac
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    RUN_DATE,
    make_admission,
    raw,
    collect_sorted_rows,
    write_tables,
)
from tests.test_incremental import stop_while_overwriting
from wardmart.cleansing.dead_letters import store_dead_letters
from wardmart.entities import (
    ADMISSIONS,
    DEPARTMENTS,
    DOCTORS,
    ENTITIES,
    PATIENTS,
    TREATMENTS,
)
from wardmart.governance import certify, queries
from wardmart.governance.extract import (
    pseudonymize,
    publish_research_extract,
    research_extract,
)
from wardmart.governance.retention import purge_expired_patients
from wardmart.history import History
from wardmart.mart.publish import build_mart
from wardmart.quality.suite import QualityError, verify_mart

# Dummy key used only in these tests.
SECRET = b"not a real key"
MASTER_RECORDS = {
    DOCTORS: [("D1", "a", "ent", RUN_DATE)],
    DEPARTMENTS: [("W1", "icu", RUN_DATE)],
    TREATMENTS: [("T1", "scan", "900", RUN_DATE), ("T2", "refund", "-1", RUN_DATE)],
}


@pytest.mark.parametrize("secret", [SECRET, SECRET * 9])
def test_pseudonymize_matches_hmac_sha256(spark, secret):
    pseudonym = spark.range(1).select(pseudonymize(F.lit("Pé"), secret)).first()[0]
    assert pseudonym == hmac.new(secret, "Pé".encode(), "sha256").hexdigest()


def test_suppresses_quasi_identifiers_until_min_group_size_is_met(
    spark, warehouse, tmp_path
):
    patients = {
        "P1": ("30", "male", "oslo"),
        "P2": ("31", "male", "oslo"),
        "P3": ("32", "male", "rome"),
        "P4": ("33", "male", "bern"),
        "P5": ("70", "male", "oslo"),
        "P6": ("71", "female", "oslo"),
        "P7": ("5", "other", "oslo"),
        "": ("6", "other", "oslo"),
    }
    admissions = [
        make_admission(f"A{id}", patient_id=id) for id in [*patients, "unknown"]
    ]
    admissions += [
        make_admission("again", patient_id="P7"),
        make_admission("noted", treatment_id="a note"),
    ]
    patients["never admitted"] = patients["P7"]
    records = {
        ADMISSIONS: admissions,
        PATIENTS: [(id, *attributes, RUN_DATE) for id, attributes in patients.items()],
    }
    history = History(spark, write_tables(tmp_path, MASTER_RECORDS | records, {}))
    tables = history.stays, history.patients, history.treatments
    assert publish_research_extract(warehouse, *tables, SECRET, smallest_group=2) == 4
    extract_df = research_extract(warehouse).read()
    assert collect_sorted_rows(
        extract_df, "age_band", "gender", "city", "treatment_id"
    ) == [
        *[("Senior", None, None, "T1")] * 2,
        *[("Young Adult", "Male", None, "T1")] * 2,
        ("Young Adult", "Male", "Oslo", None),
        *[("Young Adult", "Male", "Oslo", "T1")] * 2,
    ]
    assert extract_df.select("patient_key").distinct().count() == 6


def test_deidentified_extract_satisfies_k_anonymity(spark, data_root):
    extract_df = queries.deidentified_extract(spark, str(data_root / "sf0.01"))
    groups_df = extract_df.groupBy("age_band", "gender", "city").agg(
        F.count_distinct("patient_key")
    )
    group_sizes = [group[-1] for group in groups_df.collect()]
    assert len(group_sizes) > 20 and min(group_sizes) >= 5


def test_rerunning_interrupted_purge_deletes_all_expired_data(
    spark, warehouse, tmp_path
):
    expired_date = RUN_DATE - timedelta(31)
    cutoff_date = RUN_DATE - timedelta(30)
    admissions = [
        make_admission("A1", patient_id=" GONE", run_date=expired_date),
        make_admission("A2", "?", patient_id="GONE", run_date=date(2024, 1, 5)),
        make_admission("A3", patient_id="P1", run_date=expired_date),
        make_admission("A4", "?", patient_id="P1", run_date=cutoff_date),
        make_admission("A5", patient_id="", run_date=expired_date),
    ]
    patients = [
        ("GONE", "1", "male", "oslo", expired_date),
        ("gone", "1", "male", "oslo", RUN_DATE),
    ]
    records = MASTER_RECORDS | {ADMISSIONS: admissions, PATIENTS: patients}
    history = History(spark, write_tables(tmp_path, records, {}))
    for entity in (ADMISSIONS, PATIENTS):
        warehouse.records(entity).replace_partitions(history.raw(entity))
        build_mart(warehouse, history.staged())
    store_dead_letters(warehouse, history.raw(ADMISSIONS))

    with stop_while_overwriting(warehouse.records(ADMISSIONS), "replace_partitions"):
        purge_expired_patients(warehouse, 30)
    assert collect_sorted_rows(purge_expired_patients(warehouse, 30)) == [
        ("dead_letter", 1, 0, 0, 1, 1),
        ("dim_patients", 1, 0, 0, 1, 1),
        ("fact_admissions", 2, 0, 0, 2, 1),
        ("raw_admissions", 3, 0, 0, 3, 1),
        ("raw_patients", 1, 0, 0, 1, 1),
    ]
    files = [file for file in Path(warehouse.root).rglob("*.parquet") if file.is_file()]
    assert not any(
        "GONE" in str(pq.ParquetFile(file).read().to_pylist()) for file in files
    )


def test_quarantined_rows_are_published_once_valid(spark, warehouse, monkeypatch):
    mart = certify.CertifiedMart(warehouse)
    admissions = [
        make_admission("A1", treatment_id="T2", doctor_id="D9"),
        make_admission("A2"),
        make_admission(""),
    ]

    def rebuild_and_get_failures(gender: str) -> list[tuple]:
        records = MASTER_RECORDS | {
            ADMISSIONS: admissions,
            PATIENTS: [("P1", "1", gender, "oslo", RUN_DATE)],
        }
        mart.rebuild(
            {entity: raw(spark, records[entity], entity) for entity in ENTITIES}
        )
        return collect_sorted_rows(
            mart.outcomes().filter("NOT published"), "record_id", "failed_columns"
        )

    assert rebuild_and_get_failures("m") == [
        ("A1", "doctor_id,patient_id,treatment_id"),
        ("A2", "patient_id"),
        ("P1", "gender"),
        ("T2", "treatment_cost"),
    ]
    assert rebuild_and_get_failures("male") == [
        ("A1", "doctor_id,treatment_id"),
        ("T2", "treatment_cost"),
    ]
    monkeypatch.setattr(certify, "GENDERS", ("M",))
    with pytest.raises(QualityError):
        rebuild_and_get_failures("m")
    assert len(verify_mart(mart.published)) == 22
    assert collect_sorted_rows(
        mart.published.fact.read(), "admission_id", "readmission_flag"
    ) == [("A2", True)]
    assert collect_sorted_rows(mart.set_aside.read(), "reject_reason") == [
        ("blank_id",)
    ]


def test_enriches_only_admissions_with_invalid_foreign_keys(
    spark, warehouse, monkeypatch
):
    def count_and_enrich(df, *args, **kwargs):
        enriched_counts.append(df.count())
        return original_enrich(df, *args, **kwargs)

    enriched_counts = []
    original_enrich = certify.enrich
    mart = certify.CertifiedMart(warehouse)
    monkeypatch.setattr(certify, "enrich", count_and_enrich)
    admissions = [
        make_admission("X", doctor_id="D9"),
        *(make_admission(f"A{i}") for i in range(50)),
    ]
    records = MASTER_RECORDS | {
        ADMISSIONS: admissions,
        PATIENTS: [("P1", "1", "male", "oslo", RUN_DATE)],
    }
    mart.rebuild({entity: raw(spark, records[entity], entity) for entity in ENTITIES})
    assert enriched_counts == [1]
    quarantined_rows = collect_sorted_rows(
        mart.quarantine(ADMISSIONS).read(), "admission_id", "failed_columns"
    )
    assert (quarantined_rows, mart.published.fact.read().count()) == (
        [("X", "doctor_id")],
        50,
    )
