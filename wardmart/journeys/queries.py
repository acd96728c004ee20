"""Patient journey queries over the record history in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from wardmart.history import History
from wardmart.journeys import episodes, handovers, patients, returns, sequences


def previous_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each patient's admissions and add the previous admission date and gap in days."""
    return sequences.get_previous_admissions(History(spark, data_dir).admissions)


def department_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readmissions by source and destination department."""
    return sequences.department_flows(History(spark, data_dir).admissions)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and back-to-back stays into continuous episodes of care."""
    return episodes.care_episodes(History(spark, data_dir).stored_stays())


def index_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions that start a 30-day window; readmissions within it do not start another."""
    return episodes.index_admissions(History(spark, data_dir).admissions)


def returns_after_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day return rate per discharging department and month."""
    return returns.returns_after_discharge(History(spark, data_dir).stored_stays())


def adjusted_returns_by_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each doctor's observed 30-day returns with those expected from their case mix."""
    history = History(spark, data_dir)
    stays = history.stored_stays()
    return returns.adjusted_returns_by_doctor(
        stays, history.patient_ages, history.doctors
    )


def time_to_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the readmission-free survival curve for each age band."""
    history = History(spark, data_dir)
    study_end = history.newest_run_date()
    return returns.time_to_readmission(history.stays, history.patient_ages, study_end)


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each patient's admissions, readmissions, days, cost and main department."""
    history = History(spark, data_dir)
    return patients.patient_summary(
        history.fact_for_counting, history.patients, history.treatments
    )


def treatment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find treatment pairs that frequently co-occur for the same patient."""
    history = History(spark, data_dir)
    return patients.find_treatment_pairs(history.admissions, history.treatments)


def care_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of doctors connected by handovers of readmitted patients."""
    history = History(spark, data_dir)
    return handovers.care_networks(history.admissions, history.doctors)


def doctor_handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each doctor by PageRank in the readmission handover graph."""
    history = History(spark, data_dir)
    return handovers.doctor_handover_rank(history.admissions, history.doctors)
