"""Management report queries over the record history in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from wardmart.entities import ADMISSIONS, TREATMENTS
from wardmart.history import History
from wardmart.operators.projection import distinct_dates
from wardmart.reports import (
    costs,
    dashboards,
    occupancy,
    restatements,
    stays,
    trends,
    workload,
)
from wardmart.reports.publish import publish_report
from wardmart.sources.warehouse import Warehouse


def avg_stay_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average length of stay per department."""
    history = History(spark, data_dir)
    return stays.avg_stay_by_department(history.admissions, history.departments)


def stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact length-of-stay percentiles per department and age band."""
    history = History(spark, data_dir)
    return stays.stay_percentiles(history.admissions, history.patient_ages, history.ids)


def long_stay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions that were unusually long for their treatment, with their excess days."""
    return stays.long_stay_outliers(History(spark, data_dir).admissions)


def bed_day_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of bed days by patient percentile, highest usage first."""
    return stays.bed_day_concentration(History(spark, data_dir).admissions)


def readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-day readmission rate, month by month."""
    return trends.readmission_rate_by_days(History(spark, data_dir).admissions)


def rolling_readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readmission rate over a trailing 30-day window, per department and day."""
    return trends.rolling_readmission_rate(History(spark, data_dir).fact)


def admission_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly admission counts with their rank within the year and seasonal index."""
    return trends.admission_trends(History(spark, data_dir).admissions)


def peak_admission_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day window with the most admissions per department and year."""
    return trends.peak_admission_weeks(History(spark, data_dir).admissions)


def doctor_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient load per doctor."""
    history = History(spark, data_dir)
    return workload.doctor_load(history.admissions, history.doctors)


def doctor_peak_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's peak number of concurrent inpatients and the date first reached."""
    history = History(spark, data_dir)
    return workload.doctor_peak_caseload(history.admissions, history.doctors)


def department_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of occupied beds per department and day."""
    history = History(spark, data_dir)
    return occupancy.department_occupancy(history.admissions, history.departments)


def open_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays with no discharge date yet, which the occupancy report excludes."""
    history = History(spark, data_dir)
    return occupancy.open_stays(history.raw(ADMISSIONS), history.newest_run_date())


def treatment_cost_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatment spending per cost band."""
    history = History(spark, data_dir)
    return costs.treatment_cost_by_band(history.admissions, history.treatments)


def top_treatments_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent treatments per department."""
    history = History(spark, data_dir)
    return costs.top_treatments_by_department(history.admissions, history.treatments)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and upper percentiles of cost per admission, by department and overall."""
    history = History(spark, data_dir)
    return costs.cost_quantiles(history.admissions, history.treatments)


def cost_at_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission with the price as of its admission date and the current price."""
    history = History(spark, data_dir)
    return costs.cost_at_admission(history.admissions, history.cleaned(TREATMENTS))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the cube of totals by year, department, age band and cost band."""
    history = History(spark, data_dir)
    cube = dashboards.dashboard_cube(
        history.fact, history.patient_ages, history.treatments
    )
    return publish_report(Warehouse.temporary(spark), "dashboard_cube", cube).read()


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly scorecard for each department."""
    history = History(spark, data_dir)
    return dashboards.department_scorecard(
        history.fact, history.departments, history.treatments
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients by department and month by rolling up stored sketches."""
    sketches = dashboards.patient_sketches(History(spark, data_dir).admissions)
    table = publish_report(Warehouse.temporary(spark), "patient_sketches", sketches)
    return dashboards.roll_up_patient_sketches(table.read())


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics as of each month end, with the deltas from late-arriving records."""
    history = History(spark, data_dir)
    month_ends = history.raw(ADMISSIONS).selectExpr("last_day(run_date) AS day")
    return restatements.report_restatements(
        history.admissions, distinct_dates(month_ends, "day")
    )
