"""Queries that train models on earlier history in `data_dir` and score a later holdout period."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmart.history import History
from wardmart.journeys.episodes import stay_end_date
from wardmart.journeys.patients import aggregate_patient_usage
from wardmart.journeys.returns import RETURN_WINDOW_DAYS
from wardmart.learning import forecast, risk, segments, stay_length
from wardmart.sources.scratch import materialize, create_scratch_folder

TEST_PERIOD = timedelta(days=365)
# Late-arriving records leave labels incomplete for the most recent days.
LABEL_MATURITY_PERIOD = timedelta(days=60)
FORECAST_CUTOFF_AGE = timedelta(days=120)


def readmission_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted readmission risk and actual outcomes for the past year's discharges."""
    history = History(spark, data_dir)
    model_path = f"{create_scratch_folder(spark)}/model"
    as_of_date = history.newest_run_date()
    examples = materialize(
        risk.build_risk_examples(
            history.stored_stays(), history.patient_ages, history.treatments
        )
    )
    test_start = as_of_date - TEST_PERIOD
    end_date = F.col("end_date")
    label_known_before_test = end_date < test_start - timedelta(RETURN_WINDOW_DAYS)
    risk.train_risk_model(examples.filter(label_known_before_test), model_path)
    test_examples = examples.filter(
        end_date.between(test_start, as_of_date - LABEL_MATURITY_PERIOD)
    )
    return risk.score_risk(test_examples, model_path).select(
        "admission_id", "returned", "risk"
    )


def length_of_stay_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual length of stay for the past year's admissions."""
    history = History(spark, data_dir)
    model_path = f"{create_scratch_folder(spark)}/model"
    test_start = history.newest_run_date() - TEST_PERIOD
    stays = history.stored_stays()
    train_stays = stays.filter(stay_end_date() < test_start)
    test_stays = stays.filter(
        F.col("admission_date").between(test_start, test_start + TEST_PERIOD)
    )
    patients = history.patient_ages
    treatments = history.treatments
    stay_length.train_stay_model(train_stays, patients, treatments, model_path)
    predictions = stay_length.predict_length_of_stay(
        test_stays, patients, treatments, model_path
    )
    return predictions.select("admission_id", "length_of_stay", "estimated_days")


def admission_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an eight-week forecast of daily admissions per department, with actuals."""
    history = History(spark, data_dir)
    cutoff = history.newest_run_date() - FORECAST_CUTOFF_AGE
    return forecast.forecast_admissions(history.admissions, history.departments, cutoff)


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster admitted patients into five segments by hospital utilization."""
    history = History(spark, data_dir)
    usage = aggregate_patient_usage(history.fact_for_counting, history.treatments)
    return segments.segment_patients(usage.join(history.patients, "patient_id", "semi"))
