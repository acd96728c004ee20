"""Predict the risk of readmission within 30 days of discharge."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardmart.journeys.episodes import aggregate_patient_days
from wardmart.journeys.returns import with_return_flag
from wardmart.learning import linear
from wardmart.operators.lookup import crowded_hashes, enrich
from wardmart.operators.projection import hash_prefixed_keys

REGULARIZATION_PENALTY = 8.0

_HISTORY_FEATURES = (
    "log_stays_ever",
    "log_stays_year",
    "log_stays_quarter",
    "recency",
    "usage",
)
FEATURES = (*linear.CASE_FEATURES, *_HISTORY_FEATURES, "log_length_of_stay")


def build_risk_examples(
    stays: DataFrame, patients: DataFrame, treatments: DataFrame
) -> DataFrame:
    """Build one example per stay with its `end_date`, `returned` label and `FEATURES`.

    Features cover the stay itself and the patient's earlier admissions. Stays with non-skewed
    patient ids are shuffled once for both the label and the history features. A skewed id would
    overload a single task, so its label and history are looked up in daily aggregates instead.
    """
    skewed_hashes = crowded_hashes(stays, ["patient_id"])["patient_id"]
    is_skewed = F.hash("patient_id").isin(skewed_hashes)
    non_skewed = with_return_flag(
        stays.filter(~is_skewed).repartition("patient_id"), crowded=False
    )
    labelled = _with_history_features(non_skewed.withColumn("admissions", F.lit(1)))
    if skewed_hashes:
        skewed = stays.filter(is_skewed)
        daily_history = _with_history_features(
            aggregate_patient_days(skewed).drop("total_days")
        )
        lookups = {("patient_id", "admission_date"): daily_history}
        labelled = labelled.unionByName(
            enrich(with_return_flag(skewed), lookups, sample_from=skewed)
        )
    return (
        linear.with_case_features(labelled, patients, treatments, stays)
        .withColumn("log_length_of_stay", F.expr("log1p(length_of_stay)"))
        .select("admission_id", "end_date", "returned", *FEATURES)
    )


def _with_history_features(df: DataFrame) -> DataFrame:
    """Replace `admissions`, the number of stays each row represents, with history features."""
    patient_window = Window.partitionBy(hash_prefixed_keys("patient_id")).orderBy("day")

    def count_prior_stays(start: int) -> Column:
        return F.zeroifnull(
            F.sum("admissions").over(patient_window.rangeBetween(start, -1))
        )

    def log2_bucket(value: Column) -> Column:
        return F.floor(F.log2(value)).cast("string")

    history_window = patient_window.rangeBetween(Window.unboundedPreceding, -1)
    days_since_last_admission = F.col("day") - F.max("day").over(history_window)
    return (
        df.withColumn("day", F.unix_date("admission_date"))
        .select(
            "*",
            F.log1p(count_prior_stays(Window.unboundedPreceding)).alias(
                "log_stays_ever"
            ),
            F.log1p(count_prior_stays(-365)).alias("log_stays_year"),
            F.log1p(count_prior_stays(-91)).alias("log_stays_quarter"),
            F.coalesce(log2_bucket(days_since_last_admission), F.lit("first")).alias(
                "recency"
            ),
            # Each bucket has its own coefficient, which absorbs ids shared by many patients.
            log2_bucket(1 + count_prior_stays(-365)).alias("usage"),
        )
        .drop("day", "admissions")
    )


def train_risk_model(examples: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression on examples whose 30-day follow-up is complete."""
    labelled = examples.selectExpr("*", "double(returned) AS label", "1L AS weight")
    linear.train_and_save_model(
        LogisticRegression(family="binomial"),
        labelled,
        FEATURES,
        REGULARIZATION_PENALTY,
        model_path,
    )


def score_risk(examples: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's `risk` probability to the output of `build_risk_examples`."""
    risk = F.get(vector_to_array("probability"), 1)
    return linear.apply_saved_model(model_path, examples).select(
        *examples.columns, risk.alias("risk")
    )
