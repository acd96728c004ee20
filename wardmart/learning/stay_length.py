"""Predict length of stay on the day of admission."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.learning import linear
from wardmart.sources.scratch import materialize

REGULARIZATION_PENALTY = 4.0
# Log-scale residual above which the influence of an outlier (e.g. a mistyped year) is capped.
HUBER_DELTA = 1.0


def train_stay_model(
    stays: DataFrame, patients: DataFrame, treatments: DataFrame, model_path: str
) -> None:
    """Fit and save a linear model of log length of stay on completed stays.

    Fits least squares first, then refits with Huber weights. Stays with the same features and
    length are aggregated into one weighted example, so the cost per iteration scales with the
    number of distinct examples rather than the number of stays.
    """
    cases = linear.with_case_features(stays, patients, treatments)
    examples = materialize(
        cases.groupBy(
            *linear.CASE_FEATURES, F.log1p("length_of_stay").alias("label")
        ).agg(F.count("*").alias("weight"))
    )
    linear.train_and_save_model(
        LinearRegression(),
        examples,
        linear.CASE_FEATURES,
        REGULARIZATION_PENALTY,
        model_path,
    )
    clamped_residual = F.greatest(
        F.abs(F.col("label") - F.col("prediction")), F.lit(HUBER_DELTA)
    )
    reweighted = linear.apply_saved_model(model_path, examples).select(
        *linear.CASE_FEATURES,
        "label",
        (F.col("weight") * HUBER_DELTA / clamped_residual).alias("weight")
    )
    huber_examples = materialize(reweighted)
    linear.train_and_save_model(
        LinearRegression(),
        huber_examples,
        linear.CASE_FEATURES,
        REGULARIZATION_PENALTY,
        model_path,
    )


def predict_length_of_stay(
    admissions: DataFrame, patients: DataFrame, treatments: DataFrame, model_path: str
) -> DataFrame:
    """Add `estimated_days` using the saved model. Requires only the ids and the admission date."""
    cases = linear.with_case_features(admissions, patients, treatments)
    return linear.apply_saved_model(model_path, cases).selectExpr(
        *admissions.columns, "greatest(expm1(prediction), 0) AS estimated_days"
    )
