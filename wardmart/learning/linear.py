"""Train, save and apply ridge-regularized MLlib linear models with feature hashing."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.mart.models import UNMATCHED, with_cost
from wardmart.operators.lookup import enrich
from wardmart.operators.projection import union_all
from wardmart.sources.scratch import create_local_relation

# Feature hashing bounds the model size regardless of ID cardinality and handles unseen IDs.
NUM_HASHED_FEATURES = 2**14
MAX_ITERATIONS = 30

_AGE_FEATURES = ("age_band", "age_decade", "log_age")
CASE_FEATURES = ("department_id", "treatment_id", *_AGE_FEATURES, "log_cost", "weekday")


def with_case_features(
    stays: DataFrame,
    patients: DataFrame,
    treatments: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add the `CASE_FEATURES`, which are all known on the day of admission and never null.

    Ages are not clipped. Each decade has its own coefficient, so outliers don't distort other ages.
    Pass `sample_from` to avoid computing `stays` just to sample for skewed patient and treatment keys.
    """
    age_features = patients.selectExpr(
        "patient_id",
        "age_band",
        "string(floor(age / 10)) AS age_decade",
        "asinh(age) / 10 AS log_age",
    )
    return (
        with_cost(
            enrich(stays, {"patient_id": age_features}, sample_from=sample_from),
            treatments,
            sample_from,
        )
        .fillna({"age_band": UNMATCHED, "age_decade": UNMATCHED, "log_age": 0.0})
        .withColumn("log_cost", F.expr("log1p(greatest(treatment_cost, 0))"))
        .withColumn("weekday", F.dayname("admission_date"))
    )


def train_and_save_model(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[str],
    penalty: float,
    model_path: str,
) -> None:
    """Fit a hasher and estimator pipeline to examples with `label` and `weight`, and save it.

    `penalty` is relative to the summed loss rather than the mean, so shrinkage of rare IDs does
    not depend on the dataset size. Two featureless examples labelled 0 and 1 provide Laplace
    smoothing, so a model can be fitted even with no training data.
    """
    prior = create_local_relation(
        examples.sparkSession, [(0, 1), (1, 1)], "label double, weight bigint"
    )
    examples = union_all(
        [examples.select("label", "weight", *features), prior.coalesce(1)]
    )
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    estimator.setParams(
        weightCol="weight",
        regParam=penalty / examples.agg(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    Pipeline(stages=[hasher, estimator]).fit(examples).write().overwrite().save(
        model_path
    )


def apply_saved_model(model_path: str, df: DataFrame) -> DataFrame:
    """Add the output columns of the model saved at `model_path`."""
    return PipelineModel.load(model_path).transform(df)
