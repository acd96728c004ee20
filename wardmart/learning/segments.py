"""Segment patients by hospital usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.sources.scratch import materialize

USAGE_FEATURES = ("admissions", "readmissions", "total_days", "total_cost")


def segment_patients(
    usage: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Assign a k-means `segment` to each row from `aggregate_patient_usage`.

    The features are heavy-tailed and have different units, so they are log-transformed and
    standardized. Zero-variance features are excluded.
    """
    patients = materialize(usage.select("patient_id", *USAGE_FEATURES))
    log_features = [
        F.log1p(F.greatest(feature, F.lit(0))) for feature in USAGE_FEATURES
    ]
    stats = patients.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, stats, strict=True)
        if stddev and stddev > 1e-9
    ]
    if not scaled_features:
        return patients.withColumn("segment", F.lit(0).cast("bigint"))
    features_df = patients.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit(features_df)
    return model.transform(features_df).selectExpr(
        *patients.columns, "bigint(prediction) AS segment"
    )
