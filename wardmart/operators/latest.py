"""Deduplicate records by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart.operators.projection import hash_prefixed_keys


def latest_per_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Keep the row with the latest `run_date` per key, breaking ties by smallest `value_cols`.

    Returns the keys, that row's values and `run_date`, the key's `first_run_date` and any
    aggregates in `extra_aggs`. Rerunning on a previous result plus new rows is equivalent to a
    single pass over all rows, which makes upserts idempotent. Partial aggregation reduces a hot
    key to one row per task before the shuffle.
    """
    first_seen = F.col("run_date")
    if "first_run_date" in df.columns:
        first_seen = F.coalesce("first_run_date", "run_date")
    sort_key = F.struct((-F.unix_date("run_date")).alias("staleness"), *value_cols)
    latest_cols = [f"winner.{name}" for name in value_cols]
    return (
        df.groupBy(hash_prefixed_keys(*keys))
        .agg(
            F.min(sort_key).alias("winner"),
            F.max("run_date").alias("run_date"),
            F.min(first_seen).alias("first_run_date"),
            *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        )
        .select(*keys, *latest_cols, "run_date", "first_run_date", *extra_aggs)
    )


def nightly_versions(df: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per key and `run_date`, breaking ties as `latest_per_key` does."""
    return (
        df.groupBy(hash_prefixed_keys(key, "run_date"))
        .agg(F.min(F.struct(*value_cols)).alias("winner"))
        .select(key, "run_date", "winner.*")
    )
