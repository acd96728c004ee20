"""Five generic data quality checks. Each returns its violations, so an empty result is a pass.

Blank strings are treated as ordinary values. Only `check_not_null` reports nulls.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart.operators.lookup import enrich


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate values in `column`, with their `count`."""
    return df.filter(F.isnotnull(column)).groupBy(column).count().filter("count > 1")


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null in `columns`, with the failing column in `column_name`."""
    return _explode_failed_columns(df, {column: F.isnull(column) for column in columns})


def check_relationships(
    df: DataFrame,
    parents: Mapping[str, DataFrame],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return each row once per orphaned foreign key, with `column_name` and `missing_id`.

    `parents` maps each foreign key column to its parent table, which has one row per valid key.
    `sample_from` is a table with roughly the same keys as `df` that is cheaper to sample.
    """
    lookups = {
        key: parent.selectExpr(key, f"true AS has_{key}")
        for key, parent in parents.items()
    }
    orphaned = {key: F.isnotnull(key) & F.isnull(f"has_{key}") for key in parents}
    missing_id = F.coalesce(
        *(F.when(F.col("column_name") == key, F.col(key)) for key in parents)
    )
    return _explode_failed_columns(
        enrich(df, lookups, sample_from=sample_from), orphaned
    ).select("column_name", missing_id.alias("missing_id"), *df.columns)


def check_accepted_values(
    df: DataFrame, column: str, accepted: Collection
) -> DataFrame:
    """Return the values that are not in `accepted`, with their `count`."""
    return df.groupBy(column).count().filter(~F.col(column).isin(*accepted))


def check_accepted_range(
    df: DataFrame,
    column: str,
    minimum: float | None = None,
    maximum: float | None = None,
) -> DataFrame:
    """Return the rows where `column` is outside the inclusive bounds."""
    return df.filter(outside(F.col(column), minimum, maximum))


def outside(value: Column, minimum: float | None, maximum: float | None) -> Column:
    """Return a predicate that is true where `value` is out of range. None means unbounded."""
    return (value < F.lit(minimum)) | (value > F.lit(maximum))


def _explode_failed_columns(
    df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    names = F.array(*(F.when(failed, column) for column, failed in conditions.items()))
    return df.select("*", F.explode(names).alias("column_name")).filter(
        "column_name IS NOT NULL"
    )
