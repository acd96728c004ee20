"""DataFrame projection, grouping and union helpers."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_dates(df: DataFrame, date_col: str) -> set[date]:
    """Collect a column's distinct dates to the driver; low cardinality keeps the result small."""
    return {day for (day,) in df.select(date_col).distinct().collect()}


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse rather than recompute their values.

    During predicate pushdown, Catalyst inlines a projected expression into each filter, which
    would parse the same text several times. A generator acts as an optimization barrier.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def hash_prefixed_keys(*keys: str) -> list[Column | str]:
    """Prepend a hash to `keys` to speed up sorting without changing the grouping.

    Spark's sorter compares an eight-byte prefix and falls back to a slower full-row comparison on
    ties. Ids such as ADM-000000001 all share the same prefix.
    """
    return [F.hash(*keys), *keys]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
