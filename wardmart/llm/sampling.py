"""Bounded, deterministic sampling for model fitting."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_sample(df: DataFrame, row_hash: Column, size: int) -> pa.Table:
    """Collect at most `size` rows, selected by `row_hash` and so independent of partitioning.

    Pre-filtering means about twice `size` rows are ranked in total, rather than in each partition.
    """
    bucket = F.pmod(row_hash, F.lit(max(df.count(), 1)))
    return (
        df.filter(bucket < 2 * size + 100)
        .orderBy(bucket, row_hash)
        .limit(size)
        .toArrow()
    )
