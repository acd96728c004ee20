"""Flag events that recur for the same key within a given number of days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardmart.operators.lookup import NUM_SALTS, crowded_hashes
from wardmart.operators.projection import hash_prefixed_keys


def flag_recurrences(
    df: DataFrame,
    key: str,
    date_col: str,
    tiebreakers: Sequence[str],
    within_days: int,
    flag_col: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Set `flag_col` to whether the key's previous row is at most `within_days` days earlier.

    Rows are ordered by `date_col` and `tiebreakers`. Most keys use a single window. That would sort
    all rows of a hot key in one task, so hot keys (detected by sampling `df` or the cheaper
    `sample_from`) are processed in two stages:

    1. Partition by key, a period of `within_days` + 1 days, and a salt. Every row after the first
       in a group is a recurrence, regardless of how the rows were salted.
    2. Compare only the first and last row of each group across the key's groups: the first is
       still unresolved, and the last may be the predecessor of a row in the next period.

    This limits the cross-group window to 2 * NUM_SALTS rows per key and period, even if all of a
    key's rows have the same date or are duplicates.
    """

    def build_window(*columns: str) -> WindowSpec:
        return Window.partitionBy(hash_prefixed_keys(key, *columns)).orderBy(
            date_col, *tiebreakers
        )

    def is_recurrence(window: WindowSpec) -> Column:
        return (
            F.datediff(date_col, F.lag(date_col).over(window)) <= within_days
        ).eqNullSafe(True)

    hot_hashes = crowded_hashes(sample_from or df, [key])[key]
    if not hot_hashes:
        return df.withColumn(flag_col, is_recurrence(build_window()))
    is_hot_key = F.hash(key).isin(hot_hashes)
    salted_window = build_window("period", "salt")
    is_interior = (
        F.lag(date_col).over(salted_window).isNotNull()
        & F.lead(date_col).over(salted_window).isNotNull()
    )
    hot_rows = (
        df.filter(is_hot_key)
        .withColumn("period", F.floor(F.unix_date(date_col) / (within_days + 1)))
        .withColumn("salt", F.spark_partition_id() % NUM_SALTS)
        .withColumn(
            "lane", F.when(is_interior, F.col("period") * NUM_SALTS + F.col("salt"))
        )
        .withColumn(
            flag_col, F.col("lane").isNotNull() | is_recurrence(build_window("lane"))
        )
        .drop("period", "salt", "lane")
    )
    return (
        df.filter(~is_hot_key)
        .withColumn(flag_col, is_recurrence(build_window()))
        .union(hot_rows)
    )
