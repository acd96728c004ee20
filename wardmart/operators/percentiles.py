"""Exact percentiles for low-cardinality values, such as day counts or list prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add the running and total counts `percentile` needs to `groupBy(*keys, value).count()`.

    Only each group's distinct values are sorted, so the cost is independent of its row count.
    """
    window = Window.partitionBy(*keys).orderBy(value)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return histogram.withColumns(
        {
            "count_so_far": F.sum("count").over(running),
            "group_count": F.sum("count").over(unbounded),
        }
    )


def percentile(value: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over the output of `cumulative_counts`.

    The result is the smallest value with at least `percent`% of the rows at or below it.
    """
    return F.min(
        F.when(F.expr(f"100 * count_so_far >= {percent} * group_count"), F.col(value))
    )
