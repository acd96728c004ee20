"""Distributed prefix sums that avoid sorting the whole table in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardmart.sources.scratch import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add one column per keyword with that amount's exclusive prefix sum, ordered by `order_by`.

    Rows are range-partitioned. Each partition computes its own prefix sums, offset by the total of
    the preceding partitions. Only those offsets, one row per shuffle partition, are broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )

    def prefix_sum(amount: Column, window) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(amount).over(preceding), F.lit(0))

    offsets = (
        partitioned.groupBy("slice")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .withColumns(
            {name: prefix_sum(F.col(name), Window.orderBy("slice")) for name in amounts}
        )
    )
    local_window = Window.partitionBy("slice").orderBy(*order_by)
    totals = {
        name: F.col(name) + prefix_sum(amount, local_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), "slice")
        .withColumns(totals)
        .drop("slice")
    )
