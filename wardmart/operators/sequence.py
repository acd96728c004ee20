"""Per-key `row_number` and `lag` that avoid sorting a hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardmart.operators.sizing import estimate_task_count
from wardmart.sources.scratch import materialize_in_small_tasks


def with_position_and_previous(
    df: DataFrame, key: str, order_cols: Sequence[str], num_slices: int | None = None
) -> DataFrame:
    """Add each row's 1-based `position` within its key, and the `previous` row.

    `previous` is a struct of `order_cols`, null for a key's first row. This is equivalent to
    `row_number` and `lag` over a per-key window, but the data is first range-partitioned into
    evenly sized slices so that a hot key spans many of them. Only a slice's first and last key can
    cross its boundaries, so aggregates for those two keys are enough to combine the results.
    The number of slices and tasks scales with the input to keep their size bounded.
    """
    num_tasks = estimate_task_count(df)
    partition_args = (
        [num_tasks]
        if num_tasks > df.sparkSession.sparkContext.defaultParallelism
        else []
    )
    range_cols = [key, *order_cols, F.spark_partition_id()]
    range_partitioned = df.repartitionByRange(
        *([num_slices] if num_slices else partition_args), *range_cols
    )
    # Range boundaries are sampled, so materialize to keep them consistent across reads.
    sliced = materialize_in_small_tasks(
        range_partitioned.withColumn("slice", F.spark_partition_id())
    )
    sort_key = F.struct(*order_cols)

    # Both broadcast tables have at most two rows per slice.
    boundary_keys = sliced.groupBy("slice").agg(
        F.array(F.min(key), F.max(key)).alias("keys")
    )
    boundary_keys = materialize_in_small_tasks(
        boundary_keys.select("slice", F.explode("keys").alias(key))
    )
    cross_slice_window = Window.partitionBy(key).orderBy("slice")
    slice_offsets = (
        sliced.join(F.broadcast(boundary_keys), [key, "slice"], "semi")
        .repartition(*partition_args, key, "slice")
        .groupBy(key, "slice")
        .agg(F.count("*").alias("size"), F.max(sort_key).alias("last"))
        .select(
            key,
            "slice",
            (F.sum("size").over(cross_slice_window) - F.col("size")).alias(
                "rows_before"
            ),
            F.lag("last").over(cross_slice_window).alias("carried"),
        )
    )
    slice_window = Window.partitionBy(key, "slice").orderBy(*order_cols)
    repartitioned = sliced.repartition(*partition_args, key, "slice")
    return repartitioned.join(
        F.broadcast(slice_offsets), [key, "slice"], "left"
    ).select(
        *df.columns,
        (F.row_number().over(slice_window) + F.coalesce("rows_before", F.lit(0))).alias(
            "position"
        ),
        F.coalesce(F.lag(sort_key).over(slice_window), "carried").alias("previous"),
    )
