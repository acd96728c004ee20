"""DataFrame size estimates based on query plan statistics."""

from pyspark.sql import DataFrame

# Compressed ids and dates expand 10-40x in a task's sort buffers and hash tables.
TASK_BYTES = 4 * 2**20


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's broadcast join threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count as one per TASK_BYTES of the largest source table in the plan.

    Uses leaf relations because Spark's output size estimate is unreliable after a join. Sources
    of unknown size are ignored.
    """
    default_size = df.sparkSession._jconf.defaultSizeInBytes()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return (
        1
        + max((size for size in sizes if size < default_size), default=0) // TASK_BYTES
    )
