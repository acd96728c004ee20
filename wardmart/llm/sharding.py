"""Two-pass shuffle of a table into training shards.

The first pass assigns rows by a seeded hash to buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform permutation of the
table, which is split into shards whose row counts differ by at most one.

Each task processes a few consecutive buckets. This keeps task size constant as the table grows, and
each task writes one contiguous range of the permutation instead of a small file in every shard.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardmart.llm.running import with_prefix_sums
from wardmart.sources.scratch import materialize

BUCKET_BYTES = 16 << 20
# Use at least this many buckets so that small tables still have enough parallelism.
MIN_BUCKETS = 512
BUCKETS_PER_TASK = 8
# Estimated size of a row, excluding its text.
ROW_BYTES = 128


def write_shards(
    documents: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write `shuffle_into_shards` output to a new directory, partitioned by shard; read it back.

    Reading a shard's files in filename order returns its rows in slot order.
    """
    shuffled = shuffle_into_shards(documents, shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return documents.sparkSession.read.schema(shuffled.schema).parquet(path)


def shuffle_into_shards(
    documents: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within it.

    The order depends on the seed, ids and texts, not on the storage layout. Rows with nulls and
    duplicate rows are assigned like any others. Texts larger than a bucket are not split. Input
    columns named shard or slot are replaced; the rest are preserved. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    rows = documents.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), "doc_id", F.isnull("text"), "text").alias("lot"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES).alias(
            "bytes"
        ),
    )
    keys = materialize(rows.drop("row"))
    total_rows, total_bytes = keys.agg(F.count("*"), F.sum("bytes")).first()
    required_buckets = ceil((total_bytes or 0) / bucket_bytes)
    buckets = max(MIN_BUCKETS, required_buckets)
    bucket = F.pmod("lot", F.lit(buckets)).alias("bucket")
    hot_keys = materialize(
        keys.groupBy("lot")
        .agg(F.count("*").alias("copies"), F.sum("bytes").alias("bytes"))
        .filter((F.col("copies") > 1) & (F.col("bytes") > bucket_bytes))
        .drop("bytes")
    )
    if not hot_keys.isEmpty():
        rows = _salt_heavy_duplicates(rows, hot_keys)
        keys = _salt_heavy_duplicates(keys, hot_keys)
    offsets = with_prefix_sums(
        keys.groupBy(bucket).count(), ["bucket"], start=F.col("count")
    )
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = max(
        min(num_partitions, buckets), ceil(required_buckets / BUCKETS_PER_TASK)
    )
    shuffled = (
        _group_by_bucket(rows.select(bucket, "lot", "row"), buckets, num_tasks)
        .cogroup(_group_by_bucket(offsets, buckets, num_tasks))
        .applyInArrow(
            lambda bucket_rows, offset: _shuffle_bucket(bucket_rows, offset, seed),
            StructType([rows.schema["row"], StructField("position", LongType())]),
        )
    )
    total = max(total_rows, 1)
    return shuffled.withColumn(
        "shard", F.expr(f"position * {shards} DIV {total}")
    ).selectExpr(
        "row.*",
        f"position - (shard * {total} + {shards - 1}) DIV {shards} AS slot",
        "CAST(shard AS int) AS shard",
    )


def _group_by_bucket(df: DataFrame, buckets: int, num_tasks: int) -> GroupedData:
    """Group by bucket, assigning each task an evenly sized range of consecutive buckets."""
    with_task = df.withColumn(
        "task", F.expr(f"CAST(bucket * {num_tasks} DIV {buckets} AS int)")
    )
    return with_task.repartitionById(num_tasks, "task").groupBy("task", "bucket")


def _salt_heavy_duplicates(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt the shuffle key (`lot`) of heavily duplicated rows with a row number to avoid skew."""
    duplicates = materialize(
        df.join(hot_keys, "lot", "left_semi").withColumn(
            "tie", F.monotonically_increasing_id()
        )
    )
    numbered = with_prefix_sums(duplicates, ["lot", "tie"], number=F.lit(1))
    salted = numbered.withColumn("lot", F.xxhash64("lot", "number")).select(df.columns)
    return df.join(hot_keys, "lot", "left_anti").unionByName(salted)


def _shuffle_bucket(rows: pa.Table, offset: pa.Table, seed: int) -> pa.Table:
    # Input order is nondeterministic. Sort first so that task retries produce the same result.
    order = np.argsort(rows["lot"].to_numpy())
    rng = np.random.default_rng([seed % 2**64, offset["bucket"][0].as_py()])
    swap_indices = rng.integers(np.arange(len(order)), len(order))
    for i, j in enumerate(swap_indices):
        order[i], order[j] = order[j], order[i]
    return pa.table(
        {"row": rows["row"], "position": offset["start"][0].as_py() + np.argsort(order)}
    )
