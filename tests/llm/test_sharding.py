from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.corpus import collect_row_counts, documents, make_edge_case_rows
from wardmart.llm.sharding import _shuffle_bucket, shuffle_into_shards, write_shards
from wardmart.session import session_settings


def places(shard_sizes: list[int]) -> Counter:
    return Counter(
        (shard, slot) for shard, size in enumerate(shard_sizes) for slot in range(size)
    )


def test_writes_each_row_once_to_balanced_contiguous_shards(spark, tmp_path):
    df = documents(spark, make_edge_case_rows())
    path = str(tmp_path / "shards")
    written_df = write_shards(df.withColumn("slot", F.lit("replaced")), path, shards=5)
    assert collect_row_counts(written_df, *df.columns) == collect_row_counts(df)
    assert collect_row_counts(written_df, "shard", "slot") == places([3, 2, 3, 2, 2])
    assert len(list(tmp_path.glob("shards/shard=*"))) == 5
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(df, path, shards=5)


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    def get_shuffled_ids(seed: int, num_partitions: int) -> list[int]:
        df = documents(spark, [(n, "text") for n in range(3000)], num_partitions)
        assignments = collect_row_counts(
            shuffle_into_shards(df, 4, seed), "shard", "slot", "doc_id"
        )
        return [doc_id for _, _, doc_id in sorted(assignments)]

    baseline_ids = get_shuffled_ids(1, 2)
    assert baseline_ids == get_shuffled_ids(1, 7) != get_shuffled_ids(2, 2)
    assert abs(np.corrcoef(baseline_ids, range(3000))[0, 1]) < 0.06


def test_bucket_permutations_are_uniformly_distributed():
    bucket_rows = pa.table({"lot": [7, 3, 5], "row": "abc"})
    bucket_offsets = pa.table({"bucket": [1], "start": [0]})
    permutations = (
        _shuffle_bucket(bucket_rows, bucket_offsets, seed)["position"].to_pylist()
        for seed in range(3000)
    )
    counts = Counter(map(tuple, permutations)).values()
    assert len(counts) == 6 and 420 < min(counts) < max(counts) < 580


def test_duplicate_rows_do_not_skew_buckets(spark):
    df = documents(spark, [(None, "copy")] * 2000 + [(n, "text") for n in range(1000)])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        sharded_df = shuffle_into_shards(df, 2, bucket_bytes=10_000)
        rows = sharded_df.select("shard", "slot", F.spark_partition_id()).collect()
    assert Counter(row[:2] for row in rows) == places([1500, 1500])
    assert max(Counter(row[2] for row in rows).values()) < 600


def test_writes_shards_as_ordered_files_of_bounded_size(spark, tmp_path):
    df = documents(spark, [(n, "x" * 72) for n in range(8000)])
    write_shards(df, str(tmp_path / "shards"), shards=4, bucket_bytes=10_000)
    for shard in range(4):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots_per_file = [
            pq.ParquetFile(file).read(["slot"])["slot"].to_pylist() for file in files
        ]
        assert [slot for slots in slots_per_file for slot in slots] == list(range(2000))
        assert len(files) <= 7 and max(map(len, slots_per_file)) < 500


def test_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards"), 3).isEmpty()
