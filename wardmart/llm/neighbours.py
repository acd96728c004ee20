"""Approximate nearest neighbour search by inner product, using multi-index hashing.

All vectors are indexed in blocks of bounded size, hash-partitioned by id so that duplicate vectors
cause no skew. Each query block probes each index block for codes within a Hamming radius, then
reranks the candidates using their original vectors.

The radius is calibrated on a small sample of queries, as the smallest that reaches the target
recall. Less structured vectors need a larger radius.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardmart.llm.batches import map_batches
from wardmart.llm.binary_codes import CODE_BITS, MultiIndexHashTable, BinaryQuantizer
from wardmart.llm.sampling import collect_sample
from wardmart.llm.words import ranges
from wardmart.sources.scratch import materialize, create_local_relation

TRAINING_VECTORS = 4096
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.96
# Number of vector components per index or query block.
BLOCK_VALUES = 1 << 20
MAX_TASKS = 100_000

MATCH_SCHEMA = "query_id long, vec_id long, score double, distance int"


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    training_vectors: int = TRAINING_VECTORS,
    trial_queries: int = CALIBRATION_QUERIES,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k` matches: query_id, 1-based rank, vec_id, exact score.

    Both inputs need vec_id and embedding; other columns are ignored. A query never matches its own
    id and returns all candidates if there are fewer than `k`. Ties resolve to the smaller vec_id.
    Rows are dropped if the id is null or the vector is null, zero or has null or non-finite
    components. Ids are deduplicated by keeping the greatest vector. Shorter vectors are zero-padded,
    and empty input returns an empty result.

    The rotation is fitted on `training_vectors` rows and the radius on `trial_queries` rows.
    """
    corpus_df = materialize(_clean_vectors(vectors_df))
    valid_queries_df = materialize(_clean_vectors(queries_df))
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    n_vectors, dimensions, max_norm = corpus_df.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
    ).first()
    n_queries = valid_queries_df.count()
    if not n_vectors or not n_queries:
        return _top_k_matches(
            create_local_relation(vectors_df.sparkSession, [], MATCH_SCHEMA), k
        ).drop("distance")
    training_matrix = _to_matrix(_sample(corpus_df, training_vectors, seed), dimensions)
    quantizer = BinaryQuantizer.fit(training_matrix, max_norm, seed)
    radius = _calibrate_radius(
        corpus_df,
        _sample(valid_queries_df, trial_queries, seed + 1),
        quantizer,
        k,
        target_recall,
    )

    parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
    index_blocks = ceil(n_vectors * dimensions / BLOCK_VALUES)
    query_blocks = ceil(
        max(n_queries * dimensions / BLOCK_VALUES, 2 * parallelism / index_blocks)
    )
    index_df = corpus_df.withColumns(
        {"block": _assign_block(index_blocks), "batch": _explode_blocks(query_blocks)}
    )
    probe_df = valid_queries_df.withColumns(
        {"block": _explode_blocks(index_blocks), "batch": _assign_block(query_blocks)}
    )
    # These partitions are small but CPU-heavy, so Spark must not coalesce them by size.
    n_partitions = min(index_blocks * query_blocks, MAX_TASKS)
    matches_df = (
        index_df.repartition(n_partitions, "block", "batch")
        .groupBy("block", "batch")
        .cogroup(
            probe_df.repartition(n_partitions, "block", "batch").groupBy(
                "block", "batch"
            )
        )
        .applyInArrow(
            lambda block, batch: _search_block(block, batch, quantizer, radius, k),
            MATCH_SCHEMA,
        )
    )
    return _top_k_matches(matches_df, k).drop("distance")


def _clean_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return (
        vectors_df.filter(
            F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _sample(vectors_df: DataFrame, n_rows: int, seed: int) -> pa.Table:
    return collect_sample(vectors_df, F.xxhash64(F.lit(seed), "vec_id"), n_rows)


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


def _explode_blocks(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _top_k_matches(matches_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return matches_df.select("query_id", rank, "vec_id", "score", "distance").filter(
        F.col("rank") <= k
    )


def _to_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    vectors = table["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    width = max(dimensions, lengths.max(initial=0))
    matrix = np.zeros((len(lengths), width))
    matrix.ravel()[
        ranges(np.arange(len(lengths)) * width, lengths)
    ] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _calibrate_radius(
    corpus_df: DataFrame,
    query_sample: pa.Table,
    quantizer: BinaryQuantizer,
    k: int,
    target_recall: float,
) -> int:
    """Return the Hamming radius covering `target_recall` of the sampled queries' true neighbours."""
    query_ids = query_sample["vec_id"].to_numpy()
    queries = _to_matrix(query_sample, quantizer.dimensions)

    def search_exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            vectors = _to_matrix(pa.table(batch), quantizer.dimensions)
            scores = queries @ vectors.T
            top_indices = np.argpartition(-scores, min(k, len(ids) - 1), axis=1)[
                :, : k + 1
            ]
            diff_bits = (
                quantizer.stored_codes(vectors)[top_indices]
                ^ quantizer.query_codes(queries)[:, None]
            )
            yield pa.record_batch(
                {
                    "query_id": np.repeat(query_ids, top_indices.shape[1]),
                    "vec_id": ids[top_indices].ravel(),
                    "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
                    "distance": np.bitwise_count(diff_bits).ravel().astype(np.int32),
                }
            )

    ground_truth_df = _top_k_matches(
        map_batches(corpus_df, search_exact, MATCH_SCHEMA).filter("query_id != vec_id"),
        k,
    )
    return ceil(
        ground_truth_df.agg(F.percentile("distance", target_recall)).first()[0] or 0
    )


def _search_block(
    block: pa.Table, batch: pa.Table, quantizer: BinaryQuantizer, radius: int, k: int
) -> pa.Table:
    """Return each query's top `k` matches in one block, widening the radius if it finds fewer."""
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    vectors = _to_matrix(block, quantizer.dimensions)
    query_ids = batch["vec_id"].to_numpy()
    queries = _to_matrix(batch, quantizer.dimensions)
    codes = quantizer.stored_codes(vectors)
    query_codes = quantizer.query_codes(queries)
    index = MultiIndexHashTable(codes)
    top_rows = np.full((len(queries), k), -1)
    scores = np.zeros((len(queries), k))
    for i, (query_id, query, code) in enumerate(zip(query_ids, queries, query_codes)):
        for search_radius in range(radius, CODE_BITS + 1):
            candidates = index.within(code, search_radius)
            candidates = candidates[ids[candidates] != query_id]
            if len(candidates) >= k:
                break
        # Unlike matmul, einsum gives identical vectors identical scores regardless of row position.
        products = np.einsum("ij,j->i", vectors[candidates], query)
        top_k = np.argsort(-products, kind="stable")[:k]
        top_rows[i, : len(top_k)], scores[i, : len(top_k)] = (
            candidates[top_k],
            products[top_k],
        )
    query_indices = np.nonzero(top_rows >= 0)[0]
    match_indices = top_rows[top_rows >= 0]
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "vec_id": ids[match_indices],
            "score": scores[top_rows >= 0],
            "distance": np.bitwise_count(
                codes[match_indices] ^ query_codes[query_indices]
            ).astype(np.int32),
        }
    )
