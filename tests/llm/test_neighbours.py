import numpy as np
import pytest

from tests.llm.corpus import collect_row_counts, with_conflicting_columns
from wardmart.llm import neighbours
from wardmart.llm.binary_codes import MultiIndexHashTable
from wardmart.llm.neighbours import nearest_neighbours
from wardmart.sources.scratch import create_local_relation


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_relation(spark, rows, "vec_id long, embedding array<float>")
    )


def compute_recall(results, matrix: np.ndarray, query_ids, k: int) -> float:
    """Return recall@k, asserting that scores are exact and ranks are in order.

    Vector ids must match the row indices of `matrix`.
    """
    hits = 0
    for query_id in query_ids:
        exact_scores = matrix.astype(float) @ matrix[query_id].astype(float)
        exact_scores[query_id] = -np.inf
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:k]))
    return hits / (k * len(query_ids))


@pytest.mark.parametrize("radius", [0, 1, 4, 5, 17, 29, 64])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    flip_masks = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)), axis=1)
    query_code = np.uint64(0xFEDCBA9876543210)
    codes = flip_masks.view(np.uint64).ravel() ^ query_code
    expected = np.flatnonzero(np.bitwise_count(codes ^ query_code) <= radius)
    assert list(MultiIndexHashTable(codes).within(query_code, radius)) == list(expected)


@pytest.mark.parametrize("dimensions", [12, 100])
def test_recall_with_varying_norms_and_multiple_blocks(spark, monkeypatch, dimensions):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 1500 * dimensions)
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(30, dimensions))[rng.integers(30, size=4000)]
    points = (centres + rng.normal(size=centres.shape)) * rng.lognormal(
        0, 0.5, (4000, 1)
    )
    matrix = points.astype(np.float32)
    df = create_vectors_df(spark, list(enumerate(matrix)))
    results = collect_row_counts(
        nearest_neighbours(df, df.filter("vec_id < 600"), 10, trial_queries=100)
    )
    assert compute_recall(results, matrix, range(600), 10) >= 0.9


def test_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("-inf"), 1],
    ]
    rows = [
        (1, [1, 0]),
        (3, [2, 5]),
        (2, [2, -5]),
        (2, [2, -5]),
        (4, [-1]),
        (None, [9, 9]),
    ]
    df = create_vectors_df(spark, rows + list(enumerate(invalid_vectors, 10)))
    result_df = nearest_neighbours(df, df.filter("vec_id = 1 OR vec_id >= 10"), 20)
    assert sorted(collect_row_counts(result_df).elements()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_empty_without_candidates(spark, rows):
    result_df = nearest_neighbours(
        create_vectors_df(spark, rows), create_vectors_df(spark, rows), 5
    )
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.isEmpty()
    )
