"""Tests comparing the generic operators with brute-force results on skewed synthetic data."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_table, collect_sorted_rows
from wardmart.operators.components import connected_components
from wardmart.operators.cooccurrence import cooccurrences
from wardmart.operators.intervals import count_overlaps
from wardmart.operators.latest import latest_per_key
from wardmart.operators.pagerank import pagerank
from wardmart.operators.recurrence import flag_recurrences
from wardmart.operators.sequence import with_position_and_previous
from wardmart.session import session_settings
from wardmart.sources.scratch import create_local_relation

# Event dates span the Unix epoch, where epoch day numbers change sign.
START_DATE = date(1969, 6, 1)


@pytest.fixture
def events(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", f"k{rng.randrange(60)}"]),
            START_DATE + timedelta(rng.randrange(400)),
            i % 5,
        )
        for i in range(900)
    ]
    rows += [("copies", START_DATE, 1)] * 400
    rng.shuffle(rows)
    return create_local_relation(spark, rows, "key string, day date, tie bigint")


@pytest.mark.parametrize("crowded_keys", [(), ("hot", "copies", "k7")])
@pytest.mark.parametrize("within_days", [0, 1, 30])
def test_recurrences_match_window_function(
    events, monkeypatch, within_days, crowded_keys
):
    hashes_df = (
        events.filter(F.col("key").isin(*crowded_keys)).select(F.hash("key")).distinct()
    )
    hot_key_hashes = {"key": [value for (value,) in hashes_df.collect()]}
    monkeypatch.setattr(
        "wardmart.operators.recurrence.crowded_hashes", lambda *_: hot_key_hashes
    )
    previous_day = F.lag("day").over(Window.partitionBy("key").orderBy("day", "tie"))
    is_recurrence = (F.datediff("day", previous_day) <= within_days).eqNullSafe(True)
    actual_df = flag_recurrences(events, "key", "day", ["tie"], within_days, "flag")
    assert_same_table(actual_df, events.withColumn("flag", is_recurrence))


@pytest.mark.parametrize("slices", [1, 7, 90])
def test_sequence_matches_window_functions(events, slices):
    window = Window.partitionBy("key").orderBy("day", "tie")
    expected_df = events.select(
        "*",
        F.row_number().over(window).cast("bigint").alias("position"),
        F.lag("day").over(window).alias("previous_day"),
        F.lag("tie").over(window).alias("previous_tie"),
    )
    actual_df = with_position_and_previous(
        events, "key", ["day", "tie"], slices
    ).select("*", "previous.*")
    assert_same_table(
        actual_df.drop("previous").toDF(*expected_df.columns), expected_df
    )


def test_latest_per_key_keeps_entire_row_and_is_idempotent(spark):
    old_date = date(2024, 1, 1)
    new_date = date(2024, 2, 1)
    rows = [
        ("k", 1, "a", old_date),
        ("k", 5, "z", new_date),
        ("k", 7, "b", new_date),
        ("", 2, "c", old_date),
    ]
    df = create_local_relation(
        spark, rows, "key string, x bigint, y string, run_date date"
    )
    latest_df = latest_per_key(df, ["key"], ["x", "y"])
    assert collect_sorted_rows(latest_df) == [
        ("", 2, "c", old_date, old_date),
        ("k", 5, "z", new_date, old_date),
    ]
    replayed_df = latest_df.unionByName(df.filter("x = 7"), allowMissingColumns=True)
    assert_same_table(latest_per_key(replayed_df, ["key"], ["x", "y"]), latest_df)


def test_overlap_counts_match_brute_force(spark):
    rng = random.Random(5)
    start_dates = [START_DATE + timedelta(rng.randrange(90)) for _ in range(300)]
    rows = [
        (i, rng.choice("aaaabcdef"), start, start + timedelta(rng.randrange(-2, 7)))
        for i, start in enumerate(start_dates)
    ]
    expected = Counter(
        row[0]
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and max(a[2], b[2]) < min(a[3], b[3])
        for row in (a, b)
    )
    intervals_df = create_local_relation(
        spark, rows, "id bigint, key string, since date, until date"
    )
    overlaps_df = count_overlaps(intervals_df, "key", "since", "until")
    assert dict(collect_sorted_rows(overlaps_df, "id", "overlap_count")) == expected


@pytest.mark.parametrize("tile_items", [4, 1024])
def test_cooccurrences_match_brute_force(spark, tile_items):
    rng = random.Random(7)
    items = [*"abcdefghijk", "", "é", "\N{GRINNING FACE}"]
    baskets = [items, [], *(rng.sample(items, rng.randrange(5)) for _ in range(200))]
    expected = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    baskets_df = create_local_relation(
        spark, [(basket,) for basket in baskets], "items array<string>"
    )
    assert {
        (a, b): count for a, b, count in cooccurrences(baskets_df, tile_items).collect()
    } == expected


def test_connected_components_on_path_star_and_clique_graphs(spark):
    rng = random.Random(11)
    nodes = [f"n{i:04}" for i in range(1000)]
    sorted_path = nodes[:300]
    shuffled = rng.sample(nodes[300:], 700)
    shuffled_path = shuffled[:400]
    star = shuffled[400:690]
    clique = shuffled[690:]
    edges = [*pairwise(sorted_path), *pairwise(shuffled_path), *combinations(clique, 2)]
    edges += [(star[0], leaf) for leaf in star[1:]]
    rng.shuffle(edges)
    expected = {
        node: min(component)
        for component in (sorted_path, shuffled_path, star, clique)
        for node in component
    }
    actual_df = connected_components(
        create_local_relation(spark, edges, "a string, b string")
    )
    assert collect_sorted_rows(actual_df) == sorted(expected.items())


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_pagerank_matches_power_iteration(spark, iterations):
    rng = np.random.default_rng(13)
    weights = rng.integers(1, 9, (30, 30)) * (rng.random((30, 30)) < 0.07)
    out_weights = weights.sum(axis=1, keepdims=True)
    assert (out_weights == 0).any()
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 30
    )
    expected = np.full(30, 1 / 30)
    for _ in range(iterations):
        expected = 0.85 * expected @ transition_matrix + 0.15 / 30
    rows = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    edges_df = create_local_relation(
        spark, rows, "source bigint, target bigint, weight bigint"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        scores = collect_sorted_rows(
            pagerank(spark.range(30).toDF("node"), edges_df, iterations)
        )
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-12)
