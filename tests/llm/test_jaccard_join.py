import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    collect_row_counts,
    documents,
    apply_random_edits,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from wardmart.llm import jaccard_join
from wardmart.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates


def brute_force_components(rows, length=5, percent=75, count_links=False):
    shingle_sets = []
    for row in rows:
        words = split_words(lowercase_ascii(row[1]))
        starts = range(max(len(words) - length + 1, 1)) if words else ()
        shingle_sets.append(
            {" ".join(words[start : start + length]) for start in starts}
        )
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update((a, b))
            for member in components[b] - components[a]:
                components[a].add(member)
                components[member] = components[a]
    component_doc_ids = [
        [rows[member][0] for member in members] for members in components
    ]
    return Counter(
        (
            row[0],
            len(shingles),
            min((n for n in doc_ids if n is not None), default=None),
            len(doc_ids),
        )
        + (degrees[i],) * count_links
        for i, (row, shingles, doc_ids) in enumerate(
            zip(rows, shingle_sets, component_doc_ids)
        )
    )


def test_threshold_short_texts_and_transitive_matches(spark):
    words = generate_text(1, 400).split()
    rows = [
        (1, "a b c d e f g h"),
        (2, "A b c  d e\nf G"),
        (3, "k l m n o p q"),
        (4, "k l m n o p"),
        (5, "x y"),
        (6, "X\tY"),
        (7, "x y z"),
        (8, "É"),
        (9, "é"),
        *[(10 + n, " ".join(words[10 * n : 10 * n + 100])) for n in range(30)],
    ]
    actual = collect_row_counts(cluster_near_duplicates(documents(spark, rows)))
    assert [row[2] for row in sorted(actual)] == [1, 1, 3, 4, 5, 5, 7, 8, 9] + [10] * 30
    assert actual == brute_force_components(rows)


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, apply_random_edits(generate_text(908, 400_000), 1, 5000)),
    ]
    assert collect_row_counts(
        cluster_near_duplicates(documents(spark, rows))
    ) == brute_force_components(rows)


@pytest.mark.parametrize("count_links", [False, True])
def test_large_clusters_and_below_threshold_pairs_match_brute_force(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", 16)
    original = generate_text(1, 150)
    shared_prefix = generate_text(2, 60)
    variant = apply_random_edits(original, 5000, 6)
    texts = [apply_random_edits(original, n, n % 9) for n in range(300)]
    texts += [apply_random_edits(variant, n, n % 3) for n in range(300, 400)]
    texts += [f"{shared_prefix} {generate_text(n, n % 40)}" for n in range(400, 600)]
    rows = list(enumerate([*texts, "", ""]))
    actual = collect_row_counts(
        cluster_near_duplicates(documents(spark, rows), count_links=count_links)
    )
    assert actual == brute_force_components(rows, count_links=count_links)


@pytest.mark.parametrize(("length", "percent", "vocabulary"), [(1, 75, 22), (2, 40, 7)])
def test_small_vocabulary_clusters_match_brute_force(
    spark, monkeypatch, length, percent, vocabulary
):
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", 4)
    rng = random.Random(length)
    rows = [(n, generate_text(n, rng.randrange(14), vocabulary)) for n in range(400)]
    actual = collect_row_counts(
        cluster_near_duplicates(documents(spark, rows), length, percent)
    )
    assert actual == brute_force_components(rows, length, percent)
    assert 50 < len({row[2] for row in actual}) < 390


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (7, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
    ]
    rows += [(4, ""), (4, ""), (5, None), (6, generate_text(2, 9))]
    df = documents(spark, rows)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert collect_row_counts(deduped_df, "doc_id") == Counter(
        [(3,), (4,), (4,), (5,), (6,)]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
