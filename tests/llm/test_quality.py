import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from wardmart.llm import quality
from wardmart.llm.quality import (
    QualityModel,
    extract_text_features,
    fit_quality_model,
    score_quality,
)
from wardmart.sources.scratch import materialize, create_local_relation

# Passes its single feature through unchanged, so tests can set the evidence directly.
IDENTITY_MODEL = QualityModel((1.0,), 0.0)


def collect_quality_scores(spark, rows) -> dict[int, float]:
    schema = "doc_id long, host string, section string, features array<double>"
    scored_df = score_quality(
        with_conflicting_columns(create_local_relation(spark, rows, schema)),
        IDENTITY_MODEL,
    )
    return dict(scored_df.select("doc_id", "quality_score").collect())


def site(
    host: str, section: str, num_pages: int, good_probability: float
) -> list[tuple]:
    rng = random.Random(host + section)
    labels = (rng.random() < good_probability for _ in range(num_pages))
    return [(0, host, section, [9.0 if is_good else -9.0]) for is_good in labels]


def test_site_prior_scales_with_page_count_and_resolves_only_ambiguous_documents(spark):
    rows = [row for n in range(20) for row in site(f"h{n}", "", 40, 0.5 + n / 40)]
    rows += site("large spam", "", 200, 0) + site("small spam", "", 1, 0)
    rows += site("mixed", "news", 100, 1) + site("mixed", "tags", 100, 0)
    section_keys = [
        ("large spam", ""),
        ("small spam", ""),
        ("unseen", ""),
        ("mixed", "news"),
    ]
    section_keys += [("mixed", "tags"), ("large spam", "new section")]
    rows += [(n, *key, [0.0]) for n, key in enumerate(section_keys, 1)]
    scores = collect_quality_scores(spark, [*rows, (7, "large spam", "", [12.0])])
    assert (
        scores[1] < 0.05 < 0.25 < scores[2] < scores[3] == pytest.approx(0.58, abs=0.04)
    )
    assert scores[4] > 0.9 and scores[5] < 0.1 and scores[6] < 0.1 and scores[7] > 0.99


def test_sites_differing_only_by_sampling_noise_get_similar_priors(spark):
    rows = [row for n in range(200) for row in site(f"h{n}", "", 10, 0.7)]
    scores = collect_quality_scores(
        spark, rows + [(n + 1, f"h{n}", "", [0.0]) for n in range(200)]
    )
    assert all(0.6 < scores[n] < 0.76 for n in range(1, 201))


def test_held_out_accuracy(spark, data_root):
    data_dir = data_root / "sf0.1"
    docs_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    labelled_df = docs_df.join(labels_df, "doc_id").withColumnsRenamed(
        {"source": "host", "lang": "section"}
    )
    features_df = materialize(
        extract_text_features(labelled_df, ["doc_id", "quality", "host", "section"])
    )
    model = fit_quality_model(features_df.filter("doc_id % 2 = 0"), max_rows=1000)
    scored_df = score_quality(features_df.filter("doc_id % 2 = 1"), model, ["quality"])
    pass_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("is_good").cast("int"))).collect()
    )
    print(
        f"{pass_rates[1]:.4f} of the good and {pass_rates[0]:.4f} of the poor documents pass"
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.03


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_model_fitted_without_labels_rejects_only_blank_texts(spark, rows):
    df = documents(spark, rows).withColumnsRenamed(
        {"source": "host", "lang": "section"}
    )
    features_df = extract_text_features(df, ["doc_id", "host", "section"])
    model = fit_quality_model(
        features_df.withColumn("quality", F.lit(None).cast("int"))
    )
    assert model == QualityModel((0.0,) * quality.NUM_FEATURES, 0.0)
    actual = collect_row_counts(
        score_quality(features_df, model), "doc_id", "quality_score", "is_good"
    )
    expected_labels = [(doc_id, bool(split_words(text))) for doc_id, text, *_ in rows]
    assert actual == Counter(
        (doc_id, is_good / 2, is_good) for doc_id, is_good in expected_labels
    )
