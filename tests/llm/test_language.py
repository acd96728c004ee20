from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from wardmart.llm import addresses
from wardmart.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from wardmart.sources.scratch import create_local_relation

# Synthetic sentences. The word "hotel" is ambiguous: it is equally frequent in both languages.
ENGLISH_TEXT = "the weather was fine and they walked through the town to their hotel"
GERMAN_TEXT = "das wetter war schön und sie gingen durch die stadt bis zum hotel"


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, [(1, ENGLISH_TEXT, "en-GB"), (2, GERMAN_TEXT, "DE")])
    )


def test_extracts_url_components(spark):
    url = F.lit("HTTPS://me@News.Site.co.uk:80/sport/a.html?x=/y#z")
    host = addresses.extract_host(url)
    parts = (
        host,
        addresses.extract_domain(host),
        addresses.extract_suffix(host),
        addresses.extract_first_path_segment(url),
    )
    actual = spark.range(1).select(*parts).first()
    assert actual == ("news.site.co.uk", "site.co.uk", "co.uk", "sport")


def test_metadata_priors_resolve_only_ambiguous_texts(spark, model):
    context_rows = [
        (0, GERMAN_TEXT, ["de", None][n % 2], f"site{n % 7}.at") for n in range(60)
    ]
    context_rows += [
        (0, ENGLISH_TEXT, ["en", None][n % 2], f"site{n % 7}.com") for n in range(90)
    ]
    context_rows += [(0, GERMAN_TEXT, None, "www.island.com")] * 9
    test_rows = [
        (1, "hotel", None, "new.at"),
        (2, "hotel", None, "new.com"),
        (3, "hotel", None, "www.island.com"),
        (4, "hotel", None, "blog.island.com"),
        (5, "hotel", "de-CH", "other.com"),
        (6, ENGLISH_TEXT, "de", "site1.at"),
        (7, "Погода была хорошая, и они гуляли по городу", "en", "site1.com"),
        (8, "12 345", "de", "site1.at"),
    ]
    schema = "doc_id long, text string, declared string, host string"
    df = create_local_relation(spark, context_rows + test_rows, schema)
    predictions_df = identify_languages(with_conflicting_columns(df), model).filter(
        "doc_id > 0"
    )
    assert [
        row[1:]
        for row in sorted(
            collect_row_counts(predictions_df, "doc_id", "language", "accepted")
        )
    ] == [
        *[(language, True) for language in ("de", "en", "de", "de", "de", "en")],
        ("und", False),
        ("de", False),
    ]


def test_held_out_accuracy_without_metadata(spark, data_root):
    df = spark.read.parquet(str(data_root / "sf0.1" / "documents.parquet"))
    model = fit_language_model(df.filter("doc_id % 2 = 0"))
    held_out_df = df.filter("doc_id % 2 = 1").selectExpr(
        "text", "lang", "'' AS declared", "'' AS host"
    )
    predictions_df = identify_languages(held_out_df, model, ["lang"])
    assert (
        predictions_df.selectExpr("avg(int(accepted AND language = lang))").first()[0]
        >= 0.99
    )


def test_filter_drops_rejected_documents_and_corrects_labels(spark):
    rows = [(n, ENGLISH_TEXT, "en") for n in range(20)] + [
        (n, GERMAN_TEXT, "de") for n in range(20, 40)
    ]
    rows += [
        (40, GERMAN_TEXT * 9, "en"),
        (41, ENGLISH_TEXT, None),
        (42, "Погода была хорошая", None),
    ]
    df = documents(
        spark, [*rows, (43, "", "en"), (44, None, "en"), (45, "1 + 2", "en")]
    )
    filtered_df = filter_by_language(df)
    assert filtered_df.columns == df.columns
    expected = [
        (doc_id, "en" if text == ENGLISH_TEXT else "de")
        for doc_id, text, _ in rows[:-1]
    ]
    assert collect_row_counts(filtered_df, "doc_id", "lang") == Counter(expected)


def test_filter_uses_detected_language_instead_of_label(spark):
    rows = [(n, ENGLISH_TEXT, "en") for n in range(20)] + [
        (n, GERMAN_TEXT, "de") for n in range(20, 40)
    ]
    rows += [(40, GERMAN_TEXT * 9, "en"), (41, ENGLISH_TEXT * 9, "de")]
    filtered_df = filter_by_language(documents(spark, rows), languages={"de"})
    assert collect_row_counts(filtered_df, "doc_id", "lang") == Counter(
        (n, "de") for n in range(20, 41)
    )


def test_edge_case_rows(spark):
    df = documents(spark, make_edge_case_rows())
    expected_df = df.filter("text RLIKE '[a-z]'")
    assert collect_row_counts(
        filter_by_language(df), "doc_id", "text"
    ) == collect_row_counts(expected_df, "doc_id", "text")


@pytest.mark.parametrize(
    "rows", [[], [(1, ENGLISH_TEXT, None)]], ids=["no rows", "no labels"]
)
def test_returns_empty_without_training_data(spark, rows):
    assert filter_by_language(documents(spark, rows)).isEmpty()
