"""Tests for the predefined queries and the corpus pipeline on the sample tables."""

import html
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import collect_row_counts, documents, make_edge_case_rows
from tests.llm.test_jaccard_join import brute_force_components
from tests.llm.test_neighbours import compute_recall
from tests.support import assert_same_table
from wardmart.llm import queries, sql_definitions
from wardmart.llm.byte_bpe import decode_tokens
from wardmart.sources.scratch import materialize


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def columns(data_dir: str, table_name: str, *column_names: str) -> list[tuple]:
    values = (
        pq.read_table(f"{data_dir}/{table_name}.parquet")
        .select(column_names)
        .to_pydict()
        .values()
    )
    return list(zip(*values))


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.exact_duplicates, sql_definitions.EXACT_DUPLICATES),
        (queries.repeated_passages, sql_definitions.REPEATED_PASSAGES),
    ],
    ids=["exact duplicates", "repeated passages"],
)
def test_queries_match_reference_sql(spark, data_dir, query, definition):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        assert_same_table(
            query(spark, data_dir), connection.sql(definition).to_arrow_table()
        )


def test_near_duplicates_match_brute_force(spark, data_dir):
    expected = brute_force_components(columns(data_dir, "documents", "doc_id", "text"))
    assert collect_row_counts(queries.near_duplicates(spark, data_dir)) == expected


def test_page_texts_match_article_content(spark, data_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = columns(data_dir, "pages", "page_id", "html")
    expected = Counter((page_id, extract_article_text(page)) for page_id, page in pages)
    assert (
        collect_row_counts(queries.page_texts(spark, data_dir), "page_id", "text")
        == expected
    )


def test_recall_of_similar_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = sorted(columns(data_dir, "embeddings", "vec_id", "embedding"))
    results = collect_row_counts(queries.similar_embeddings(spark, data_dir))
    matrix = np.array([v for _, v in rows])
    recall = compute_recall(
        results, matrix, range(0, len(matrix), queries.QUERY_STRIDE), queries.NEIGHBOURS
    )
    print(f"the recall is {recall:.3f}")
    assert recall >= 0.9


def test_each_pipeline_stage_produces_expected_output(spark, data_dir):
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    input_df, identified_df, exact_deduped_df, near_deduped_df, mixed_df, tokens_df = (
        stage_dfs
    )
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    assert (
        input_df.count()
        == identified_df.count()
        > exact_deduped_df.count()
        > near_deduped_df.count()
    )
    cluster_ids = {
        row[2]
        for row in brute_force_components(
            list(collect_row_counts(exact_deduped_df, "doc_id", "text"))
        )
    }
    assert collect_row_counts(near_deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in cluster_ids
    )
    assert set(collect_row_counts(mixed_df)) < set(
        collect_row_counts(near_deduped_df)
    ) and set(collect_row_counts(mixed_df).values()) == {1, 2}
    assert collect_row_counts(decode_tokens(tokens_df)) == collect_row_counts(
        mixed_df.selectExpr("doc_id", "binary(text) AS text")
    )


@pytest.mark.parametrize(
    ("rows", "ids"), [(make_edge_case_rows(), {None, 0, 905, -907, 908}), ([], set())]
)
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows, ids):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        doc_id
        for (doc_id,) in collect_row_counts(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id"
        )
    } == ids
