"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The tables are documents (doc_id, text, lang, source), pages (page_id, url, html), embeddings
(vec_id, embedding) and labels (doc_id, quality).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmart.llm import quality
from wardmart.llm.addresses import extract_host, extract_first_path_segment
from wardmart.llm.byte_bpe import encode_texts, with_digests
from wardmart.llm.exact_dedup import mark_exact_duplicates
from wardmart.llm.jaccard_join import cluster_near_duplicates
from wardmart.llm.language import fit_language_model, identify_languages
from wardmart.llm.mixing import mix_sources
from wardmart.llm.neighbours import nearest_neighbours
from wardmart.llm.page_diff import extract_main_text
from wardmart.llm.sharding import write_shards
from wardmart.llm.substring_dedup import remove_repeated_passages
from wardmart.sources.scratch import materialize, create_scratch_folder

SHARDS = 16
NEIGHBOURS = 20
QUERY_STRIDE = 20


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page with a model trained on the documents."""
    model = fit_language_model(_table(spark, data_dir, "documents"))
    return identify_languages(
        _documents_and_pages(spark, data_dir), model, ["doc_id", "page_id"]
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return mark_exact_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words every document loses to repeated passages, and a digest of the rest."""
    deduped = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(_table(spark, data_dir, "documents"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shuffled shards balanced by row count and return each document's shard and slot."""
    path = f"{create_scratch_folder(spark)}/shards"
    text = F.coalesce("text", F.lit("")).cast("binary")
    return write_shards(_table(spark, data_dir, "documents"), path, SHARDS).select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every twentieth embedding among all embeddings."""
    vectors = _table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(vectors, queries, NEIGHBOURS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    round_trip = encode_texts(_table(spark, data_dir, "documents"), with_decoded=True)
    return with_digests(round_trip).drop("token_ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default source mix takes from each document."""
    return mix_sources(_table(spark, data_dir, "documents")).shares()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and page with a quality model trained on the labelled documents."""
    id_columns = ["doc_id", "page_id"]
    features = materialize(
        quality.extract_text_features(
            _documents_and_pages(spark, data_dir), [*id_columns, "host", "section"]
        )
    )
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality").distinct()
    model = quality.fit_quality_model(features.join(labels, "doc_id"))
    return quality.score_quality(features, model, id_columns)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _documents_and_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union documents and pages with their host and section. Each row has a doc_id or a page_id.

    Documents have no URL, so their source is used as the host and their language as the section.
    """
    documents = _table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang AS declared", "source AS host", "lang AS section"
    )
    pages = materialize(
        extract_main_text(_table(spark, data_dir, "pages"))
    ).withColumns(
        {
            "host": extract_host(F.col("url")),
            "section": extract_first_path_segment(F.col("url")),
        }
    )
    return documents.unionByName(pages.drop("url"), allowMissingColumns=True)
