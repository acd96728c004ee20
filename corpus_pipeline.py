"""Build a deduplicated, mixed and tokenised training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from wardmart.llm.byte_bpe import encode_texts, with_digests
from wardmart.llm.exact_dedup import drop_exact_duplicates
from wardmart.llm.jaccard_join import drop_near_duplicates
from wardmart.llm.language import filter_by_language
from wardmart.llm.mixing import mix_sources
from wardmart.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified and correct the remaining labels."""
    return filter_by_language(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the document with the largest id in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word budget."""
    return mix_sources(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and add a digest of the decoded text."""
    return with_digests(encode_texts(docs, with_decoded=True))


PIPELINE_STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
