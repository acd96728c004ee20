"""Bayesian language identification from a document's text, declared language and host.

    posterior = P(text | language) * P(declared | language) * P(language | host), normalised

The first factor is a byte trigram model. The others are estimated from the corpus itself, so a
declared language is weighted by how well it agrees with the texts that declare it. Host priors use
hierarchical shrinkage: host towards domain, domain towards suffix, and suffix towards the corpus.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardmart.llm.addresses import extract_domain, extract_suffix
from wardmart.llm.batches import map_batches
from wardmart.llm.identity import KEY_COLUMNS, build_key_columns
from wardmart.llm.shrinkage import softmax, with_prior
from wardmart.llm.words import segment_sums, utf8_bytes
from wardmart.operators.lookup import enrich
from wardmart.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 128
MIN_CONFIDENCE = 0.5
BUCKET_BITS = 16
# Smoothing weight of the uniform noise distribution, which caps the penalty for any one trigram.
NOISE = 0.05
# Each byte appears in three trigrams, so log likelihoods are scaled down to avoid triple counting.
TRIGRAM_OVERLAP = 3


@dataclass(frozen=True)
class LanguageModel:
    """Log probability ratios against uniform noise, per language and trigram bucket."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def fit_language_model(
    labelled_df: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a trigram model on all rows (text, lang) in the `max_languages` most frequent languages.

    Unlabelled rows are skipped. The model size depends only on the number of languages.
    """
    training_df = labelled_df.select(
        "text", primary_language(F.col("lang")).alias("lang")
    )
    lang_counts_df = (
        training_df.filter(~F.col("lang").isin("", UNDETERMINED))
        .groupBy("lang")
        .count()
    )
    top_rows = lang_counts_df.orderBy(F.desc("count"), "lang").take(max_languages)
    languages = sorted(row.lang for row in top_rows)
    n_cells = len(languages) << BUCKET_BITS

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in batches:
            buckets, offsets = _trigram_buckets(batch["text"])
            lang_offsets = (
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
                << BUCKET_BITS
            )
            np.add.at(counts, np.repeat(lang_offsets, np.diff(offsets)) + buckets, 1)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        training_df.filter(F.col("lang").isin(languages))
        .select(F.make_valid_utf8("text").alias("text"), "lang")
        .transform(map_batches, count_trigrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_ratios = np.log((1 - NOISE) * frequencies * (1 << BUCKET_BITS) + NOISE)
    return LanguageModel(tuple(languages), log_ratios.astype(np.float32))


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    passthrough_cols: Sequence[str] = ("doc_id",),
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Predict the language of each row (text, declared, host).

    Returns `passthrough_cols` plus language, confidence, accepted and text_language (predicted from
    the text alone). Text that matches no known language is labelled "und" and rejected, and
    predictions below `min_confidence` are also rejected. Null text or text without letters is
    labelled from its host and declared language, and rejected.

    A null host or declared language is treated as a regular value. Text is not truncated, duplicate
    rows are counted separately, and ties resolve to the first language. Other columns are ignored;
    empty input returns an empty result.
    """
    labels = F.lit([*model.languages, UNDETERMINED])
    n_classes = len(model.languages) + 1
    scored_df = materialize(_score_text_languages(df, model, passthrough_cols))
    host_prior_df, global_prior = with_prior(
        scored_df, ["suffix", "domain", "host"], n_classes, "by_host"
    )
    priors_df, _ = with_prior(host_prior_df, ["declared"], n_classes, "by_declaration")
    # By Bayes' rule, P(declared | language) is proportional to P(language | declared) / P(language).
    log_posteriors = [
        F.col("likelihood")[i]
        + F.log(F.col("by_host")[i] * F.col("by_declaration")[i] / class_prior)
        for i, class_prior in enumerate(global_prior)
    ]

    def argmax_language(scores_col: str) -> Column:
        return labels[F.array_position(scores_col, F.array_max(scores_col)) - 1]

    language = argmax_language("fused")
    confidence = F.array_max(softmax(F.col("fused")))
    has_letters = F.col("grams") > 0
    is_accepted = (
        has_letters & (language != UNDETERMINED) & (confidence >= min_confidence)
    )
    return priors_df.withColumn("fused", F.array(*log_posteriors)).select(
        "carried.*",
        language.alias("language"),
        F.round(confidence, 6).alias("confidence"),
        is_accepted.alias("accepted"),
        F.when(has_letters, argmax_language("likelihood"))
        .otherwise(UNDETERMINED)
        .alias("text_language"),
    )


def filter_by_language(
    documents_df: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the full rows of documents with an accepted prediction, with `lang` set to it.

    The input `lang` column provides both the training labels and the declared language, and
    `source` is used as the host. Only rejections and corrections are joined back, so the text
    rarely needs a shuffle. If `languages` is given, only documents predicted to be in one of them
    are kept, regardless of their original label.
    """
    key_cols = build_key_columns(content=("text", "lang", "source"))
    keyed_df = documents_df.select(*key_cols, F.struct("*").alias("row"))
    input_df = keyed_df.selectExpr(
        *KEY_COLUMNS, "row.text", "row.lang AS declared", "row.source AS host"
    )
    model = fit_language_model(documents_df)
    changes_df = materialize(
        identify_languages(input_df, model, [*KEY_COLUMNS, "declared"], min_confidence)
        .filter("NOT accepted OR NOT language <=> declared")
        .select(*KEY_COLUMNS, "language", "accepted")
        .dropDuplicates(KEY_COLUMNS)
    )
    corrected_row = F.col("row").withField("lang", F.coalesce("language", "row.lang"))
    accepted_df = enrich(keyed_df, {tuple(KEY_COLUMNS): changes_df}).filter(
        "accepted IS NOT FALSE"
    )
    result_df = accepted_df.select(corrected_row.alias("row")).select("row.*")
    return (
        result_df
        if languages is None
        else result_df.filter(F.col("lang").isin(*languages))
    )


def primary_language(tag: Column) -> Column:
    """Return the lowercase primary subtag of a tag such as en-GB, or an empty string if missing."""
    return F.lower(F.regexp_extract(F.coalesce(tag, F.lit("")), r"^\s*([A-Za-z]*)", 1))


def _score_text_languages(
    df: DataFrame, model: LanguageModel, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Replace each row's text with its log `likelihood` and text-only probabilities (`belief`)."""
    log_ratios_bc = df.sparkSession.sparkContext.broadcast(model.log_ratios)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, offsets = _trigram_buckets(batch["text"])
            lang_scores = [
                segment_sums(ratios.take(buckets), offsets)
                for ratios in log_ratios_bc.value
            ]
            log_likelihood = (
                np.column_stack([*lang_scores, np.zeros(len(batch))]) / TRIGRAM_OVERLAP
            )
            scored = batch.drop_columns("text").append_column(
                "grams", pa.array(np.diff(offsets))
            )
            yield scored.append_column("likelihood", pa.array(list(log_likelihood)))

    normalised_df = df.select(
        F.struct(*passthrough_cols).alias("carried"),
        primary_language(F.col("declared")).alias("declared"),
        F.lower(F.coalesce("host", F.lit(""))).alias("host"),
        F.make_valid_utf8("text").alias("text"),
    )
    score_fields = StructType.fromDDL("grams long, likelihood array<double>")
    schema = StructType([*normalised_df.drop("text").schema, *score_fields])
    return map_batches(normalised_df, score_batches, schema).withColumns(
        {
            "suffix": extract_suffix(F.col("host")),
            "domain": extract_domain(F.col("host")),
            "belief": F.when(F.col("grams") > 0, softmax(F.col("likelihood"))),
        }
    )


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and per-text offsets.

    Non-letter ASCII bytes are treated as spaces, and all non-ASCII bytes as letters.
    """
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    letters = (data * ((data - np.uint8(ord("a")) < 26) | (data >= 128))).astype(
        np.uint32
    )
    prev_bytes = np.roll(letters, 1)
    next_bytes = np.roll(letters, -1)
    is_nonempty = np.diff(offsets) > 0
    prev_bytes[offsets[:-1][is_nonempty]] = next_bytes[offsets[1:][is_nonempty] - 1] = 0
    letter_indices = np.flatnonzero(letters != 0)
    trigrams = (prev_bytes << 16 | letters << 8 | next_bytes)[letter_indices]
    buckets = trigrams * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
    return buckets.astype(np.int64), np.searchsorted(letter_indices, offsets)
