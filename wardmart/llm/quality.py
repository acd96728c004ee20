"""Score document quality by combining a text classifier with a site-level prior.

A logistic regression on text statistics gives a likelihood ratio. It updates a prior: the fraction
of good documents in the same host and section, shrunk towards the host's rate, which is in turn
shrunk towards the corpus rate. Small sites therefore have little effect, while large ones decide
borderline cases.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import log
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardmart.llm.batches import map_batches
from wardmart.llm.sampling import collect_sample
from wardmart.llm.shrinkage import with_prior
from wardmart.llm.words import Words, ngram_hashes, run_starts, segment_sums, utf8_bytes
from wardmart.sources.scratch import materialize

MAX_TRAINING_ROWS = 50_000
L2_PENALTY = 1.0
NEWTON_STEPS = 25

SENTENCE_MARKS = ".,;:'\"()-"
# Each set contributes one feature: the fraction of a text's bytes that belong to it.
CHARACTER_SETS = (
    ascii_uppercase,
    digits,
    "\n",
    "!?",
    SENTENCE_MARKS,
    "".join(sorted(set(punctuation) - set(SENTENCE_MARKS + "!?"))),
)
# Each word n-gram size contributes two features measuring repetition within a text.
REPETITION_NGRAM_SIZES = (1, 3)
NUM_FEATURES = len(CHARACTER_SETS) + 2 * len(REPETITION_NGRAM_SIZES) + 3


@dataclass(frozen=True)
class QualityModel:
    """Linear model of the log likelihood ratio of good versus poor quality."""

    weights: tuple[float, ...]
    bias: float


def extract_text_features(
    df: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `passthrough_cols` and the `features` of each full text (null if it has no words)."""

    def add_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("text").append_column(
                "features", _compute_features(batch["text"])
            )

    texts_df = df.select(*passthrough_cols, "text")
    feature_fields = StructType.fromDDL("features array<double>")
    return map_batches(
        texts_df,
        add_features,
        StructType([*texts_df.drop("text").schema, *feature_fields]),
    )


def fit_quality_model(
    labelled_df: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit the model on a hash-based sample of up to `max_rows` rows (doc_id, features, quality).

    Rows without features or a quality label of 0 or 1 are skipped. Returns a neutral, all-zero
    model unless the sample contains both classes.
    """
    valid_df = labelled_df.filter(F.isnotnull("features") & F.col("quality").isin(0, 1))
    columns = ("doc_id", "features", "quality")
    sample = collect_sample(valid_df.select(*columns), F.xxhash64(*columns), max_rows)
    labels = sample["quality"].to_numpy()
    if len(np.unique(labels)) < 2:
        return QualityModel((0.0,) * NUM_FEATURES, 0.0)
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, NUM_FEATURES)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    design_matrix = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    coefs = np.zeros(NUM_FEATURES + 1)
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(design_matrix @ coefs / 2)) / 2
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + L2_PENALTY * np.eye(NUM_FEATURES + 1)
        coefs += np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - L2_PENALTY * coefs
        )
    weights = coefs[:-1] / std
    # Subtract the training set's prior log odds so the model outputs a log likelihood ratio.
    bias = coefs[-1] - weights @ mean - log(labels.mean() / (1 - labels.mean()))
    return QualityModel(tuple(weights.tolist()), float(bias))


def score_quality(
    features_df: DataFrame,
    model: QualityModel,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Estimate the probability that each row (features, host, section) is of good quality.

    Returns `passthrough_cols` plus evidence (the log likelihood ratio), site_prior, quality_score
    and is_good (score >= 0.5). Null or blank text scores 0 and does not affect the site prior. A
    null host or section is treated as a regular value, and duplicate rows are counted separately.
    Other columns are ignored; empty input returns an empty result.
    """
    terms = [F.col("features")[i] * weight for i, weight in enumerate(model.weights)]
    probability = 1 / (1 + F.exp(-F.col("evidence")))
    scored_df = features_df.select(
        F.struct(*passthrough_cols).alias("carried"),
        F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("section", F.lit("")).alias("section"),
        sum(terms, F.lit(model.bias)).alias("evidence"),
    ).withColumn(
        "belief", F.when(F.isnotnull("evidence"), F.array(probability, 1 - probability))
    )
    site_prior_df, _ = with_prior(
        materialize(scored_df), ["host", "section"], 2, "prior"
    )
    log_odds = F.col("evidence") + F.log(F.col("prior")[0] / F.col("prior")[1])
    score = F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
    return site_prior_df.select(
        "carried.*",
        F.round("evidence", 6).alias("evidence"),
        F.round(F.col("prior")[0], 6).alias("site_prior"),
        F.round(score, 6).alias("quality_score"),
        (score >= 0.5).alias("is_good"),
    )


def _compute_features(texts: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    words = Words.of(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(words.counts, 1)
    columns = []
    for characters in CHARACTER_SETS:
        byte_mask = np.isin(np.arange(256), list(characters.encode()))
        columns.append(
            np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), offsets)) / n_bytes
        )
    word_lengths = pc.binary_length(words.values).to_numpy()
    columns += [
        np.log(n_words),
        np.log1p(segment_sums(word_lengths, words.offsets) / n_words),
        segment_sums(word_lengths <= 3, words.offsets) / n_words,
    ]
    hashes = words.hashes()
    for length in REPETITION_NGRAM_SIZES:
        columns += _ngram_repetition_features(
            words, ngram_hashes(hashes, length), length
        )
    rows = [
        row if count else None
        for row, count in zip(np.column_stack(columns), words.counts)
    ]
    return pa.array(rows, pa.list_(pa.float64()))


def _ngram_repetition_features(
    words: Words, hashes: np.ndarray, length: int
) -> list[np.ndarray]:
    """Return each text's duplicate n-gram fraction and the probability that two n-grams match."""
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    is_complete = (
        np.arange(len(text_indices)) + length <= words.offsets[text_indices + 1]
    )
    keys = np.sort(
        (text_indices << 40 | (hashes >> np.uint64(24)).astype(np.int64))[is_complete]
    )
    starts = run_starts(keys)
    counts = np.diff(starts, append=len(keys))
    offsets = np.arange(len(words.offsets))
    offsets = np.searchsorted(keys[starts] >> 40, offsets)
    n_ngrams = np.maximum(segment_sums(counts, offsets), 1)
    return [
        segment_sums(counts - 1, offsets) / n_ngrams,
        segment_sums(counts * (counts - 1), offsets) / n_ngrams**2,
    ]
