"""Exact substring deduplication: remove repeated passages using one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size. Instead, shards are
partitioned by content, so a repeated window of words is always co-located with a duplicate:

1. A window's *anchor* is its minimizer: the smallest hash of the shorter n-grams within it.
   Identical windows have the same anchor, and adjacent windows usually do too.
2. All windows with the same anchor go to the shard of the first chunk it occurs in, so a duplicated
   passage stays in one piece. Anchors that occur only once cannot match and are filtered out.
3. Windows with a hot anchor are re-anchored on all their words. If that anchor is also hot, its
   windows are identical and are salted into groups (`team`) that each still hold dozens of copies.
4. Each shard indexes its passages and queries the index with them. Matching statistics that reach
   the window length give the spans to remove. Hashes are only for routing; matching compares words.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart.llm.batches import map_batches
from wardmart.llm.fm_index import SEPARATOR, FMIndex
from wardmart.llm.identity import KEY_COLUMNS, KEY_SCHEMA, build_key_columns
from wardmart.llm.words import (
    Words,
    ngram_hashes,
    to_list_array,
    lengths_to_offsets,
    ranges,
    run_starts,
)
from wardmart.operators.lookup import lookup
from wardmart.sources.scratch import materialize

WINDOW_WORDS = 35
# Documents are split into chunks of this many windows, so long texts don't overload one shard.
PLACE_WINDOWS = 1024
# An anchor with more occurrences than this is hot. Salted groups hold 50-100% of this many.
HOT_ANCHOR_THRESHOLD = 128
SHARD_BYTES = 2 << 20

SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, length int"
PASSAGE_SCHEMA = f"{KEY_SCHEMA}, start int, team long, text string"


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once.

    All occurrences are removed, including those within one document or in duplicate rows. Returns
    one row per input row: doc_id, text (the remaining words, joined by single spaces), n_words,
    n_removed and removed (spans of start and length, in words). Null text is treated as empty, and
    ids may be null or duplicated. Texts are never truncated. Other columns are ignored, and empty
    input returns no rows.
    """
    # All three joins use the same join keys, so Spark shuffles the texts only once.
    texts = documents.select(*build_key_columns(), F.col("doc_id").cast("long"), "text")
    candidates = texts.join(
        _spans_per_document(_partition_windows(texts, window), "team"), KEY_COLUMNS
    )
    passages = map_batches(
        candidates, partial(_extract_passages, window=window), PASSAGE_SCHEMA
    )
    shards = passages.repartition("team").sortWithinPartitions("team")
    duplicate_spans = map_batches(
        shards, partial(_search_shards, window=window), SPAN_SCHEMA
    )
    return map_batches(
        texts.join(_spans_per_document(duplicate_spans), KEY_COLUMNS, "left"),
        _remove_spans,
        "doc_id long, text string, n_words long, n_removed long, "
        "removed array<struct<start: long, length: long>>",
    )


def _partition_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return spans of candidate duplicate window starts, each with its partition key (`team`)."""
    chunk_id = F.xxhash64(*KEY_COLUMNS, F.floor(F.col("start") / PLACE_WINDOWS))

    def assign_anchors(df: DataFrame, anchor_words: int) -> DataFrame:
        find_runs = partial(_anchor_runs, window=window, anchor_words=anchor_words)
        return map_batches(df, find_runs, f"{SPAN_SCHEMA}, anchor long")

    def find_repeated_anchors(runs: DataFrame, *extra_aggs: Column) -> DataFrame:
        aggs = (
            F.count("*").alias("occurrences"),
            F.min(chunk_id).alias("home"),
            *extra_aggs,
        )
        return runs.groupBy("anchor").agg(*aggs).filter("occurrences > 1")

    coarse = assign_anchors(texts, max(1, window * 2 // 5))
    coarse = lookup(
        coarse, materialize(find_repeated_anchors(coarse)), "anchor", "inner"
    )
    is_hot = F.col("occurrences") > HOT_ANCHOR_THRESHOLD
    fine = assign_anchors(
        texts.join(_spans_per_document(coarse.filter(is_hot)), KEY_COLUMNS), window
    )
    chunk_count = F.approx_count_distinct(chunk_id, 0.15).alias("places")
    fine = lookup(fine, find_repeated_anchors(fine, chunk_count), "anchor", "inner")
    # Round up to a power of two so that adjacent windows of a passage get the same salt.
    num_salts = F.pow(
        2, F.greatest(F.ceil(F.log2(F.col("places") / HOT_ANCHOR_THRESHOLD)), F.lit(0))
    ).cast("long")
    span_columns = [*KEY_COLUMNS, "start", "length"]
    salted = fine.select(
        *span_columns, F.col("home").bitwiseXOR(F.pmod(chunk_id, num_salts))
    )
    return (
        coarse.filter(~is_hot)
        .select(*span_columns, F.col("home").alias("team"))
        .union(salted)
    )


def _spans_per_document(spans: DataFrame, *extra_columns: str) -> DataFrame:
    span = F.struct("start", "length", *extra_columns)
    return spans.groupBy(KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )


def _flatten_spans(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the batch's spans within its flattened word array."""
    spans = batch["spans"].flatten()
    counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
    starts = np.repeat(words.offsets[:-1], counts) + spans.field("start").to_numpy()
    return starts, spans.field("length").to_numpy()


def _location_columns(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray
) -> dict[str, pa.Array]:
    row_indices = words.owners(starts)
    start = pa.array(starts - words.offsets[row_indices], pa.int32())
    return {name: batch[name].take(row_indices) for name in KEY_COLUMNS} | {
        "start": start
    }


def _anchor_runs(
    batches: Iterable[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor, restricted to `spans` if that column exists."""
    for batch in batches:
        words = Words.of(batch["text"])
        if "spans" in batch.column_names:
            starts = ranges(*_flatten_spans(batch, words))
        else:
            starts = ranges(
                words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
            )
        hashes = ngram_hashes(words.hashes(), anchor_words).view(np.int64)
        anchor_positions = _sliding_argmin(hashes, window - anchor_words + 1)[starts]
        runs = run_starts(anchor_positions)
        yield pa.record_batch(
            _location_columns(batch, words, starts[runs])
            | {"length": pa.array(np.diff(runs, append=len(starts)), pa.int32())}
            | {"anchor": hashes[anchor_positions[runs]]}
        )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum of the `width` values starting at each position."""
    minima = values.copy()
    argmin = np.arange(len(values))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        right_is_smaller = minima[step:] < minima[:-step]
        argmin[:-step] = np.where(right_is_smaller, argmin[step:], argmin[:-step])
        minima[:-step] = np.minimum(minima[step:], minima[:-step])
        current_width += step
    return argmin


def _extract_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract candidate passages. Each window is in only one passage, to prevent self-matches."""
    for batch in batches:
        words = Words.of(batch["text"])
        starts, lengths = _flatten_spans(batch, words)
        group_ids = batch["spans"].flatten().field("team").to_numpy()
        extends_previous = (starts[1:] == (starts + lengths)[:-1]) & (
            group_ids[1:] == group_ids[:-1]
        )
        first_spans = np.flatnonzero(np.concatenate([[True], ~extends_previous]))
        sizes = np.add.reduceat(lengths, first_spans) + window - 1
        text = words.joined(
            ranges(starts[first_spans], sizes), lengths_to_offsets(sizes)
        )
        yield pa.record_batch(
            _location_columns(batch, words, starts[first_spans])
            | {"team": group_ids[first_spans], "text": text}
        )


def _pack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted passages into shards of about `SHARD_BYTES` without splitting a `team` group."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        last_group_start = run_starts(buffer["team"].to_numpy())[-1]
        if last_group_start and buffer.nbytes >= SHARD_BYTES:
            yield buffer.slice(0, last_group_start)
            buffer = buffer.slice(last_group_start)
    if buffer is not None:
        yield buffer


def _search_shards(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for shard in _pack_shards(batches):
        encoded = shard["text"].dictionary_encode()
        distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        # Index at most two copies of each passage, which is enough to detect a duplicate.
        words = Words.of(
            pa.concat_arrays([distinct, distinct.filter(np.bincount(codes) > 1)])
        )
        text = np.insert(words.symbols() + 1, words.offsets[1:], SEPARATOR)
        offsets = (words.offsets + np.arange(len(words.offsets)))[: len(distinct) + 1]
        match_lengths = FMIndex(text, window).matching_statistics(
            text[: offsets[-1]], occurrences=2
        )
        starts, lengths = _true_runs(match_lengths >= window)
        span_offsets = np.searchsorted(starts, offsets)
        counts = np.diff(span_offsets)[codes]
        span_indices, row_indices = ranges(span_offsets[codes], counts), np.repeat(
            np.arange(len(shard)), counts
        )
        shift = (shard["start"].to_numpy() - offsets[codes])[row_indices]
        yield pa.record_batch(
            {name: shard[name].take(row_indices) for name in KEY_COLUMNS}
            | {"start": pa.array(starts[span_indices] + shift, pa.int32())}
            | {"length": pa.array(lengths[span_indices] + window - 1, pa.int32())}
        )


def _true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words.of(batch["text"])
        starts, lengths = _flatten_spans(batch, words)
        is_removed = np.zeros(len(words.values), bool)
        is_removed[ranges(starts, lengths)] = True
        retained_indices = np.flatnonzero(~is_removed)
        retained_offsets = np.searchsorted(retained_indices, words.offsets)
        # Insert a separator after each text so that spans don't cross document boundaries.
        starts, lengths = _true_runs(np.insert(is_removed, words.offsets[1:], False))
        offsets = words.offsets + np.arange(len(words.offsets))
        span_offsets = np.searchsorted(starts, offsets)
        starts = starts - np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pc.make_struct(starts, lengths, field_names=["start", "length"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": words.joined(retained_indices, retained_offsets),
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(retained_offsets),
                "removed": to_list_array(spans, span_offsets),
            }
        )
