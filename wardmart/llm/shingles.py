"""Build word shingle sets and prune those with too many unique tokens to be near duplicates."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.llm.batches import map_batches
from wardmart.llm.identity import KEY_COLUMNS, KEY_SCHEMA, build_key_columns
from wardmart.llm.words import (
    Words,
    ngram_hashes,
    to_list_array,
    lengths_to_offsets,
    ranges,
    run_starts,
    mix_hashes,
)

SIGNATURE_HASHES = 8
# Fraction of tokens checked for uniqueness, as a multiple of the most a matching set can have unique.
TESTED_MARGIN = 1.6


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit tokens in a flat array, with offsets.

    ASCII letters are lowercased. A text with too few words yields one shingle, or none if blank.
    """
    words = Words.of(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(length - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    counts = np.maximum(words.counts + padding - length + 1, 0)
    starts = ranges(lengths_to_offsets(words.counts + padding)[:-1], counts)
    tokens = ngram_hashes(hashes, length).view(np.int64)[starts]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets):
        tokens[start:stop].sort()
    is_first = np.zeros(len(tokens), bool)
    is_first[run_starts(tokens)] = is_first[offsets[:-1][counts > 0]] = True
    return tokens[is_first], lengths_to_offsets(is_first)[offsets]


def summarize_shingle_sets(documents: DataFrame, length: int) -> DataFrame:
    """Return each document's key and doc_id with the `size` and `digest` of its shingle set."""

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, offsets = shingle_sets(batch["text"], length)
            digests = [
                xxhash.xxh3_128_digest(tokens[a:b]) for a, b in pairwise(offsets)
            ]
            summary = batch.drop_columns("text").append_column(
                "size", pa.array(np.diff(offsets))
            )
            yield summary.append_column("digest", pa.array(digests, pa.binary()))

    texts = documents.select(*build_key_columns(), F.col("doc_id").cast("long"), "text")
    return map_batches(
        texts, summarize, f"{KEY_SCHEMA}, doc_id long, size long, digest binary"
    )


def find_candidate_sets(
    documents: DataFrame, nodes: DataFrame, length: int, percent: int
) -> DataFrame:
    """Return the `nodes` that may have a match, with their tokens and MinHash signature.

    Pruning has no false negatives: a set is dropped only if it has too many unique tokens to reach
    the similarity threshold. In most corpora this excludes most sets from the join.
    """
    texts = documents.select(*build_key_columns(), "text")
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_fraction = TESTED_MARGIN * (100 - percent) / 100
    unique_token_counts = (
        texts.join(nodes, KEY_COLUMNS)
        .select("node", "text")
        .transform(
            map_batches,
            partial(
                _token_owners, length=length, share=sample_fraction, buckets=buckets
            ),
            "bucket long, tokens array<int>, owners array<long>",
        )
        .repartition("bucket")
        .select("bucket", F.inline(F.arrays_zip("tokens", "owners")))
        .groupBy("bucket", "tokens")
        .agg(F.count("*").alias("sightings"), F.min("owners").alias("node"))
        .filter("sightings = 1")
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    candidates = nodes.join(unique_token_counts, "node", "left").filter(
        100 * (F.col("size") - F.coalesce("unshared", F.lit(0)))
        >= percent * F.col("size")
    )
    return (
        texts.join(candidates, KEY_COLUMNS)
        .select("node", "copies", "text")
        .transform(
            map_batches,
            partial(_compute_minhash_signatures, length=length),
            "node long, copies long, size long, tokens array<long>, signature array<long>",
        )
    )


def _token_owners(
    batches: Iterable[pa.RecordBatch], length: int, share: float, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Map each batch's distinct hash-sampled tokens to their only node, or to -1 if shared.

    Tokens are truncated to 32 bits and shuffled as arrays. Collisions only make them look shared.
    """
    for batch in batches:
        tokens, offsets = shingle_sets(batch["text"], length)
        is_sampled = (tokens & 0xFF) < share * 256
        node_ids = np.repeat(batch["node"].to_numpy(), np.diff(offsets))[is_sampled]
        tokens = tokens[is_sampled] >> 8
        keys = (tokens >> 32) % buckets << 32 | tokens & 0xFFFFFFFF
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        is_unique = np.diff(starts, append=len(order)) == 1
        keys = keys[order[starts]]
        node_ids = np.where(is_unique, node_ids[order[starts]], -1)
        bucket_offsets = np.append(run_starts(keys >> 32), len(keys))
        yield pa.record_batch(
            {
                "bucket": keys[bucket_offsets[:-1]] >> 32,
                "tokens": to_list_array(keys.astype(np.int32), bucket_offsets),
                "owners": to_list_array(node_ids, bucket_offsets),
            }
        )


def _compute_minhash_signatures(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, offsets = shingle_sets(batch["text"], length)
        hashes, signature = tokens.view(np.uint64), []
        for _ in range(SIGNATURE_HASHES):
            hashes = mix_hashes(hashes)
            signature.append(np.minimum.reduceat(hashes.view(np.int64), offsets[:-1]))
        yield pa.record_batch(
            {
                "node": batch["node"],
                "copies": batch["copies"],
                "size": np.diff(offsets),
                "tokens": to_list_array(tokens, offsets),
                "signature": list(np.stack(signature, axis=1)),
            }
        )
