"""Exact deduplication with a Bloom filter of repeated hashes, using only DataFrame functions.

The first pass counts the hits on each Bloom filter bit and keeps the bits hit at least twice. The
second pass checks each text against the filter. A text with any bit unset is unique and skips the
shuffle. The remaining candidates are shuffled and compared by SHA-256, so false positives affect
performance but not correctness.

Texts are compared after lowercasing ASCII letters. Null text is treated as empty.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart.operators.lookup import lookup
from wardmart.sources.scratch import materialize

# The size of a Spark bitmap. All bits for a text are in one block, so a single join finds them.
BLOCK_BITS = 32_768
BITS_PER_TEXT = 16
NUM_HASHES = 3
MAX_FILTER_BYTES = 128 << 20


def mark_exact_duplicates(
    documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each document.

    Each duplicate group keeps its largest doc_id, which is null only if all its ids are null.
    Duplicate rows count towards group_size and get the same `kept` flag. Other columns are ignored,
    and empty input produces empty output. The broadcast filter is capped at `max_filter_bytes`;
    once it saturates, more digests are shuffled.
    """
    digests = materialize(
        documents.select(
            "doc_id", _hash_normalized_text(F.col("text")).alias("text_sha256")
        )
    )
    unique, candidates = split_by_bloom_filter(
        digests, F.xxhash64("text_sha256"), max_filter_bytes
    )
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    return singletons.unionByName(lookup(candidates, groups, "text_sha256")).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping exactly one full row with the largest doc_id in each group.

    Partial aggregation deduplicates within each task before the shuffle, so large groups are cheap.
    """
    # Texts that match after ASCII lowercasing also match after the much faster Unicode lowercasing.
    unique, candidates = split_by_bloom_filter(
        documents, F.xxhash64(F.lower(F.coalesce("text", F.lit("")))), max_filter_bytes
    )
    deduplicated = (
        candidates.select(
            _hash_normalized_text(F.col("text")).alias("digest"),
            F.struct("*").alias("row"),
        )
        .groupBy("digest")
        .agg(F.max_by("row", F.struct("row.doc_id")).alias("row"))
    )
    return unique.union(deduplicated.select("row.*"))


def split_by_bloom_filter(
    df: DataFrame, fingerprint: Column, max_filter_bytes: int = MAX_FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split `df` by fingerprint into guaranteed unique rows and candidate duplicates."""
    num_bits = min(df.count() * BITS_PER_TEXT, max_filter_bytes * 8)
    hashed = df.select(
        F.struct("*").alias("row"), fingerprint.alias("hash")
    ).withColumn("block", F.pmod("hash", F.lit(max(1, num_bits // BLOCK_BITS))))
    positions = [
        F.pmod(F.hash("hash", F.lit(n)), F.lit(BLOCK_BITS)) for n in range(NUM_HASHES)
    ]
    bloom_filter = materialize(
        hashed.select("block", F.explode(F.array(*positions)).alias("position"))
        .groupBy("block", "position")
        .count()
        .filter("count > 1")
        .groupBy("block")
        .agg(F.bitmap_construct_agg("position").alias("bitmap"))
    )
    flagged = hashed.join(F.broadcast(bloom_filter), "block", "left").withColumn(
        "suspect",
        F.least(*[_get_bit(F.col("bitmap"), position) for position in positions]) == 1,
    )
    return flagged.filter("NOT suspect").select("row.*"), flagged.filter(
        "suspect"
    ).select("row.*")


def _get_bit(bitmap: Column, position: Column) -> Column:
    byte = F.conv(
        F.hex(F.substr(bitmap, F.shiftright(position, 3) + 1, F.lit(1))), 16, 10
    )
    return F.coalesce(F.bit_get(byte.cast("int"), position % 8), F.lit(0))


def _hash_normalized_text(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    is_ascii = F.octet_length(text) == F.length(text)
    ascii_lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.sha2(F.when(is_ascii, F.lower(text)).otherwise(ascii_lowercased), 256)
