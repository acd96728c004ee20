"""Bloom filters for separating candidate key matches from other rows without a shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart.sources.scratch import materialize

# Maximum number of 64-bit words (one per row) in a Bloom filter, regardless of key count.
WORDS = 2**19


def sieve(df: DataFrame, key: str, folder: str) -> DataFrame:
    """Build a single-hash Bloom filter over the values of `key` and store it in `folder`."""
    words = df.groupBy(_word(key).alias("word")).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )
    return materialize(words, folder)


def split_by_bloom_filters(
    df: DataFrame, bloom_filters: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that match any column's Bloom filter and rows that match none.

    There are no false negatives, and equal keys always get the same result. The false positive
    rate is about 3% per million keys in a filter, so matches must be confirmed by an exact check.
    """
    joined, is_candidate = df, F.lit(False)
    for key, words in bloom_filters.items():
        word, bits = f"{key}_word", f"{key}_bits"
        joined = joined.join(
            F.broadcast(words.toDF(word, bits)), _word(key) == F.col(word), "left"
        )
        is_candidate |= F.zeroifnull(bits).bitwiseAND(_bit_mask(key)) != 0
    candidates = joined.filter(is_candidate)
    unmatched = joined.filter(~is_candidate)
    return candidates.select(df.columns), unmatched.select(df.columns)


def _word(key: str) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(WORDS))


def _bit_mask(key: str) -> Column:
    return F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
