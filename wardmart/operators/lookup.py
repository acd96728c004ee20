"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart.operators.sizing import is_broadcastable

# A join key: one column name, or a tuple of names for a composite key.
Key = str | tuple[str, ...]

NUM_SALTS = 1024
SAMPLE_FRACTION = 0.001
# A key value is hot if it reaches both this row count and this fraction of all rows.
HOT_KEY_MIN_ROWS = 100_000
HOT_KEY_MIN_FRACTION = 0.001


def lookup(
    rows: DataFrame, lookup_table: DataFrame, key: Key, how: str = "left"
) -> DataFrame:
    """Join `rows` to a `lookup_table` with one row per key, allowing AQE skew join handling.

    Adaptive query execution (AQE) splits a skewed partition of `rows` across tasks only if both
    sides are shuffled for the join itself and nothing downstream relies on that partitioning.
    Most lookup tables here are aggregated by the join key, which would prevent this. Adding the
    key's hash to the join columns forces a dedicated shuffle on each side.
    """
    key_hash = _hash(key)
    return (
        rows.withColumn("key_hash", key_hash)
        .join(
            lookup_table.withColumn("key_hash", key_hash),
            ["key_hash", *_key_columns(key)],
            how,
        )
        .drop("key_hash")
    )


def enrich(
    rows: DataFrame,
    lookup_tables: Mapping[Key, DataFrame],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to each lookup table on its join key, salting hot keys.

    A table is broadcast only if it is within Spark's broadcast threshold. For the others, hot keys
    are detected by sampling `rows`. Their rows are salted across tasks, and only the matching
    lookup rows are replicated. Sampling affects partitioning but never the result. If `rows` is
    expensive to compute, pass a cheaper DataFrame with a similar key distribution as `sample_from`.
    """
    shuffle_keys = [
        key for key, table in lookup_tables.items() if not is_broadcastable(table)
    ]
    hot_hashes = (
        crowded_hashes(sample_from or rows, shuffle_keys) if shuffle_keys else {}
    )
    for key, table in lookup_tables.items():
        if key not in shuffle_keys:
            rows = rows.join(F.broadcast(table), _key_columns(key), how)
        elif not hot_hashes[key]:
            rows = lookup(rows, table, key, how)
        else:
            num_salts = F.when(_hash(key).isin(hot_hashes[key]), NUM_SALTS).otherwise(1)
            salted = rows.withColumn("salt", F.spark_partition_id() % num_salts)
            replicated = table.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            rows = lookup(salted, replicated, (*_key_columns(key), "salt"), how).drop(
                "salt"
            )
    return rows


def crowded_hashes(rows: DataFrame, keys: Sequence[Key]) -> dict[Key, list[int]]:
    """Return the hashes of each key's hot values, estimated from a single sample."""
    if is_broadcastable(rows):
        return {key: [] for key in keys}
    hash_counts = (
        rows.select(F.array(*map(_hash, keys)).alias("hashes"))
        .sample(SAMPLE_FRACTION, seed=0)
        .select(F.posexplode("hashes").alias("number", "value"))
        .groupingSets([["number", "value"], []], "number", "value")
        .count()
        .filter(F.col("count") >= HOT_KEY_MIN_ROWS * SAMPLE_FRACTION)
        .orderBy(F.desc("count"))
        .take(1 + int(len(keys) / HOT_KEY_MIN_FRACTION))
    )
    # The largest count is the grand total from the empty grouping set.
    sample_size = hash_counts[0]["count"] / len(keys) if hash_counts else 0
    hot_keys = [
        row for row in hash_counts if row["count"] >= HOT_KEY_MIN_FRACTION * sample_size
    ]
    return {
        key: [row.value for row in hot_keys if row.number == i]
        for i, key in enumerate(keys)
    }


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _hash(key: Key) -> Column:
    return F.hash(*_key_columns(key))
