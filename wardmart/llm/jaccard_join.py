"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Collapse documents with identical sets into one node, and prune nodes that cannot have a link.
2. Partition similar sets into groups of bounded size, each stored with its token union.
3. Count the groups containing each token from the matrix, which has one row per group and token.
   Prefix filtering pairs groups only on rare tokens, so common phrases generate no candidates.
4. For each candidate pair, query one group with each set of the other. The set's overlap with the
   group's token union bounds its similarity, and only groups that pass this bound are scanned.

A large bucket of near-duplicates is first compared with one representative, its *leader*. Matching
members form a *family*, whose groups need not be compared with each other, so the cost is linear
rather than quadratic. MinHash is only used to assign groups and families; it does not affect links.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.llm.batches import map_batches
from wardmart.llm.identity import KEY_COLUMNS, replicate_documents
from wardmart.llm.shingles import find_candidate_sets, summarize_shingle_sets
from wardmart.llm.token_groups import GROUP_SCHEMA, TokenGroup
from wardmart.operators.components import connected_components
from wardmart.operators.lookup import lookup
from wardmart.session import session_settings
from wardmart.sources.scratch import materialize, working_folder

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 75
# Approximate limits on sets and tokens per group. A single large set may exceed the token limit.
GROUP_SETS = 128
TOKENS_PER_GROUP = 65_536
EDGES_PER_TASK = 1_000_000

# Each step is materialized, so its shuffle files can be removed without waiting for GC.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
STORED_SCHEMA = f"family long, group_id long, load long, sets {GROUP_SCHEMA}"


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    count_links: bool = False,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and component_size for each document.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least `percent`.
    component_id is the smallest doc_id in the connected component, or null if all its ids are null.
    Null or blank texts have no shingles and no links. Duplicate rows are linked like any other
    identical texts. Texts are never truncated. Other columns are ignored, and empty input produces
    empty output.

    `count_links` adds n_links. This disables the family optimization, so all groups in a large
    near-duplicate cluster must be compared pairwise.
    """
    return _assign_clusters(documents, shingle_words, percent, count_links).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("documents", F.lit(1)).alias("component_size"),
        *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Keep exactly one full row with the smallest doc_id per `cluster_near_duplicates` cluster."""
    retained = _assign_clusters(documents, shingle_words, percent).filter(
        "first IS NULL OR first.id = id AND first.tag = tag"
    )
    copies = F.when(F.max("size") == 0, F.count("*")).otherwise(1)
    return replicate_documents(
        documents, retained.groupBy(KEY_COLUMNS).agg(copies.alias("copies"))
    )


def _assign_clusters(
    documents: DataFrame, shingle_words: int, percent: int, count_links: bool = False
) -> DataFrame:
    """Summarize each document with its cluster's representative (`first`) and size (`documents`)."""
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be a percentage above 0.")
    summaries = materialize(summarize_shingle_sets(documents, shingle_words))
    representative = F.min(
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", *KEY_COLUMNS)
    ).alias("first")
    nodes = materialize(
        summaries.filter("size > 0")
        .groupBy("digest", "size")
        .agg(representative, F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    spark = documents.sparkSession
    with working_folder(spark) as folder, session_settings(spark, SHUFFLE_CLEANUP_CONF):
        node_keys = nodes.select("node", "copies", "size", "first.id", "first.tag")
        sets = materialize(
            find_candidate_sets(documents, node_keys, shingle_words, percent), folder
        )
        leader_links = materialize(
            _assign_leaders(sets.limit(0) if count_links else sets, percent), folder
        )
        pairs = _build_group_pairs(sets, leader_links, percent, folder)
        links = _compare_group_pairs(pairs, TokenGroup.spanning_links, percent).union(
            leader_links
        )
        nodes = nodes.join(
            _find_connected_components(materialize(links, folder)), "node", "left"
        )
        if count_links:
            counts = _compare_group_pairs(pairs, TokenGroup.link_counts, percent).toDF(
                "node", "links"
            )
            link_totals = materialize(
                counts.groupBy("node").agg(F.sum("links").alias("links"))
            )
            n_links = F.zeroifnull("links") + F.col("copies") - 1
            nodes = nodes.join(link_totals, "node", "left").withColumn(
                "n_links", n_links
            )
    labelled = nodes.withColumn("component", F.coalesce("component", "node"))
    clusters = labelled.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("documents")
    )
    clusters_by_digest = lookup(labelled.drop("first", "size"), clusters, "component")
    return lookup(summaries, clusters_by_digest, "digest")


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Find components, coalescing first so tasks contract more links and need fewer shuffles."""
    return connected_components(
        links.coalesce(max(ceil(links.count() / EDGES_PER_TASK), 1))
    )


def _build_group_pairs(
    sets: DataFrame, leader_links: DataFrame, percent: int, folder: str
) -> DataFrame:
    """Build the (`queries`, `sets`) group pairs to compare: candidate pairs and self-pairs."""
    groups = materialize(
        sets.join(_assign_groups(sets, leader_links), "node")
        .groupBy("family", "group_id")
        .agg(F.collect_list(F.struct("node", "copies", "tokens")).alias("members"))
        .transform(map_batches, _serialize_token_groups, STORED_SCHEMA),
        folder,
    )
    sets_by_group = groups.select("group_id", "sets")
    cross_group_pairs = (
        _find_candidate_group_pairs(groups, percent, folder)
        .join(sets_by_group.toDF("visitor", "queries"), "visitor")
        .join(sets_by_group.toDF("host", "sets"), "host")
        .select("queries", "sets")
    )
    return cross_group_pairs.union(
        groups.filter(F.size("sets.nodes") > 1).select("sets", "sets")
    )


def _assign_leaders(sets: DataFrame, percent: int) -> DataFrame:
    """Return (node, leader) pairs for nodes similar to the leader of their large MinHash bucket."""
    large_buckets = (
        sets.groupBy("signature")
        .agg(F.count("*").alias("alike"), F.min("node").alias("leader"))
        .select(F.explode("signature").alias("min_hash"), "alike", "leader")
        .groupBy("min_hash")
        .agg(
            F.sum("alike").alias("members"),
            F.max(F.struct("alike", "leader")).alias("typical"),
        )
        .filter(F.col("members") > GROUP_SETS)
    )
    candidate_leaders = (
        lookup(
            sets.select("node", F.explode("signature").alias("min_hash")),
            large_buckets,
            "min_hash",
        )
        .filter("members IS NOT NULL")
        .groupBy("node")
        .agg(F.max("typical")["leader"].alias("leader"))
    )
    tokens = sets.select("node", "tokens")
    overlap = F.size(F.array_intersect("tokens", "led_by")).cast("long")
    total_size = F.size("tokens").cast("long") + F.size("led_by")
    return (
        candidate_leaders.join(tokens, "node")
        .join(tokens.toDF("leader", "led_by"), "leader")
        .filter((100 + percent) * overlap >= percent * total_size)
        .select("node", "leader")
    )


def _assign_groups(sets: DataFrame, leader_links: DataFrame) -> DataFrame:
    """Assign a group_id and family to each node. A group without a leader forms its own family."""
    bucketed = sets.join(leader_links, "node", "left").select(
        "node",
        "size",
        "leader",
        F.coalesce("leader", F.col("signature")[0]).alias("bucket"),
    )
    num_groups = F.ceil(
        F.greatest(F.count("*") / GROUP_SETS, F.sum("size") / TOKENS_PER_GROUP)
    )
    buckets = bucketed.groupBy("bucket").agg(num_groups.alias("parts"))
    group_id = F.xxhash64("bucket", F.pmod(F.xxhash64("node"), "parts"))
    return lookup(bucketed, buckets, "bucket").select(
        "node",
        group_id.alias("group_id"),
        F.coalesce("leader", group_id).alias("family"),
    )


def _find_candidate_group_pairs(
    groups: DataFrame, percent: int, folder: str
) -> DataFrame:
    """Find group pairs that may be linked. The smaller group is the query side (`visitor`)."""
    group_tokens = groups.select("group_id", F.explode("sets.tokens").alias("token"))
    frequencies = group_tokens.groupBy("token").count().filter("count > 1")
    shared_tokens = (
        lookup(group_tokens, frequencies, "token", "inner")
        .groupBy("group_id")
        .agg(F.collect_list(F.struct("token", "count")).alias("shared"))
    )
    prefixes = materialize(
        groups.join(shared_tokens, "group_id")
        .transform(
            map_batches,
            partial(_extract_prefix_tokens, percent=percent),
            "family long, token long, smallest long, reach long, indexed boolean",
        )
        .groupBy("family", "token")
        .agg(
            F.min("smallest").alias("smallest"),
            F.max("reach").alias("reach"),
            F.max("indexed").alias("indexed"),
        ),
        folder,
    )
    family_pairs = (
        prefixes.alias("a")
        .join(prefixes.filter("indexed").alias("b"), "token")
        .filter(
            "a.family != b.family AND a.smallest <= b.reach AND b.smallest <= a.reach"
        )
        .selectExpr(
            "least(a.family, b.family) AS one", "greatest(a.family, b.family) AS other"
        )
        .distinct()
    )
    family_groups = groups.select("family", F.struct("load", "group_id"))
    return (
        family_pairs.join(family_groups.toDF("one", "a"), "one")
        .join(family_groups.toDF("other", "b"), "other")
        .selectExpr(
            "least(a, b).group_id AS visitor", "greatest(a, b).group_id AS host"
        )
    )


def _serialize_token_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = [
            TokenGroup.of(*members.values.flatten()) for members in batch["members"]
        ]
        yield pa.record_batch(
            {
                "family": batch["family"],
                "group_id": batch["group_id"],
                "load": [len(group.cells) for group in groups],
                "sets": TokenGroup.store(groups),
            }
        )


def _extract_prefix_tokens(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prefixes = []
        for family, sets, shared_tokens in zip(
            batch["family"], batch["sets"], batch["shared"]
        ):
            group = TokenGroup.read(sets)
            tokens, counts = (
                column.to_numpy() for column in shared_tokens.values.flatten()
            )
            frequencies = np.ones(len(group.tokens), np.int64)
            frequencies[np.searchsorted(group.tokens, tokens)] = counts
            prefix = group.prefixes(frequencies, percent)
            prefixes.append(
                {"family": np.full(len(prefix["token"]), family.as_py())} | prefix
            )
        yield pa.record_batch(
            {name: np.concatenate([p[name] for p in prefixes]) for name in prefixes[0]}
        )


def _compare_group_pairs(pairs: DataFrame, method: Callable, percent: int) -> DataFrame:
    """Apply a `TokenGroup` method to each group pair and return its results as (a, b) rows."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                result
                for queries, sets in zip(batch["queries"], batch["sets"])
                for result in method(
                    TokenGroup.read(sets), TokenGroup.read(queries), percent
                )
            ]
            a, b = np.array(results, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": a, "b": b})

    return map_batches(pairs, compare, "a long, b long")
