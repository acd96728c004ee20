"""Connected components, based on Kiveris et al., "Connected Components in MapReduce and Beyond"."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.operators.lookup import lookup
from wardmart.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (a, b) with the smallest node in its `component`.

    Each task first reduces its partition to stars, which removes most edges of a dense graph.
    Large-star and small-star steps then merge the stars. The iteration count grows with the
    logarithm of component size rather than with diameter, and adjacency lists are never collected.
    """
    node_type = input_edges.schema["a"].dataType.simpleString()
    edges = materialize(
        input_edges.select("a", "b").mapInArrow(
            _reduce_to_local_stars, f"child {node_type}, parent {node_type}"
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select("parent", "parent").distinct()
    return edges.union(roots).toDF("node", "component")


def _reduce_to_local_stars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (buffered_batches := list(batches)):
        return
    edges = pa.Table.from_batches(buffered_batches)
    nodes = pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks]).unique().sort()
    a, b = (pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("a", "b"))
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch(
        {"child": nodes.take(children), "parent": nodes.take(root[children])}
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its smallest parent."""
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    joined = lookup(edges, grandparents, "parent")
    return joined.select(
        "child", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    return (
        lookup(edges, _min_parents(edges), "child")
        .selectExpr(
            "IF(parent = smallest, child, parent) AS child", "smallest AS parent"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    return (
        edges.selectExpr("stack(2, child, true, parent, false) AS (node, is_child)")
        .groupBy("node")
        .agg(F.expr("any(is_child) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
