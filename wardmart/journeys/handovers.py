"""Graph analytics on handovers of readmitted patients between doctors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.journeys.sequences import get_readmission_transitions
from wardmart.operators.components import connected_components
from wardmart.operators.lookup import lookup
from wardmart.operators.pagerank import pagerank
from wardmart.sources.scratch import materialize_in_small_tasks


def find_handovers(fact: DataFrame) -> DataFrame:
    """Return readmissions where the patient's doctor changes from `source` to `target`."""
    return (
        get_readmission_transitions(fact)
        .selectExpr("patient_id", "previous.doctor_id AS source", "doctor_id AS target")
        .filter("source != target")
    )


def _filter_known_doctor_edges(
    edges: DataFrame, doctors: DataFrame, *endpoint_columns: str
) -> DataFrame:
    """Keep edges whose endpoints are both known doctors, and materialize them for reuse."""
    for column in endpoint_columns:
        edges = lookup(
            edges, doctors.select(F.col("doctor_id").alias(column)), column, "inner"
        )
    return materialize_in_small_tasks(edges)


def care_networks(
    fact: DataFrame, doctors: DataFrame, min_patients: int = 2
) -> DataFrame:
    """Assign each doctor to a connected component of the handover graph.

    An edge requires at least `min_patients` patients handed over. Counting distinct patients
    prevents a placeholder patient ID from connecting all doctors.
    """
    pair_counts = (
        find_handovers(fact)
        .groupBy(
            F.least("source", "target").alias("a"),
            F.greatest("source", "target").alias("b"),
        )
        .agg(F.count_distinct("patient_id").alias("patients"))
    )
    edges = _filter_known_doctor_edges(
        pair_counts.filter(F.col("patients") >= min_patients), doctors, "a", "b"
    )
    degrees = (
        edges.selectExpr("explode(array(a, b)) AS doctor_id")
        .groupBy("doctor_id")
        .count()
    )
    components = connected_components(edges).toDF("doctor_id", "network_id")
    component_sizes = components.groupBy("network_id").agg(
        F.count("*").alias("network_size")
    )
    return (
        doctors.join(
            lookup(components, component_sizes, "network_id"), "doctor_id", "left"
        )
        .join(degrees, "doctor_id", "left")
        .selectExpr(
            "doctor_id",
            "coalesce(network_id, doctor_id) AS network_id",
            "coalesce(network_size, 1) AS network_size",
            "coalesce(count, 0) AS linked_doctors",
        )
    )


def doctor_handover_rank(fact: DataFrame, doctors: DataFrame) -> DataFrame:
    """Compute each doctor's inbound and outbound handovers and PageRank in the handover graph."""
    weighted_edges = (
        find_handovers(fact)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    edges = _filter_known_doctor_edges(weighted_edges, doctors, "source", "target")
    handover_counts = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, taken, given)"
        )
        .groupBy("node")
        .agg(
            F.sum("taken").alias("handovers_in"), F.sum("given").alias("handovers_out")
        )
    )
    return materialize_in_small_tasks(
        pagerank(doctors.selectExpr("doctor_id AS node"), edges)
        .join(handover_counts, "node", "left")
        .fillna(0)
        .selectExpr("node AS doctor_id", "handovers_in", "handovers_out", "score")
    )
