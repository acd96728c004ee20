"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.operators.lookup import lookup
from wardmart.operators.projection import union_all
from wardmart.sources.scratch import materialize_in_small_tasks

STEPS_PER_CHECKPOINT = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a `score` per `node` from edges (source, target, weight) after exactly `iterations`.

    Teleport and dangling-node mass is redistributed uniformly, so the scores sum to 1. This base
    score depends on a global sum, which would require a separate job per iteration. Because
    propagation is linear, a unit score per node is instead propagated for 1, 2, ... steps, several
    steps per job, and each step is then weighted by the base score from that many iterations
    earlier. The task count scales with the graph to keep task size bounded.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = materialize_in_small_tasks(
        lookup(edges, out_weights, "source").select(
            F.col("source").alias("node"),
            "target",
            (damping * F.col("weight") / F.col("total")).alias("fraction"),
        )
    )
    contributions = _propagate_unit_scores(nodes, transitions, iterations)
    step_mass = dict(contributions.groupBy("step").sum("amount").collect())
    base_scores = []
    for i in range(iterations + 1):
        edge_mass = sum(
            score * step_mass.get(i - j, 0.0) for j, score in enumerate(base_scores)
        )
        base_scores.append((1 - edge_mass) / step_mass.get(0, 1.0))
    base_score = F.get(F.lit(base_scores), iterations - F.col("step"))
    scores = contributions.groupBy("node").agg(
        F.sum(base_score * F.col("amount")).alias("score")
    )
    return materialize_in_small_tasks(scores)


def _propagate_unit_scores(
    nodes: DataFrame, transitions: DataFrame, num_steps: int
) -> DataFrame:
    """Return the `amount` propagated to each `node` per `step`, from 1 per node at step 0."""
    frontier = materialize_in_small_tasks(
        nodes.select("node", F.lit(1.0).alias("amount"))
    )
    checkpoints = [frontier.withColumn("step", F.lit(0))]
    pending = []
    for step in range(1, num_steps + 1):
        # Build the hash join on the nodes so edges are streamed, never sorted or broadcast.
        frontier = (
            lookup(transitions, frontier.hint("shuffle_hash"), "node", "inner")
            .groupBy(F.col("target").alias("node"))
            .agg(F.expr("sum(amount * fraction) AS amount"))
        )
        pending.append(frontier.withColumn("step", F.lit(step)))
        if step % STEPS_PER_CHECKPOINT == 0 or step == num_steps:
            checkpoints.append(materialize_in_small_tasks(union_all(pending)))
            frontier = checkpoints[-1].filter(F.col("step") == step).drop("step")
            pending = []
    return union_all(checkpoints)
