"""Estimate per-row class priors from nested groups using hierarchical empirical Bayes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart.operators.lookup import enrich, lookup
from wardmart.sources.scratch import materialize

# Minimum and maximum weight of a parent's prior, as a pseudo-count of rows.
STRENGTH_RANGE = (1.0, 1e6)


def with_prior(
    df: DataFrame, levels: Sequence[str], num_classes: int, output_col: str
) -> tuple[DataFrame, list[float]]:
    """Return `df` with each row's class prior in `output_col`, along with the global prior.

    `df` has a `belief` column of class probabilities, null where there is no evidence. `levels` are
    nested, non-null grouping columns, coarsest first. Each group's mean belief is shrunk towards
    its parent's, more strongly when the group is small or its level has low between-group variance.
    No row is counted at two levels or contributes to its own prior.
    """
    levels, belief = list(levels), F.col("belief")
    leaf_stats = materialize(
        df.groupBy(levels).agg(
            F.count(belief).alias("n"),
            _elementwise_sum(belief, num_classes).alias("mass"),
            F.sum(_squared_norm(belief)).alias("square"),
        )
    )
    n, mass, sum_squares = leaf_stats.agg(
        F.coalesce(F.sum("n"), F.lit(0)),
        _elementwise_sum(F.col("mass"), num_classes),
        F.sum("square"),
    ).first()
    global_prior = [(class_mass + 1 / num_classes) / (n + 1) for class_mass in mass]

    max_depth = len(levels)
    tree = leaf_stats.withColumnsRenamed(
        {"n": f"n_{max_depth}", "mass": f"mass_{max_depth}"}
    )
    for depth in range(1, max_depth):
        level_stats = leaf_stats.groupBy(levels[:depth]).agg(
            F.sum("n").alias(f"n_{depth}"),
            _elementwise_sum(F.col("mass"), num_classes).alias(f"mass_{depth}"),
        )
        tree = lookup(tree, level_stats, tuple(levels[:depth]))
    tree = materialize(tree) if max_depth > 1 else tree
    tree = tree.withColumns({"n_0": F.lit(n), "mass_0": F.lit(mass)})
    *ancestor_strengths, leaf_strength = _estimate_prior_strengths(
        tree, max_depth, n, sum_squares or 0.0
    )

    parent_prior = F.lit(global_prior)
    for depth, strength in enumerate(ancestor_strengths, 1):
        child_stats = F.col(f"n_{depth + 1}"), F.col(f"mass_{depth + 1}")
        parent_prior = _leave_one_out_mean(depth, *child_stats, parent_prior, strength)
    lookup_df = tree.select(
        *levels, f"n_{max_depth}", f"mass_{max_depth}", parent_prior.alias("inherited")
    )
    row_stats = belief.isNotNull().cast("int"), F.coalesce(
        belief, F.lit([0.0] * num_classes)
    )
    prior = _leave_one_out_mean(
        max_depth, *row_stats, F.col("inherited"), leaf_strength
    )
    return (
        enrich(df, {tuple(levels): lookup_df}).select(
            *df.columns, prior.alias(output_col)
        ),
        global_prior,
    )


def softmax(log_weights: Column) -> Column:
    """Normalize an array of log weights to probabilities."""
    max_log_weight = F.array_max(log_weights)
    weights = F.transform(log_weights, lambda weight: F.exp(weight - max_log_weight))
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda acc, weight: acc + weight,
        lambda total: F.transform(weights, lambda weight: weight / total),
    )


def _leave_one_out_mean(
    depth: int,
    child_n: Column,
    child_mass: Column,
    parent_prior: Column,
    strength: float,
) -> Column:
    """Return a group's mean belief excluding one child, weighting the prior as `strength` rows."""
    sibling_mass = F.zip_with(
        f"mass_{depth}", child_mass, lambda mass, child: F.abs(mass - child)
    )
    effective_n = F.col(f"n_{depth}") - child_n + strength
    return F.zip_with(
        sibling_mass,
        parent_prior,
        lambda mass, prior: (mass + strength * prior) / effective_n,
    )


def _estimate_prior_strengths(
    tree: DataFrame, max_depth: int, n: int, sum_squares: float
) -> list[float]:
    """Estimate each level's within- to between-group variance ratio by the method of moments."""
    leaf_n, aggregations = F.col(f"n_{max_depth}"), []
    for depth in range(max_depth + 1):
        group_n = F.col(f"n_{depth}")
        parent_n = F.col(f"n_{max(depth - 1, 0)}")
        terms = {
            "groups": leaf_n / group_n,
            "explained": leaf_n
            / group_n
            * _squared_norm(F.col(f"mass_{depth}"))
            / group_n,
            "lopsided": leaf_n / parent_n * group_n,
        }
        totals = [
            F.coalesce(F.sum(term), F.lit(0.0)).alias(key)
            for key, term in terms.items()
        ]
        aggregations.append(F.struct(*totals))
    moments = tree.filter(leaf_n > 0).agg(*aggregations).first()
    strengths, (min_strength, max_strength) = [], STRENGTH_RANGE
    for parent, level in zip(moments, moments[1:]):
        within_var = (sum_squares - level.explained) / max(n - level.groups, 1)
        excess = (
            level.explained
            - parent.explained
            - (level.groups - parent.groups) * within_var
        )
        between_var = excess / max(n - level.lopsided, 1)
        ratio = within_var / between_var if between_var > 1e-12 else max_strength
        strengths.append(min(max(ratio, min_strength), max_strength))
    return strengths


def _elementwise_sum(values: Column, num_classes: int) -> Column:
    return F.array(
        *[F.coalesce(F.sum(values[i]), F.lit(0.0)) for i in range(num_classes)]
    )


def _squared_norm(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value * value)
