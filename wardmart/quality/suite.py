"""Data quality suite for the star schema, run as a single job."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardmart.entities import (
    ADMISSIONS,
    ENTITIES,
    MASTERS,
    PATIENTS,
    TREATMENTS,
    Entity,
)
from wardmart.mart.models import Star
from wardmart.mart.publish import read_star
from wardmart.operators.projection import union_all
from wardmart.quality.checks import outside
from wardmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Accepted gender values after cleaning.
GENDERS = ("Male", "Female", "Other", "Unknown")

REPORT_SCHEMA = "model string, column_name string, check_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    """A data quality check on one model column.

    `failures` builds an expression for the failure count of one distinct `value` of the column.
    It can reference `rows` (the value's row count) and `in_parent` (whether the parent has it).
    """

    entity: Entity
    column: str
    name: str
    failures: Callable[[], Column]
    parent: Entity | None = None


def unique(entity: Entity, column: str) -> Check:
    """Build a check that counts one failure per duplicated value."""
    return Check(
        entity, column, "unique", lambda: F.expr("int(value IS NOT NULL AND rows > 1)")
    )


def not_null(entity: Entity, column: str) -> Check:
    """Build a check that counts one failure per row where `column` is null."""
    return Check(
        entity, column, "not_null", lambda: F.expr("IF(value IS NULL, rows, 0)")
    )


def relationship(entity: Entity, parent: Entity) -> Check:
    """Build a check that counts one failure per row whose foreign key is missing from `parent`."""
    orphan_count = "IF(value IS NULL OR in_parent, 0, rows)"
    return Check(
        entity, parent.key, "relationships", lambda: F.expr(orphan_count), parent
    )


def accepted_values(entity: Entity, column: str, values: Sequence[str]) -> Check:
    """Build a check that counts one failure per distinct value not in `values`."""

    def count_failures() -> Column:
        return F.when(~F.col("value").isin(*values), F.least("rows", F.lit(1)))

    return Check(entity, column, "accepted_values", count_failures)


def accepted_range(
    entity: Entity,
    column: str,
    minimum: float | None = None,
    maximum: float | None = None,
) -> Check:
    """Build a check that counts one failure per row outside the inclusive bounds."""

    def count_failures() -> Column:
        return F.when(
            outside(F.col("value").try_cast("double"), minimum, maximum), F.col("rows")
        )

    return Check(entity, column, "accepted_range", count_failures)


STAR_CHECKS = (
    *(unique(entity, entity.key) for entity in ENTITIES),
    *(not_null(entity, entity.key) for entity in ENTITIES),
    *(not_null(ADMISSIONS, master.key) for master in MASTERS),
    not_null(ADMISSIONS, "length_of_stay"),
    *(relationship(ADMISSIONS, master) for master in MASTERS),
    accepted_values(PATIENTS, "gender", GENDERS),
    accepted_range(ADMISSIONS, "length_of_stay", minimum=0),
    accepted_range(TREATMENTS, "treatment_cost", minimum=0),
)


class QualityError(ValueError):
    """Raised when any check fails. `results` holds the results of all checks."""

    def __init__(self, results: list[Row]):
        super().__init__(
            f"{sum(not row.passed for row in results)} quality checks failed"
        )
        self.results = results


def quality_report(star: Star, checks: Sequence[Check] = STAR_CHECKS) -> DataFrame:
    """Return one row per check with its failure count.

    Each model is scanned once to compute value counts for the checked columns. Every check is a
    sum over those counts, so the whole suite needs a single large shuffle and no joins.
    """
    targets = list(dict.fromkeys((check.entity, check.column) for check in checks))
    stack_args = {entity: [] for entity in ENTITIES}
    for index, (entity, column) in enumerate(targets):
        stack_args[entity].append(f"{index}, string({column}), false")
    for check in checks:
        if check.parent:
            index = targets.index((check.entity, check.column))
            stack_args[check.parent].append(
                f"{index}, string({check.parent.key}), true"
            )
    value_counts = (
        union_all(
            star.model(entity).selectExpr(
                f"stack({len(args)}, {', '.join(args)}) AS (subject, value, is_parent)"
            )
            for entity, args in stack_args.items()
            if args
        )
        .groupBy("subject", "value")
        .agg(
            F.expr("count_if(NOT is_parent) AS rows"),
            F.expr("any(is_parent) AS in_parent"),
        )
    )

    def build_result_struct(check: Check) -> Column:
        is_target = F.expr(f"subject = {targets.index((check.entity, check.column))}")
        failures = F.zeroifnull(F.sum(F.when(is_target, check.failures())))
        return F.struct(
            F.lit(check.entity.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            failures.alias("failures"),
        )

    return (
        value_counts.agg(F.array(*map(build_result_struct, checks)).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("passed", F.expr("failures = 0"))
    )


def run_checks(
    warehouse: Warehouse, checks: Sequence[Check] = STAR_CHECKS
) -> list[Row]:
    """Run all checks on the stored mart and log those that fail. No table is changed."""
    results = quality_report(read_star(warehouse), checks).collect()
    for model, column, check, failures, passed in results:
        if not passed:
            log.warning(
                "%s.%s fails the %s check %d times", model, column, check, failures
            )
    return results


def verify_mart(
    warehouse: Warehouse, checks: Sequence[Check] = STAR_CHECKS
) -> list[Row]:
    """Like `run_checks`, but raise QualityError at the end if any check failed."""
    results = run_checks(warehouse, checks)
    if not all(row.passed for row in results):
        raise QualityError(results)
    return results
