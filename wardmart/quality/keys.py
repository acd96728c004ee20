"""Key integrity audits: conflicting master records and repairable orphaned foreign keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardmart.entities import Entity
from wardmart.operators.lookup import lookup
from wardmart.operators.projection import union_all


def dimension_conflicts(masters: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return the ids with conflicting `versions` on one run date, which recency can't resolve.

    `is_newest` flags conflicts on an id's latest run date, where a tiebreaker selected the
    current dimension row.
    """

    def find_conflicts(entity: Entity) -> DataFrame:
        latest_run_date = F.max("run_date").over(Window.partitionBy("key_value"))
        return (
            masters[entity]
            .groupBy(F.col(entity.key).alias("key_value"), "run_date")
            .agg(F.count_distinct(*entity.fields[1:]).alias("versions"))
            .withColumn("is_newest", F.col("run_date") == latest_run_date)
            .filter("versions > 1")
            .select(F.lit(entity.name).alias("entity"), "*")
        )

    return union_all(map(find_conflicts, masters))


def orphan_key_repairs(
    admissions: DataFrame, masters: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return the foreign keys in `admissions` that have no master record, with suggested fixes.

    `suggested_id` is the known id that matches case-insensitively, if there is exactly one.
    """
    foreign_keys = admissions.unpivot(
        [], [entity.key for entity in masters], "column_name", "id"
    )
    master_keys = (
        records.selectExpr(
            f"'{entity.key}' AS column_name", f"{entity.key} AS id", "true AS known"
        )
        for entity, records in masters.items()
    )
    ids = (
        union_all([foreign_keys.withColumn("known", F.lit(False)), *master_keys])
        .groupBy("column_name", "id")
        .agg(F.expr("count_if(NOT known) AS admissions"), F.expr("any(known) AS known"))
        .withColumn("folded", F.lower("id"))
    )
    suggestions = (
        ids.filter("known")
        .groupBy("column_name", "folded")
        .agg(F.expr("IF(count(*) = 1, min(id), NULL) AS suggested_id"))
    )
    return lookup(
        ids.filter("NOT known"), suggestions, ["column_name", "folded"]
    ).selectExpr("column_name", "id AS missing_id", "admissions", "suggested_id")
