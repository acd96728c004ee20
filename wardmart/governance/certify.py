"""A certified star schema that passes every declared quality check, with failing rows quarantined."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import (
    accepted,
    rejected,
    require_admission_id,
    screened_once,
    stamp_ingested_at,
)
from wardmart.cleansing.masters import clean_master
from wardmart.entities import (
    ADMISSIONS,
    ENTITIES,
    MASTERS,
    PATIENTS,
    TREATMENTS,
    Entity,
)
from wardmart.mart import models
from wardmart.mart.publish import store_model
from wardmart.operators.lookup import enrich, lookup
from wardmart.operators.projection import union_all
from wardmart.operators.sieve import sieve, split_by_bloom_filters
from wardmart.quality.suite import GENDERS, QualityError, quality_report
from wardmart.session import run_concurrently
from wardmart.sources.scratch import COMPACT_CODEC, materialize, working_folder
from wardmart.sources.tables import Table
from wardmart.sources.warehouse import Warehouse

_VALID_ROW_FILTER = "failed_columns = ''"


@dataclass(frozen=True)
class CertifiedMart:
    """The certified models and quarantine tables under certified/ in a warehouse."""

    warehouse: Warehouse

    @property
    def published(self) -> Warehouse:
        """The warehouse location where certified models are published."""
        return self.warehouse.part("certified")

    @property
    def set_aside(self) -> Table:
        """The dead-letter table for invalid or blank-ID admissions rejected before certification."""
        return replace(self.published.dead_letters, partition_by=None)

    def quarantine(self, entity: Entity) -> Table:
        """Return the model's quarantine table of complete failing rows plus `failed_columns`."""
        schema = (
            entity.typed_schema
            if entity == ADMISSIONS
            else self.published.model(entity).schema
        )
        return self.published.table(
            f"quarantine/{entity.model}", f"{schema}, failed_columns string"
        )

    def rebuild(self, raw: Mapping[Entity, DataFrame]) -> None:
        """Rebuild the certified models and quarantine tables from raw records.

        A stay that references a quarantined patient or treatment is also quarantined, but still
        counts when flagging later readmissions. If the remaining rows fail any check, QualityError
        is raised and no table is modified.
        """
        spark = self.warehouse.spark
        with screened_once(raw[ADMISSIONS]) as screened_df, working_folder(
            spark
        ) as work_dir:
            screened_df = require_admission_id(screened_df)
            valid_df = accepted(screened_df)
            latest_df = models.current_stays(valid_df).drop("first_run_date")
            candidate_dfs = [
                stamp_ingested_at(models.fact_admissions(latest_df, ids=valid_df))
            ]
            candidate_dfs += [
                _validate_dimension(entity, raw[entity]) for entity in MASTERS
            ]
            tasks = (
                partial(materialize, df, work_dir, COMPACT_CODEC)
                for df in candidate_dfs
            )
            stays, *dimensions = run_concurrently(spark, tasks)
            checked_dfs = dict(zip(MASTERS, dimensions, strict=True))
            checked_dfs[ADMISSIONS] = _validate_stays(stays, checked_dfs, work_dir)
            star = models.Star(
                *(checked_dfs[entity].filter(_VALID_ROW_FILTER) for entity in ENTITIES)
            )
            results = quality_report(star).collect()
            if not all(check.passed for check in results):
                raise QualityError(results)
            write_tasks = [partial(self.set_aside.replace, rejected(screened_df))]
            for entity, df in checked_dfs.items():
                invalid_df = df.filter(f"NOT {_VALID_ROW_FILTER}")
                write_tasks.append(partial(self.quarantine(entity).replace, invalid_df))
                write_tasks.append(
                    partial(store_model, self.published, entity, star.model(entity))
                )
            run_concurrently(spark, write_tasks)

    def outcomes(self) -> DataFrame:
        """Return the certification outcome of every published or quarantined row."""

        def get_entity_outcomes(entity: Entity) -> DataFrame:
            dfs = [self.published.model(entity).read(), self.quarantine(entity).read()]
            flag_expr = "readmission_flag" if entity == ADMISSIONS else "boolean(NULL)"
            return union_all(dfs).selectExpr(
                f"'{entity.model}' AS model",
                f"{entity.key} AS record_id",
                "failed_columns IS NULL AS published",
                "coalesce(failed_columns, '') AS failed_columns",
                f"{flag_expr} AS readmission_flag",
            )

        return union_all(map(get_entity_outcomes, ENTITIES))


def _with_failed_columns(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    failed_names = [
        F.when(failure_conditions[column], column)
        for column in sorted(failure_conditions)
    ]
    return df.select("*", F.concat_ws(",", *failed_names).alias("failed_columns"))


def _validate_dimension(entity: Entity, raw: DataFrame) -> DataFrame:
    failure_conditions = {
        PATIENTS: {"gender": ~F.col("gender").isin(*GENDERS)},
        TREATMENTS: {"treatment_cost": F.col("treatment_cost") < 0},
    }
    dimension_df = models.dimension(entity, clean_master(entity, raw))
    return _with_failed_columns(dimension_df, failure_conditions.get(entity, {}))


def _validate_stays(
    stays: DataFrame, dimensions: Mapping[Entity, DataFrame], work_dir: str
) -> DataFrame:
    """Check each stay's foreign keys against the valid dimension rows.

    Bloom filters built from the distinct orphan keys let most stays skip the dimension joins.
    """
    valid_keys = {
        entity.key: df.filter(_VALID_ROW_FILTER).selectExpr(
            entity.key, f"true AS has_{entity.key}"
        )
        for entity, df in dimensions.items()
    }

    def build_orphan_filter(key: str) -> DataFrame:
        keys_df = lookup(stays.select(key).distinct(), valid_keys[key], key)
        return sieve(keys_df.filter(F.isnull(f"has_{key}")), key, work_dir)

    bloom_filters = run_concurrently(
        stays.sparkSession, (partial(build_orphan_filter, key) for key in valid_keys)
    )
    candidate_df, valid_df = split_by_bloom_filters(
        stays, dict(zip(valid_keys, bloom_filters, strict=True))
    )
    is_orphan = {key: F.isnull(f"has_{key}") for key in valid_keys}
    checked_df = materialize(
        _with_failed_columns(enrich(candidate_df, valid_keys), is_orphan),
        work_dir,
        COMPACT_CODEC,
    )
    return union_all([checked_df, _with_failed_columns(valid_df, {})])
