"""Raw column profiling and an audit of the values that cleaning silently coerces."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import validate_admissions
from wardmart.entities import ADMISSIONS, DOCTORS, PATIENTS, TREATMENTS, Entity
from wardmart.functions.dates import is_ambiguous, truncate_to_month
from wardmart.functions.numbers import parse_decimal, parse_integer
from wardmart.functions.text import isin_ignore_case, strip
from wardmart.operators.projection import union_all
from wardmart.sources.scratch import materialize_in_small_tasks, create_local_relation

# The entities with a cleaning rule that replaces a value.
COERCED_ENTITIES = (ADMISSIONS, PATIENTS, DOCTORS, TREATMENTS)


def profile_columns(raw: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return one row per field with its null, blank and padded counts, max length and top value.

    Distinct counts and top values are exact and are computed on stripped, non-blank text.
    """
    fields = [(entity.name, field) for entity in raw for field in entity.fields]

    def unpivot_fields(entity: Entity) -> DataFrame:
        pairs = ", ".join(
            f"{fields.index((entity.name, name))}, {name}" for name in entity.fields
        )
        return raw[entity].selectExpr(
            f"stack({len(entity.fields)}, {pairs}) AS (field, text)"
        )

    profiles = (
        union_all(map(unpivot_fields, raw))
        .withColumn("value", strip("text"))
        .groupBy("field", "value")
        .agg(
            F.count("*").alias("rows"),
            F.expr("count_if(octet_length(text) > octet_length(value)) AS padded"),
            F.max(F.length("text")).alias("longest"),
        )
        .groupBy("field")
        .agg(
            F.sum("rows").alias("row_count"),
            F.expr("sum(rows) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("sum(rows) FILTER (WHERE value = '') AS blank_count"),
            F.expr("sum(padded) FILTER (WHERE value != '') AS padded_count"),
            # Including a collect_set aggregate lets Spark compute `top` without a full sort.
            F.array_max(F.collect_set("longest")).cast("bigint").alias("max_length"),
            F.expr("count_if(value != '') AS distinct_count"),
            F.expr("min(IF(value != '', struct(-rows AS rarity, value), NULL)) AS top"),
        )
        .withColumns(
            {"top_value": F.col("top.value"), "top_count": -F.col("top.rarity")}
        )
    )
    field_names = create_local_relation(
        profiles.sparkSession,
        [(index, *field) for index, field in enumerate(fields)],
        "field int, entity string, column_name string",
    )
    count_cols = [name for name in profiles.columns if name.endswith("_count")]
    materialized = materialize_in_small_tasks(profiles)
    return (
        field_names.join(materialized, "field", "left")
        .fillna(0, count_cols)
        .drop("field", "top")
    )


def coercion_audit(raw: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count the rows where cleaning defaulted, clamped or inferred a value, per rule and month."""
    either_ambiguous = is_ambiguous(F.col("admitted_text")) | is_ambiguous(
        F.col("discharged_text")
    )
    rule_matches = [
        _explode_matched_rules(
            validate_admissions(raw[ADMISSIONS]).filter("reject_reason IS NULL"),
            stay_floored=F.col("discharged") < F.col("admitted"),
            date_ambiguous=either_ambiguous,
            flag_unrecognized=~isin_ignore_case("readmission_flag", "true", "false"),
        ),
        _explode_matched_rules(
            raw[PATIENTS],
            age_zeroed=parse_integer("age").isNull(),
            gender_defaulted=F.isnull("gender"),
            city_defaulted=F.isnull("city"),
        ),
        _explode_matched_rules(
            raw[DOCTORS], specialization_defaulted=F.isnull("specialization")
        ),
        _explode_matched_rules(
            raw[TREATMENTS], cost_zeroed=parse_decimal("treatment_cost").isNull()
        ),
    ]
    return (
        union_all(rule_matches)
        .groupBy("rule_name", truncate_to_month("run_date").alias("run_month"))
        .agg(F.count("*").alias("affected_rows"))
    )


def _explode_matched_rules(df: DataFrame, **rules: Column) -> DataFrame:
    names = F.array(*(F.when(condition, name) for name, condition in rules.items()))
    return df.select(F.explode(names).alias("rule_name"), "run_date").dropna(
        subset="rule_name"
    )
