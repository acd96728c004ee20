"""A research extract of stays, with pseudonymized patients and rare quasi-identifiers suppressed."""

import logging
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart.operators.lookup import enrich, lookup
from wardmart.sources.scratch import materialize, working_folder
from wardmart.sources.tables import Table
from wardmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MIN_GROUP_SIZE = 5
# Columns that could re-identify a patient. They are suppressed in order from last to first.
QUASI_IDENTIFIERS = ("age_band", "gender", "city")


def research_extract(warehouse: Warehouse) -> Table:
    """Return the extract table, which omits exact dates and patient, admission and doctor IDs."""
    return warehouse.table(
        "research_extract",
        "patient_key string, admission_year bigint, age_band string, gender string, city string, "
        "department_id string, treatment_id string, length_of_stay bigint",
    )


def publish_research_extract(
    warehouse: Warehouse,
    stays: DataFrame,
    patients: DataFrame,
    treatments: DataFrame,
    secret: bytes,
    smallest_group: int = MIN_GROUP_SIZE,
) -> int:
    """Overwrite the `research_extract` table and return the number of excluded stays.

    A stay is excluded if its patient is unknown or fits no group of at least `smallest_group`
    patients. Treatment IDs missing from `treatments` are set to null, since some are free text.
    """
    patient_key = pseudonymize(F.col("patient_id"), secret)
    known_treatments_df = treatments.selectExpr(
        "treatment_id", "treatment_id AS listed"
    )
    table = research_extract(warehouse)
    with working_folder(warehouse.spark) as work_dir:
        stays = materialize(stays, work_dir)
        admitted_ids_df = (
            stays.filter("patient_id != ''").select("patient_id").distinct()
        )
        cohort_df = materialize(
            patients.join(admitted_ids_df, "patient_id").select(
                "patient_id", *QUASI_IDENTIFIERS
            ),
            work_dir,
        )
        eligible_df = enrich(
            cohort_df,
            {
                QUASI_IDENTIFIERS: _generalize_quasi_identifiers(
                    cohort_df, smallest_group, work_dir
                )
            },
            "inner",
        )
        generalized_cols = [
            F.get("shown", i).alias(column)
            for i, column in enumerate(QUASI_IDENTIFIERS)
        ]
        generalized_df = eligible_df.select(
            "patient_id", patient_key.alias("patient_key"), *generalized_cols
        )
        extract_df = enrich(stays, {"patient_id": generalized_df}, "inner")
        extract_df = enrich(
            extract_df, {"treatment_id": known_treatments_df}, sample_from=stays
        )
        year = F.year("admission_date").cast("bigint")
        table.replace(
            extract_df.withColumns(
                {"admission_year": year, "treatment_id": F.col("listed")}
            )
        )
        excluded_count = stays.count() - table.read().count()
    log.info("%d stays were left out of the research extract", excluded_count)
    return excluded_count


def pseudonymize(value: Column, secret: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of the value.

    The key is exposed in query plans, so keep Spark event logs private.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret.")
    key = (sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, value.cast("binary")), 256))
        ),
        256,
    )


def _generalize_quasi_identifiers(
    cohort_df: DataFrame, smallest_group: int, work_dir: str
) -> DataFrame:
    """Map each publishable quasi-identifier combination to its k-anonymous prefix, `shown`."""
    pending_df = cohort_df.groupBy(*QUASI_IDENTIFIERS).agg(
        F.count("*").alias("patients")
    )
    result_df = None
    for prefix_length in reversed(range(len(QUASI_IDENTIFIERS) + 1)):
        generalized_df = pending_df.withColumn(
            "shown", F.slice(F.array(*QUASI_IDENTIFIERS), 1, prefix_length)
        )
        groups_df = generalized_df.groupBy("shown").agg(
            (F.sum("patients") >= smallest_group).alias("enough")
        )
        checked_df = materialize(lookup(generalized_df, groups_df, "shown"), work_dir)
        eligible_df = checked_df.filter("enough").select(*QUASI_IDENTIFIERS, "shown")
        result_df = result_df.union(eligible_df) if result_df else eligible_df
        pending_df = checked_df.filter("NOT enough").select(
            *QUASI_IDENTIFIERS, "patients"
        )
    return result_df
