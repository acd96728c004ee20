"""Star schema fact and dimension models, derived from cleaned records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart.entities import (
    ADMISSION_DATES,
    ADMISSION_IDS,
    ADMISSIONS,
    DEPARTMENTS,
    DOCTORS,
    FACT_COLUMNS,
    MASTERS,
    PATIENTS,
    STAY_COLUMNS,
    TREATMENTS,
    Entity,
)
from wardmart.functions.dates import length_of_stay
from wardmart.functions.numbers import bucketize
from wardmart.operators.latest import latest_per_key
from wardmart.operators.lookup import enrich
from wardmart.operators.recurrence import flag_recurrences

READMISSION_DAYS = 30

# A patient's stays are ordered by admission_date, with ties broken by these columns.
STAY_TIEBREAKERS = (
    "admission_id",
    "discharge_date",
    "doctor_id",
    "department_id",
    "treatment_id",
)

# Band labels mapped to exclusive upper bounds, followed by the open-ended top band.
AGE_BANDS = {"Paediatric": 18, "Young Adult": 40, "Middle-Aged": 60}
TOP_AGE_BAND = "Senior"
COST_BANDS = {"Low": 5_000, "Medium": 20_000, "High": 50_000}
TOP_COST_BAND = "Critical"

# Band label shown in reports when an id has no match in the dimension.
UNMATCHED = "Unmatched"


def age_band(age: Column) -> Column:
    """Bucket ages into bands with exclusive upper bounds, so 18 is Young Adult.

    Negative ages and unparseable ages (cleaned to 0) are Paediatric.
    """
    return bucketize(age, AGE_BANDS, TOP_AGE_BAND)


def cost_band(cost: Column) -> Column:
    """Bucket costs into bands with exclusive upper bounds, so 50,000 is Critical.

    Negative costs and unparseable costs (cleaned to 0) are Low.
    """
    return bucketize(cost, COST_BANDS, TOP_COST_BAND)


def fact_admissions(
    admissions: DataFrame,
    ties: Sequence[str] = STAY_TIEBREAKERS,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Recompute the source's manually entered `readmission_flag`, keeping every row.

    An admission is a readmission if the patient's previous admission was at most 30 days
    earlier. The gap is measured between admission dates, and same-day admissions count.
    `ties` only orders a patient's same-day rows. Throughout this module, `ids` is an optional
    DataFrame with a similar id distribution that is cheaper to sample for hot keys.
    """
    return flag_recurrences(
        admissions,
        "patient_id",
        "admission_date",
        ties,
        READMISSION_DAYS,
        "readmission_flag",
        ids,
    )


def dimension(entity: Entity, records: DataFrame) -> DataFrame:
    """Return the latest cleaned record per id, with a band column if the entity has one."""
    latest = latest_per_key(records, [entity.key], entity.fields[1:]).select(
        *entity.fields
    )
    return with_band(entity, latest)


def with_band(entity: Entity, records: DataFrame) -> DataFrame:
    """Add the entity's band column, if it has one."""
    if entity == PATIENTS:
        return records.withColumn("age_band", age_band(F.col("age")))
    if entity == TREATMENTS:
        return records.withColumn("cost_band", cost_band(F.col("treatment_cost")))
    return records


def patient_ages(patients: DataFrame) -> DataFrame:
    """Derive only the patient dimension's `age` and `age_band` from cleaned patient records.

    Age is the first tie-breaker, so it can be resolved without cleaning or shuffling names.
    """
    latest = latest_per_key(patients, ["patient_id"], ["age"])
    return latest.select("patient_id", "age", age_band(F.col("age")).alias("age_band"))


def current_stays(admissions: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Deduplicate admissions to their latest version; the fact table keeps re-sent records.

    Rows with a blank `admission_id` can't be deduplicated and are dropped. `extra_aggs` are
    additional aggregates over all versions of an admission.
    """
    admissions_with_id = admissions.filter("admission_id != ''")
    value_cols = [*ADMISSION_IDS[1:], *ADMISSION_DATES]
    return (
        latest_per_key(admissions_with_id, ["admission_id"], value_cols, **extra_aggs)
        .withColumn("length_of_stay", length_of_stay(*ADMISSION_DATES))
        .select(*STAY_COLUMNS, "run_date", "first_run_date", *extra_aggs)
    )


def with_age_band(
    df: DataFrame, patients: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Add the patient's `age_band`, defaulting to "Unmatched" for unknown patients."""
    bands = patients.select("patient_id", "age_band")
    return enrich(df, {"patient_id": bands}, sample_from=ids).fillna(
        {"age_band": UNMATCHED}
    )


def with_cost(
    df: DataFrame, treatments: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Add `treatment_cost` and `cost_band`, using 0 and "Unmatched" for unknown treatments."""
    costs = treatments.select("treatment_id", "treatment_cost", "cost_band")
    defaults = {"treatment_cost": 0.0, "cost_band": UNMATCHED}
    return enrich(df, {"treatment_id": costs}, sample_from=ids).fillna(defaults)


@dataclass(frozen=True)
class Star:
    """The fact table and its four dimensions, either computed or read from storage."""

    fact: DataFrame
    patients: DataFrame
    doctors: DataFrame
    departments: DataFrame
    treatments: DataFrame

    @classmethod
    def from_cleaned(
        cls, cleaned: Mapping[Entity, DataFrame], ids: DataFrame | None = None
    ) -> "Star":
        """Derive the models from the five cleaned tables."""
        fact = fact_admissions(
            cleaned[ADMISSIONS], [*STAY_TIEBREAKERS, "run_date"], ids
        )
        return cls(fact, *(dimension(entity, cleaned[entity]) for entity in MASTERS))

    def model(self, entity: Entity) -> DataFrame:
        return self.fact if entity == ADMISSIONS else getattr(self, entity.name)

    def wide(self, *extra_cols: str) -> DataFrame:
        """Denormalize the fact table by left joining its four dimensions (null if unmatched)."""
        # Of the two large dimensions, join the larger second to avoid reshuffling its columns.
        join_order = (DOCTORS, PATIENTS, DEPARTMENTS, TREATMENTS)
        joined = enrich(
            self.fact, {entity.key: self.model(entity) for entity in join_order}
        )
        return joined.withColumnRenamed("name", "doctor_name").select(
            *FACT_COLUMNS,
            *("age", "gender", "city", "age_band"),
            *("doctor_name", "specialization", "department_name"),
            *("treatment_name", "treatment_cost", "cost_band"),
            *extra_cols,
        )
