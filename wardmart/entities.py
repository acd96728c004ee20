"""Definitions of the five entities ingested from the hospital's source systems."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Entity:
    """A source entity with its input fields, typed schema and target model."""

    name: str
    model: str
    fields: tuple[str, ...]
    typed_schema: str
    optional: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0]

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(field for field in self.fields if field not in self.optional)

    @property
    def main_file(self) -> str:
        """The file that a nightly load reads for this entity."""
        return f"{self.name}.csv"

    @property
    def raw_table(self) -> str:
        """The Parquet file or directory containing this entity's record history."""
        return f"raw_{self.name}.parquet"

    @property
    def raw_schema(self) -> str:
        """The DDL schema of raw records. Missing fields are null; empty ones are empty strings."""
        return ", ".join(
            [*(f"{field} string" for field in self.fields), "run_date date"]
        )


ADMISSION_IDS = (
    "admission_id",
    "patient_id",
    "doctor_id",
    "department_id",
    "treatment_id",
)
ADMISSION_DATES = ("admission_date", "discharge_date")
STAY_COLUMNS = (*ADMISSION_IDS, *ADMISSION_DATES, "length_of_stay")
FACT_COLUMNS = (*STAY_COLUMNS, "readmission_flag")
STAY_SCHEMA = (
    "admission_id string, patient_id string, doctor_id string, department_id string, "
    "treatment_id string, admission_date date, discharge_date date, length_of_stay bigint"
)

# Fields are listed in file order because CSV columns are mapped by position.
ADMISSIONS = Entity(
    name="admissions",
    model="fact_admissions",
    fields=(*ADMISSION_IDS, *ADMISSION_DATES, "readmission_flag"),
    typed_schema=f"{STAY_SCHEMA}, readmission_flag boolean, run_date date, ingested_at timestamp",
    optional=("readmission_flag",),
)
PATIENTS = Entity(
    name="patients",
    model="dim_patients",
    fields=("patient_id", "age", "gender", "city"),
    typed_schema="patient_id string, age bigint, gender string, city string, run_date date",
)
DOCTORS = Entity(
    name="doctors",
    model="dim_doctors",
    fields=("doctor_id", "name", "specialization"),
    typed_schema="doctor_id string, name string, specialization string, run_date date",
)
DEPARTMENTS = Entity(
    name="departments",
    model="dim_departments",
    fields=("department_id", "department_name"),
    typed_schema="department_id string, department_name string, run_date date",
)
TREATMENTS = Entity(
    name="treatments",
    model="dim_treatments",
    fields=("treatment_id", "treatment_name", "treatment_cost"),
    typed_schema="treatment_id string, treatment_name string, treatment_cost double, run_date date",
)

MASTERS = (PATIENTS, DOCTORS, DEPARTMENTS, TREATMENTS)
ENTITIES = (ADMISSIONS, *MASTERS)
