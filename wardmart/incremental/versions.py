"""SCD Type 2 patient dimension, which keeps the history that the Type 1 dimension overwrites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardmart.entities import PATIENTS
from wardmart.operators.latest import nightly_versions
from wardmart.sources.tables import Table
from wardmart.sources.warehouse import Warehouse


def get_history_table(warehouse: Warehouse) -> Table:
    """Return the table that `patient_history` is published to."""
    return warehouse.table(
        "mart/patient_history",
        "patient_id string, version_number bigint, age bigint, gender string, city string, "
        "valid_from date, valid_to date, is_current boolean",
    )


def patient_history(patients_df: DataFrame) -> DataFrame:
    """Return every version of each patient, valid from its first run date until the next version's.

    A resent record with no changes does not create a version. The input is reduced to one row
    per patient and run date before the window functions run.
    """
    tracked_columns = PATIENTS.fields[1:]
    patient_window = Window.partitionBy("patient_id").orderBy("run_date")
    attributes = F.struct(*tracked_columns)
    return (
        nightly_versions(patients_df, "patient_id", tracked_columns)
        .withColumn(
            "unchanged", attributes.eqNullSafe(F.lag(attributes).over(patient_window))
        )
        .filter("NOT unchanged")
        .select(
            "patient_id",
            F.row_number().over(patient_window).cast("bigint").alias("version_number"),
            *tracked_columns,
            F.col("run_date").alias("valid_from"),
            F.lead("run_date").over(patient_window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )
