"""Checks and audits of the record history in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmart.entities import ADMISSION_IDS, ADMISSIONS, ENTITIES, MASTERS, TREATMENTS
from wardmart.history import History
from wardmart.mart.publish import build_mart, read_star
from wardmart.operators.projection import union_all
from wardmart.quality import checks, consistency, keys, profile, suite, timeliness
from wardmart.quality.suite import GENDERS
from wardmart.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the star schema and run its 22 declared checks."""
    history = History(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build_mart(warehouse, history.staged(), ids=history.ids)
    return suite.quality_report(read_star(warehouse))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ids in the five cleaned tables, before deduplication."""
    history = History(spark, data_dir)
    return union_all(
        checks.check_unique(history.cleaned(entity), entity.key)
        .select(F.lit(entity.name), entity.key, "count")
        .toDF("entity", "key_value", "occurrences")
        for entity in ENTITIES
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with a null key, which cleaning would reject or convert to blank."""
    history = History(spark, data_dir)
    keys_by_entity = {ADMISSIONS: ADMISSION_IDS} | {
        master: [master.key] for master in MASTERS
    }
    return union_all(
        checks.check_not_null(history.raw(entity), *key_cols)
        .select(F.lit(entity.name), "column_name", entity.key, "run_date")
        .toDF("entity", "column_name", "record_id", "run_date")
        for entity, key_cols in keys_by_entity.items()
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions whose patient, doctor, department or treatment has no dimension row."""
    history = History(spark, data_dir)
    known_ids = {m.key: history.cleaned(m).select(m.key).distinct() for m in MASTERS}
    return checks.check_relationships(
        history.admissions, known_ids, history.ids
    ).select("column_name", "missing_id", "admission_id", "admission_date")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genders in the patient dimension that are not accepted values."""
    violations = checks.check_accepted_values(
        History(spark, data_dir).patients, "gender", GENDERS
    )
    return violations.toDF("gender", "patients")


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model rows with a negative length of stay or treatment cost."""
    history = History(spark, data_dir)
    targets = [
        (ADMISSIONS, history.admissions, "length_of_stay"),
        (TREATMENTS, history.treatments, "treatment_cost"),
    ]
    return union_all(
        checks.check_accepted_range(df, column, minimum=0)
        .select(
            F.lit(entity.model), F.lit(column), entity.key, F.col(column).cast("double")
        )
        .toDF("model", "column_name", "record_id", "bad_value")
        for entity, df, column in targets
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the twenty raw fields."""
    history = History(spark, data_dir)
    return profile.profile_columns({entity: history.raw(entity) for entity in ENTITIES})


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning silently defaults, clamps or infers, per rule and month."""
    history = History(spark, data_dir)
    return profile.coercion_audit(
        {entity: history.raw(entity) for entity in profile.COERCED_ENTITIES}
    )


def readmission_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source readmission flag with the computed one, per department."""
    return consistency.readmission_flag_audit(
        History(spark, data_dir).cleaned(ADMISSIONS)
    )


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlapping stays of the same patient, which inflate occupancy."""
    return consistency.overlapping_stays(History(spark, data_dir).stored_stays())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: ids that account for a large share of all admissions."""
    return consistency.find_heavy_hitters(History(spark, data_dir).admissions)


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids with conflicting master records on the same run date."""
    history = History(spark, data_dir)
    return keys.dimension_conflicts(
        {master: history.cleaned(master) for master in MASTERS}
    )


def orphan_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned foreign keys in admissions, with suggested replacement ids."""
    history = History(spark, data_dir)
    masters = {master: history.cleaned(master) for master in MASTERS}
    return keys.orphan_key_repairs(history.admissions, masters)


def nightly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admission records per run date and flag volume anomalies."""
    return timeliness.nightly_volume(History(spark, data_dir).raw(ADMISSIONS))


def admission_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and delay of corrections to each admission field."""
    return timeliness.admission_corrections(History(spark, data_dir).admissions)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from discharge to record arrival, which shows when a month is complete."""
    return timeliness.arrival_lag(History(spark, data_dir).stays)


def late_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often admissions arrive before the master records they reference."""
    history = History(spark, data_dir)
    masters = {master: history.cleaned(master) for master in MASTERS}
    return timeliness.late_dimension_keys(history.admissions, masters, history.ids)


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected admissions were redelivered in valid form and which are still open."""
    history = History(spark, data_dir)
    return timeliness.dead_letter_recovery(
        history.raw(ADMISSIONS), history.newest_run_date()
    )
