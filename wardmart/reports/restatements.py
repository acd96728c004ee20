"""Monthly metrics as of each month end, and their restatements from late-arriving records.

Rebuilding the stays at every cutoff would reprocess the full history once per cutoff. Instead, each
version of a stay emits a +1 delta when it becomes effective and a -1 delta when it is superseded.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardmart.entities import ADMISSION_DATES, ADMISSION_IDS
from wardmart.functions.dates import length_of_stay, truncate_to_month
from wardmart.mart.models import READMISSION_DAYS
from wardmart.operators.latest import latest_per_key

_METRIC_DELTA_COLUMNS = {
    "admissions": "admissions_change",
    "readmissions": "readmissions_change",
    "total_days": "days_change",
}


def report_restatements(admissions: DataFrame, cutoffs: Collection[date]) -> DataFrame:
    """Return each admission month's metrics as of each cutoff, with deltas from the previous one.

    `cutoffs` are the month ends of all months in which records arrived. A month is included at a
    cutoff if it has a stay at that cutoff or had one at the previous cutoff.
    """
    monthly_deltas = (
        _patient_day_deltas(_stay_deltas(admissions))
        .groupBy(
            "as_of_date", truncate_to_month("admission_date").alias("admission_month")
        )
        .agg(*(F.sum(name).alias(name) for name in _METRIC_DELTA_COLUMNS.values()))
        .groupBy("admission_month")
        .agg(
            F.collect_list(
                F.struct("as_of_date", F.struct(*_METRIC_DELTA_COLUMNS.values()))
            ).alias("known")
        )
    )
    cutoff_array = F.lit([day.isoformat() for day in cutoffs]).cast("array<date>")
    delta = F.map_from_entries("known")[F.col("as_of_date")]
    cumulative_window = Window.partitionBy("admission_month").orderBy("as_of_date")
    return (
        monthly_deltas.withColumn("as_of_date", F.explode(cutoff_array))
        .withColumns(
            {name: F.zeroifnull(delta[name]) for name in _METRIC_DELTA_COLUMNS.values()}
        )
        .withColumns(
            {
                metric: F.sum(name).over(cumulative_window)
                for metric, name in _METRIC_DELTA_COLUMNS.items()
            }
        )
        .filter("admissions > 0 OR admissions_change != 0")
        .select(
            "as_of_date",
            "admission_month",
            *_METRIC_DELTA_COLUMNS,
            *_METRIC_DELTA_COLUMNS.values()
        )
    )


def _stay_deltas(admissions: DataFrame) -> DataFrame:
    """Return the net change in stays and bed days per patient, admission date and cutoff."""
    versions = admissions.filter("admission_id != ''").withColumn(
        "since", F.last_day("run_date")
    )
    value_columns = [*ADMISSION_IDS[1:], *ADMISSION_DATES]
    valid_until = F.lead("since").over(
        Window.partitionBy("admission_id").orderBy("since")
    )
    return (
        latest_per_key(versions, ["admission_id", "since"], value_columns)
        .withColumns({"until": valid_until, "days": length_of_stay(*ADMISSION_DATES)})
        .selectExpr("*", "stack(2, since, 1, until, -1) AS (as_of_date, sign)")
        .filter("as_of_date IS NOT NULL")
        .groupBy("patient_id", "admission_date", "as_of_date")
        .agg(F.sum("sign").alias("stays"), F.expr("sum(sign * days) AS days"))
    )


def _patient_day_deltas(stay_deltas: DataFrame) -> DataFrame:
    """Return metric deltas per patient day at each cutoff affecting it or its lookback window.

    Every stay starting on a given day counts as a readmission, except that one is the index
    admission if the patient has no known stay in the previous 30 days.
    """
    patient_window = Window.partitionBy("patient_id").orderBy(
        F.unix_date("admission_date")
    )
    lookback_deltas = F.flatten(
        F.collect_list("own").over(patient_window.rangeBetween(-READMISSION_DAYS, -1))
    )

    def compute_metrics_as_of(cutoff: Column) -> list[Column]:
        def sum_deltas(deltas_column: str, field: str) -> Column:
            effective_deltas = F.filter(
                deltas_column, lambda delta: delta.as_of_date <= cutoff
            )
            return F.aggregate(
                effective_deltas[field], F.lit(0).cast("bigint"), lambda acc, x: acc + x
            )

        stay_count = sum_deltas("own", "stays")
        has_index_admission = (stay_count > 0) & (sum_deltas("recent", "stays") == 0)
        return [
            stay_count,
            stay_count - has_index_admission.cast("bigint"),
            sum_deltas("own", "days"),
        ]

    current_metrics = compute_metrics_as_of(F.col("as_of_date"))
    previous_metrics = compute_metrics_as_of(F.date_sub("as_of_date", 1))
    comparisons = zip(
        _METRIC_DELTA_COLUMNS.values(), current_metrics, previous_metrics, strict=True
    )
    return (
        stay_deltas.groupBy("patient_id", "admission_date")
        .agg(F.collect_list(F.struct("as_of_date", "stays", "days")).alias("own"))
        .withColumn("recent", lookback_deltas)
        .withColumn(
            "as_of_date",
            F.explode(F.array_union("own.as_of_date", "recent.as_of_date")),
        )
        .withColumns(
            {name: current - previous for name, current, previous in comparisons}
        )
    )
