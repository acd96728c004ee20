"""Timeliness metrics for late-arriving admissions, corrections and master records."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import validate_admissions
from wardmart.entities import ADMISSION_DATES, ADMISSION_IDS, Entity
from wardmart.functions.dates import days_between, truncate_to_month
from wardmart.functions.text import strip
from wardmart.operators.latest import nightly_versions
from wardmart.operators.lookup import enrich
from wardmart.operators.percentiles import cumulative_counts, percentile

LAG_LIMITS = (1, 7, 30)

# Each run date's volume is compared with the same weekday over this many preceding weeks.
BASELINE_WEEKS = 8
# Alert if it deviates by more than both this many Poisson standard deviations and this fraction.
ALERT_DEVIATIONS = 4
ALERT_FRACTION = 0.25


def arrival_lag(stays: DataFrame) -> DataFrame:
    """Summarize the lag in days from discharge to a stay's first run date, per discharge month."""
    histogram = stays.groupBy(
        truncate_to_month("discharge_date").alias("discharge_month"),
        days_between("discharge_date", "first_run_date").alias("lag"),
    ).count()

    def count_stays_if(condition: str) -> Column:
        return F.expr(f"sum(IF({condition}, count, 0))")

    return (
        cumulative_counts(histogram, ["discharge_month"], "lag")
        .groupBy("discharge_month")
        .agg(
            F.sum("count").alias("stays"),
            count_stays_if("lag < 0").alias("early"),
            *(
                count_stays_if(f"lag BETWEEN 0 AND {n}").alias(f"within_{n}")
                for n in LAG_LIMITS
            ),
            percentile("lag", 50).alias("median_lag"),
            percentile("lag", 95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def nightly_volume(raw_records: DataFrame) -> DataFrame:
    """Compare each run date's row count with the recent same-weekday median and set `alert`.

    Row-level checks can't detect a truncated, duplicated or missing drop, so dates with no
    records are included too. The windows operate on only one row per run date.
    """
    next_run_date = F.lead("run_date").over(Window.orderBy("run_date"))
    weekday_window = Window.partitionBy(F.weekday("run_date")).orderBy("run_date")
    baseline_window = weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    median = (
        "(get(seen, int((size(seen) - 1) / 2)) + get(seen, int(size(seen) / 2))) / 2"
    )
    baseline = F.col("usual_rows")
    tolerance = F.greatest(
        ALERT_DEVIATIONS * F.sqrt(baseline + 1), ALERT_FRACTION * baseline
    )
    return (
        raw_records.groupBy("run_date")
        .count()
        .withColumn(
            "nights", F.coalesce(F.datediff(next_run_date, "run_date"), F.lit(1))
        )
        .selectExpr("*", "explode(sequence(0, nights - 1)) AS later")
        .selectExpr(
            "date_add(run_date, later) AS run_date",
            "IF(later = 0, count, 0) AS rows_read",
        )
        .withColumn(
            "seen", F.sort_array(F.collect_list("rows_read").over(baseline_window))
        )
        .selectExpr("run_date", "rows_read", f"{median} AS usual_rows")
        .withColumn(
            "alert", (F.abs(F.col("rows_read") - baseline) > tolerance).eqNullSafe(True)
        )
    )


def admission_corrections(admissions: DataFrame) -> DataFrame:
    """Summarize the count and delay of admission corrections in later runs, per field and month."""
    fields = [*ADMISSION_IDS[1:], *ADMISSION_DATES]
    version_window = Window.partitionBy("admission_id").orderBy("run_date")
    changed_fields = [
        F.when(F.col(name) != F.col(f"before.{name}"), name) for name in fields
    ]
    delay = days_between("before.run_date", "run_date")
    return (
        nightly_versions(
            admissions.filter("admission_id != ''"), "admission_id", fields
        )
        .withColumn("before", F.lag(F.struct("run_date", *fields)).over(version_window))
        .withColumn("column_name", F.explode(F.array(*changed_fields)))
        .filter("column_name IS NOT NULL")
        .groupBy("column_name", truncate_to_month("run_date").alias("run_month"))
        .agg(
            F.count_distinct("admission_id").alias("admissions"),
            F.count("*").alias("corrections"),
            F.avg(delay).alias("avg_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def late_dimension_keys(
    admissions: DataFrame,
    masters: Mapping[Entity, DataFrame],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Count admissions whose master record arrived on time, late or never, per key and month."""
    first_seen = {
        entity.key: records.groupBy(entity.key).agg(
            F.min("run_date").alias(f"{entity.key}_sent")
        )
        for entity, records in masters.items()
    }
    delays = ", ".join(
        f"'{key}', bigint(datediff({key}_sent, run_date))" for key in first_seen
    )
    return (
        enrich(admissions, first_seen, sample_from=sample_from)
        .withColumn("run_month", truncate_to_month("run_date"))
        .selectExpr(
            "run_month", f"stack({len(masters)}, {delays}) AS (column_name, wait)"
        )
        .groupBy("column_name", "run_month")
        .agg(
            F.count("*").alias("admissions"),
            F.expr("count_if(wait <= 0) AS on_time"),
            F.expr("count_if(wait > 0) AS late"),
            F.expr("count_if(wait IS NULL) AS unmatched"),
            F.expr("max(wait) FILTER (WHERE wait > 0) AS max_wait_days"),
        )
    )


def dead_letter_recovery(raw_admissions: DataFrame, as_of: date) -> DataFrame:
    """Report whether each rejected admission id was recovered, loaded earlier or is still open."""
    rejected_on = "IF(reject_reason IS NULL, NULL, run_date)"
    end_date = F.when(F.col("status") == "open", F.lit(as_of)).otherwise(
        F.col("recovered_on")
    )
    return (
        validate_admissions(raw_admissions)
        .withColumn("admission_id", strip("admission_id"))
        .filter("admission_id != ''")
        .groupBy("admission_id")
        .agg(
            F.count("reject_reason").alias("rejects"),
            F.expr(f"min({rejected_on}) AS first_rejected"),
            F.expr(f"max({rejected_on}) AS last_rejected"),
            # The set is bounded at one entry per run date, however many duplicates the id has.
            F.expr(
                "collect_set(IF(reject_reason IS NULL, run_date, NULL)) AS loaded_on"
            ),
        )
        .filter("rejects > 0")
        .selectExpr(
            "*",
            "array_min(filter(loaded_on, d -> d >= first_rejected)) AS recovered_on",
        )
        .withColumn(
            "status",
            F.when(F.isnotnull("recovered_on"), "recovered")
            .when(F.size("loaded_on") > 0, "loaded_earlier")
            .otherwise("open"),
        )
        .withColumn("days_open", days_between("first_rejected", end_date))
        .drop("loaded_on")
    )
