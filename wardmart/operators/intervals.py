"""Sweep-line counts of active date intervals, without exploding intervals into days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardmart.operators.lookup import enrich


def daily_interval_counts(
    intervals: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Count the intervals [start, end) `opened` and `closed` per key and `day`.

    Empty and reversed intervals are dropped. The result has at most one row per key and calendar
    day, so windows over it are bounded regardless of skew. Supports streaming DataFrames.
    """
    return (
        intervals.filter(f"{start} < {end}")
        .selectExpr(key, f"stack(2, {start}, true, {end}, false) AS (day, opens)")
        .groupBy(key, "day")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )


def running_load(daily_counts: DataFrame, key: str) -> DataFrame:
    """Add running totals to the output of `daily_interval_counts`.

    `load` is the number of intervals active from `day` until `next_day`.
    """
    day_window = Window.partitionBy(key).orderBy("day")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_counts.withColumns(
        {
            "opened_so_far": F.sum("opened").over(running_window),
            "closed_so_far": F.sum("closed").over(running_window),
            "next_day": F.lead("day").over(day_window),
        }
    ).withColumn("load", F.expr("opened_so_far - closed_so_far"))


def load_spans(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Return the date ranges [day, next_day) in which a key has a constant, positive `load`."""
    loads = running_load(daily_interval_counts(intervals, key, start, end), key)
    return loads.filter("load > 0").select(key, "day", "next_day", "load")


def count_overlaps(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Return the intervals that overlap others with the same key, with their `overlap_count`.

    Avoids a pairwise self-join: an interval's count is the number of intervals opened before its
    end, minus those closed on or before its start, minus one for itself.
    """
    totals = (
        running_load(daily_interval_counts(intervals, key, start, end), key)
        .withColumn("peak", F.max("load").over(Window.partitionBy(key)))
        .filter("peak > 1")
    )
    at_start = totals.selectExpr(key, f"day AS {start}", "closed_so_far")
    at_end = totals.selectExpr(
        key, f"day AS {end}", "opened_so_far - opened AS opened_before"
    )
    valid_intervals = intervals.filter(f"{start} < {end}")
    return (
        enrich(valid_intervals, {(key, start): at_start, (key, end): at_end}, "inner")
        .selectExpr(
            *intervals.columns, "opened_before - closed_so_far - 1 AS overlap_count"
        )
        .filter("overlap_count > 0")
    )
