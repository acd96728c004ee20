"""Pre-aggregated tables that serve dashboards without scanning the fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardmart.functions.dates import truncate_to_month
from wardmart.mart.models import UNMATCHED, with_cost
from wardmart.reports.occupancy import monthly_bed_days
from wardmart.sources.scratch import materialize_in_small_tasks

# 2**14 registers take at most 16 kB and give a standard error of 0.8 percent.
SKETCH_PRECISION = 14

# Slicers (cube dimensions) whose value can vary across one patient's admissions.
_VARYING_SLICERS = ("admission_year", "department_id", "cost_band")


def dashboard_cube(
    fact: DataFrame, patients: DataFrame, treatments: DataFrame
) -> DataFrame:
    """Build a cube of totals by year, department, age band and cost band; null means all.

    An exact distinct count under `cube` would shuffle every fact row sixteen times. Instead, the
    facts are pre-aggregated to one row per patient and cell, and for each grouping set one row
    per patient and group is flagged. The flags are additive, so only cell totals need cubing.
    Even a skewed placeholder patient ends up with no more rows than the result. Flagging buffers
    a task's rows once per sort order, so the task count scales with the size of the fact table.
    """
    flags = _first_patient_row_flags()
    flag_cols = {
        grouping_set: f"patients_{index}" for index, grouping_set in enumerate(flags)
    }
    totals = [
        F.sum(t).alias(t)
        for t in ("admissions", "readmissions", "total_days", "total_cost")
    ]
    cells = (
        with_cost(fact, treatments)
        .withColumn("admission_year", F.year("admission_date").cast("bigint"))
        .groupBy("patient_id", *_VARYING_SLICERS)
        .agg(
            F.count("*").alias("admissions"),
            F.count_if("readmission_flag").alias("readmissions"),
            F.sum("length_of_stay").alias("total_days"),
            F.sum("treatment_cost").alias("total_cost"),
        )
        .join(patients.select("patient_id", "age_band"), "patient_id", "left")
        .fillna({"age_band": UNMATCHED})
        .withColumns(
            {flag_cols[grouping_set]: flag for grouping_set, flag in flags.items()}
        )
        .groupBy(*_VARYING_SLICERS, "age_band")
        .agg(*totals, *(F.count_if(name).alias(name) for name in flag_cols.values()))
    )

    def is_grouped_by(keys: tuple[str, ...]) -> Column:
        return F.expr(
            " AND ".join(
                f"grouping({s}) = {int(s not in keys)}" for s in _VARYING_SLICERS
            )
        )

    patient_count = F.coalesce(
        *(F.when(is_grouped_by(keys), F.sum(c)) for keys, c in flag_cols.items())
    )
    materialized = materialize_in_small_tasks(cells)
    return materialized.cube(
        "admission_year", "department_id", "age_band", "cost_band"
    ).agg(totals[0], patient_count.alias("distinct_patients"), *totals[1:])


def _first_patient_row_flags() -> dict[tuple[str, ...], Column]:
    """Map each subset of the varying slicers to a flag for a patient's first row in each group.

    Every subset is a prefix of a rotation of the three slicers, so three sorts cover all eight.
    """
    flags = {_VARYING_SLICERS: F.lit(True)}
    for shift in range(len(_VARYING_SLICERS)):
        sort_cols = _VARYING_SLICERS[shift:] + _VARYING_SLICERS[:shift]
        window = Window.partitionBy("patient_id").orderBy(*sort_cols)
        is_first = F.lag(sort_cols[0]).over(window).isNull()
        flags.setdefault((), is_first)
        for prefix_length, slicer in enumerate(sort_cols[:-1], start=1):
            is_first = is_first | (F.lag(slicer).over(window) != F.col(slicer))
            flags[sort_cols[:prefix_length]] = is_first
    return flags


def department_scorecard(
    fact: DataFrame, departments: DataFrame, treatments: DataFrame
) -> DataFrame:
    """Compute monthly KPIs for each known department.

    Covers admissions, length of stay, readmission rate, cost, bed days and year-over-year growth.
    """
    month_number = F.expr("12 * year(report_month) + month(report_month)")
    yoy_window = (
        Window.partitionBy("department_id").orderBy(month_number).rangeBetween(-12, -12)
    )
    monthly = (
        with_cost(fact, treatments)
        .groupBy(
            "department_id", truncate_to_month("admission_date").alias("report_month")
        )
        .agg(
            F.count("*").alias("admissions"),
            F.expr("sum(length_of_stay) / count(*) AS avg_length_of_stay"),
            F.expr("count_if(readmission_flag) / count(*) AS readmission_rate"),
            F.sum("treatment_cost").alias("total_cost"),
        )
        .join(monthly_bed_days(fact), ["department_id", "report_month"], "left")
        .fillna({"bed_days": 0})
        .withColumn(
            "yearly_growth",
            F.col("admissions") / F.sum("admissions").over(yoy_window) - 1,
        )
    )
    return departments.join(monthly, "department_id")


def patient_sketches(fact: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of patient ids per department and month."""
    # Hash first so that blank ids are counted; the sketch ignores empty strings.
    return fact.groupBy(
        "department_id", truncate_to_month("admission_date").alias("admission_month")
    ).agg(
        F.count("*").alias("admissions"),
        F.hll_sketch_agg(F.xxhash64("patient_id"), SKETCH_PRECISION).alias("patients"),
    )


def roll_up_patient_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients over a cube of department and month; null means all."""
    return sketches.cube("department_id", "admission_month").agg(
        F.sum("admissions").alias("admissions"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
    )
