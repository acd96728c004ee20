"""Forecast daily admissions per department."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.sources.scratch import materialize

DAYS_PER_YEAR = 365.25
# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 3 * DAYS_PER_YEAR
NUM_HARMONICS = 2
# Prior precision of the coefficients: a typical effect changes admissions by about 14%.
RIDGE_PENALTY = 50.0
# A sustained rate increase by this factor marks a department opening, not a trend to extrapolate.
CHANGEPOINT_RATE_RATIO = 10


def forecast_admissions(
    fact: DataFrame, departments: DataFrame, cutoff: date, horizon: int = 56
) -> DataFrame:
    """Return `forecast` and `actual` admissions per department for `horizon` days after `cutoff`.

    Spark aggregates the facts to daily counts. Each department's opening date is detected from
    its full history up to the cutoff. Counts from that date on are fitted with a Poisson
    regression on trend, seasonality and weekday, with older days down-weighted.
    """
    day_offset = F.datediff("admission_date", F.lit(cutoff)).alias("day")
    daily_counts = materialize(
        fact.groupBy("department_id", day_offset).agg(F.count("*").alias("actual"))
    )
    train_counts = daily_counts.filter("day <= 0")
    series = train_counts.groupBy("department_id").agg(
        F.expr("collect_list(struct(day, actual)) AS past")
    )

    @F.arrow_udf("array<double>")
    def forecast_udf(histories: pa.Array) -> pa.Array:
        forecasts = [
            _forecast_daily_counts(history or [], horizon)
            for history in histories.to_pylist()
        ]
        return pa.array(forecasts, pa.list_(pa.float64()))

    return (
        departments.join(series, "department_id", "left")
        .select(
            "department_id",
            F.posexplode(forecast_udf("past")).alias("index", "forecast"),
        )
        .withColumn("day", F.col("index") + 1)
        .join(daily_counts, ["department_id", "day"], "left")
        .select(
            "department_id",
            F.date_add(F.lit(cutoff), "day").alias("forecast_date"),
            F.zeroifnull("actual").alias("actual"),
            "forecast",
        )
    )


def _build_design_matrix(days: np.ndarray) -> np.ndarray:
    """Build columns for the intercept, trend per year, yearly harmonics and one-hot weekdays."""
    angles = np.outer(2 * np.pi * days / DAYS_PER_YEAR, np.arange(1, NUM_HARMONICS + 1))
    columns = [np.ones(len(days)), days / DAYS_PER_YEAR, np.sin(angles), np.cos(angles)]
    return np.column_stack([*columns, np.eye(7)[days % 7]])


def _find_opening_changepoint(days: np.ndarray, counts: np.ndarray) -> int:
    """Return the index in sorted `days` of the most likely changepoint to a much higher rate.

    Earlier records are treated as trial runs or mistyped years. Returns 0 if there is no such rise.
    """
    count_before = np.cumsum(counts)[:-1]
    count_after = counts.sum() - count_before
    rate_before = count_before / (days[1:] - days[0])
    rate_after = count_after / (1 - days[1:])
    log_likelihoods = count_before * np.log(rate_before) + count_after * np.log(
        rate_after
    )
    null_log_likelihood = counts.sum() * np.log(counts.sum() / (1 - days[0]))
    return int(
        np.argmax(
            [
                null_log_likelihood,
                *np.where(
                    rate_after >= CHANGEPOINT_RATE_RATIO * rate_before,
                    log_likelihoods,
                    -np.inf,
                ),
            ]
        )
    )


def _forecast_daily_counts(history: list[dict], horizon: int) -> np.ndarray:
    if not history:
        return np.zeros(horizon)
    observed_days, actuals = np.array(
        sorted((entry["day"], entry["actual"]) for entry in history)
    ).T
    changepoint = _find_opening_changepoint(observed_days, actuals)
    days = np.arange(observed_days[changepoint], 1)
    counts = np.bincount(
        observed_days[changepoint:] - days[0], actuals[changepoint:], len(days)
    )
    design = _build_design_matrix(days)
    weights = 0.5 ** (-days / HALF_LIFE_DAYS)
    ridge = np.diag([0.0] + [RIDGE_PENALTY] * (design.shape[1] - 1))
    rates = (counts + counts.mean()) / 2
    for _ in range(25):
        working_response = np.log(rates) + counts / rates - 1
        weighted_design_t = design.T * (weights * rates)
        coefficients = np.linalg.solve(
            weighted_design_t @ design + ridge, weighted_design_t @ working_response
        )
        rates = np.exp(np.maximum(design @ coefficients, -30))
    return np.exp(_build_design_matrix(np.arange(1, horizon + 1)) @ coefficients)
