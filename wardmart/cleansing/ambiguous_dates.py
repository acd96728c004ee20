"""Classify ambiguous slash-separated dates as day-first or month-first.

The load parses 03/04/2024 as 3 April. If the source meant 4 March, the stay is assigned to the
wrong month and its length can be off by months. A naive Bayes classifier, trained on the records
with unambiguous dates, chooses between the two interpretations.
"""

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart.cleansing.admissions import accepted, validate_admissions
from wardmart.functions.dates import DAY_FIRST, MONTH_FIRST, length_of_stay
from wardmart.operators.projection import evaluate_once

# Bin k holds day gaps with bit length k; negative gaps go in bin -k. Any two dates are less than
# 2**22 days apart, so a histogram has at most 45 bins.
_BINS = range(-22, 23)


def _bin_day_gap(start_col: str, end_col: str) -> Column:
    days = F.datediff(end_col, start_col)
    return (F.signum(days) * F.length(F.bin(F.abs(days)))).cast("int")


def _log_density(counts: Counter, start_col: str, end_col: str) -> Column:
    """Return the log of the Laplace-smoothed count per day for the bin of `end_col - start_col`."""
    log_densities = [math.log((counts[k] + 1) / 2 ** max(abs(k) - 1, 0)) for k in _BINS]
    return F.get(F.lit(log_densities), _bin_day_gap(start_col, end_col) - _BINS.start)


@dataclass(frozen=True)
class DateHabits:
    """Naive Bayes model with histograms of length of stay, arrival lag and day/month order."""

    stays: Counter
    lags: Counter
    orders: Counter

    @classmethod
    def learn(cls, unambiguous_df: DataFrame) -> "DateHabits":
        """Fit the model on records with unambiguous dates."""
        stay = _bin_day_gap("admission_date", "discharge_date")
        lag = _bin_day_gap("discharge_date", "run_date")
        histogram = unambiguous_df.groupBy(stay, lag, "proven").count()
        model = cls(Counter(), Counter(), Counter())
        for stay_bin, lag_bin, month_first, count in histogram.collect():
            model.stays[stay_bin] += count
            model.lags[lag_bin] += count
            model.orders[month_first] += count
        return model

    def log_likelihood(
        self, month_first: bool, admission_col: str, discharge_col: str
    ) -> Column:
        """Return a date order's log-likelihood plus log prior, up to a constant shared by both."""
        return (
            _log_density(self.stays, admission_col, discharge_col)
            + _log_density(self.lags, discharge_col, "run_date")
            + math.log(self.orders[month_first] + 1)
        )


def _infer_month_first(text: Column) -> Column:
    """Return whether a slash date is month-first if it parses in only one order, otherwise null."""
    day_first = DAY_FIRST.read(text).isNotNull()
    month_first = MONTH_FIRST.read(text).isNotNull()
    return F.when(day_first != month_first, month_first)


def _parse_both_date_orders(raw_df: DataFrame) -> DataFrame:
    valid_df = accepted(
        validate_admissions(raw_df),
        keep=("run_date", "admitted_text", "discharged_text"),
    )
    admitted_text = F.col("admitted_text")
    discharged_text = F.col("discharged_text")
    return evaluate_once(
        valid_df,
        swapped_admission=F.coalesce(MONTH_FIRST.read(admitted_text), "admission_date"),
        swapped_discharge=F.coalesce(
            MONTH_FIRST.read(discharged_text), "discharge_date"
        ),
        proven=F.coalesce(
            _infer_month_first(admitted_text), _infer_month_first(discharged_text)
        ),
    )


def resolve_ambiguous_dates(raw_admissions: DataFrame) -> DataFrame:
    """Return one row per valid record with an ambiguous date, parsed in the more likely order.

    Both dates in a record are assumed to share one order, so a date that parses in only one order
    determines it. Otherwise the order with the more probable length of stay and arrival lag is
    chosen. `confidence` is the probability of the chosen order, and `loaded_length_of_stay` is
    the length of stay under the default day-first rule.
    """
    parsed_df = _parse_both_date_orders(raw_admissions)
    is_ambiguous = F.expr(
        "swapped_admission != admission_date OR swapped_discharge != discharge_date"
    )
    model = DateHabits.learn(parsed_df.filter(~is_ambiguous))
    day_first_odds = F.exp(
        model.log_likelihood(False, "admission_date", "discharge_date")
        - model.log_likelihood(True, "swapped_admission", "swapped_discharge")
    )
    month_first_prob = F.coalesce(
        F.col("proven").cast("double"), 1 / (1 + day_first_odds)
    )
    return (
        evaluate_once(parsed_df.filter(is_ambiguous), chance=month_first_prob)
        .selectExpr(
            "admission_id",
            "patient_id",
            "run_date",
            "admitted_text AS admission_text",
            "discharged_text AS discharge_text",
            "chance > 0.5 AS month_first",
            "greatest(chance, 1 - chance) AS confidence",
            "length_of_stay AS loaded_length_of_stay",
            "IF(chance > 0.5, swapped_admission, admission_date) AS admission_date",
            "IF(chance > 0.5, swapped_discharge, discharge_date) AS discharge_date",
        )
        .withColumn(
            "length_of_stay", length_of_stay("admission_date", "discharge_date")
        )
    )
