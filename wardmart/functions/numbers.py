"""Numeric parsing and bucketing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardmart.functions.text import strip

# A plain cast would also accept strings such as "1.5d", "0x1p3" and "nan".
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_integer(field: str) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null if invalid or out of range."""
    stripped = strip(field)
    return F.when(stripped.rlike(_INTEGER_PATTERN), stripped.try_cast("bigint"))


def parse_decimal(field: str) -> Column:
    """Parse decimal or scientific notation as a double; return null if invalid or not finite."""
    stripped = strip(field)
    value = F.when(stripped.rlike(_DECIMAL_PATTERN), stripped.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def bucketize(
    value: Column, upper_bounds: Mapping[str, float], default_label: str
) -> Column:
    """Return the first label whose exclusive upper bound exceeds `value`, or `default_label`."""
    cases = [F.when(value < bound, label) for label, bound in upper_bounds.items()]
    return F.coalesce(*cases, F.lit(default_label))
