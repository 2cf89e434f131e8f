"""Numeric column expressions for missing values, malformed input and monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, replace, trim, try_divide, when

from foreglass.functions.columns import ColumnOrName, as_column

MONEY = "decimal(18,2)"

# Matches a decimal number. A cast alone would also accept 'nan', 'inf' and '3d'.
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, because Spark orders NaN above every number."""
    return nanvl(as_column(value), lit(None).cast("double"))


def coerce_numeric(text: ColumnOrName) -> Column:
    """Parse text as a double, ignoring surrounding spaces. Non-numeric text becomes null."""
    trimmed = trim(as_column(text).cast("string"))
    return when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def strip_units(text: ColumnOrName, unit: str) -> Column:
    """Parse text as a double after removing every occurrence of ``unit``."""
    return coerce_numeric(replace(as_column(text).cast("string"), lit(unit)))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, lit(low)).when(value > high, lit(high)).otherwise(value)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(as_column(numerator), as_column(denominator)), lit(0.0))


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with exactly 0 to suppress rounding error."""
    return when(F.abs(value) <= tolerance, lit(0.0)).otherwise(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def to_money(amount: ColumnOrName) -> Column:
    """Round half up to cents as a decimal, so sums are exact in any order. Null and NaN become 0."""
    return coalesce(nan_to_null(amount), lit(0.0)).cast(MONEY)
