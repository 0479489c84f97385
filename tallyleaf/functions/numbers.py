"""Numeric column expressions. Null, NaN and infinity all represent missing values."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyleaf.functions.basics import quoted

# Computed values that are equal to this many decimal places are treated as ties when ranking.
TIE_DECIMALS = 9


def finite(value: Column) -> Column:
    """Replace NaN and infinity with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def number_array(col_names: Iterable[str]) -> Column:
    """Combine numeric columns into an ``array<double>``."""
    return F.array(*map(quoted, col_names)).cast("array<double>")


def finite_array(col_names: Iterable[str]) -> Column:
    """Combine numeric columns into an array, replacing NaN and infinity with null."""
    return F.transform(number_array(col_names), finite)


def offset_from(value: Column, baseline: float) -> Column:
    """Return the signed difference from a constant baseline."""
    return value - baseline


def interaction(left: Column, right: Column) -> Column:
    """Return the product as a double, or null if either factor is null."""
    return left.cast("double") * right


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``. Preserves nulls, unlike ``least`` and ``greatest``."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide, returning null for a zero denominator so it is imputed like any missing value."""
    return F.try_divide(numerator, denominator)


def presence_flag(value: Column) -> Column:
    """Return 1 for non-null values, including empty strings, and 0 otherwise."""
    return value.isNotNull().cast("int")


def row_total(cols: Sequence[Column]) -> Column:
    """Sum the non-null values in each row, returning 0 if there are none."""
    zero = F.lit(0)
    return sum((F.coalesce(value, zero) for value in cols), zero)


def row_null_count(cols: Sequence[Column | str]) -> Column:
    """Count the null values in each row."""
    null_flags = F.array(*map(F.isnull, cols)).cast("array<boolean>")
    return F.size(F.filter(null_flags, lambda is_null: is_null))


def missing_count(col_names: Iterable[str]) -> Column:
    """Count the missing values in each row across the given numeric columns."""
    return F.size(
        F.filter(number_array(col_names), lambda value: finite(value).isNull())
    )


def rounded_sort_key(value: Column) -> Column:
    """Return a sort key that orders by the value rounded to ``TIE_DECIMALS`` decimal places."""
    return F.rint(value * 10.0**TIE_DECIMALS)
