"""Numeric parsing, clamping and arithmetic that do not raise errors in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailfin.functions.text import as_column, strip

_DECIMAL_PATTERN = (
    r"(?U)\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, as_column(number))


def try_parse_double(text: Column | str) -> Column:
    """Parse text as a double, returning null unless the entire string is a finite decimal number.

    A plain cast would also accept ``9d``, ``0x1p3`` and ``NaN``, and incur an exception for each non-numeric value.
    """
    return finite_or_null(
        F.when(as_column(text).rlike(_DECIMAL_PATTERN), strip(text).try_cast("double"))
    )


def fill_zero(number: Column | str) -> Column:
    """Replace null with zero, e.g. for a sum over no rows."""
    return F.coalesce(number, F.lit(0))


def clamp_to_unit(number: Column | str) -> Column:
    """Clamp to [0, 1]. Null and NaN become 0, even though Spark sorts NaN above every number."""
    filled = fill_zero(F.nanvl(number, F.lit(0.0)))
    return F.least(F.greatest(F.lit(0.0), filled), F.lit(1.0))


def sum_if(condition: Column, number: Column | str) -> Column:
    """Sum ``number`` over the rows that match ``condition``, returning 0 if there are none."""
    return fill_zero(F.sum(F.when(condition, as_column(number))))
