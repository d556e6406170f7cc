"""Numeric column functions for safe aggregation. NaN and infinite values are treated as missing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.functions.columns import ColumnOrName, as_column


def finite(number: ColumnOrName) -> Column:
    """Replace infinite and NaN values with null. Relies on Spark ordering NaN above infinity."""
    number = as_column(number)
    return F.when(F.abs(number) < math.inf, number)


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal string, or return null. A plain cast would also accept ``1d``, ``2f`` and ``0x1p3``."""
    text = as_column(text)
    return F.when(~text.rlike("[dDfFxX]"), text.try_cast("double"))


def finite_sum(number: ColumnOrName) -> Column:
    """Aggregate function: return the sum of the finite values, or 0 if there are none."""
    return F.coalesce(F.sum(finite(number)), F.lit(0.0))


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float = 0.0
) -> Column:
    """Return ``numerator / denominator``, or ``default`` if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))


def round_down(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, toward negative infinity."""
    return as_column(value) - F.pmod(value, step)


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Floor-divide integers. Unlike ``floor(a / b)``, this is exact for all 64-bit values."""
    dividend = as_column(dividend)
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("int")
