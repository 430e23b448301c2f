"""Small column helpers shared by marts, reports and checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, indexed by order_dow (0 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def ratio(numerator, denominator) -> Column:
    """Division as a double that gives NULL when the divisor is zero or NULL; either side may
    be a column or a number."""
    return F.try_divide(_column(numerator).cast("double"), _column(denominator).cast("double"))


def weekday_name(dow: Column) -> Column:
    """Name of a weekday number 0-6; anything else gives NULL."""
    expr = None
    for number, name in enumerate(WEEKDAY_NAMES):
        expr = F.when(dow == number, name) if expr is None else expr.when(dow == number, name)
    return expr


def is_bad(rule: Column) -> Column:
    """A row rule as a violation flag: a rule that evaluates to NULL is not a violation."""
    return F.coalesce(rule, F.lit(False))


def outside(col: Column, low: float, high: float) -> Column:
    """True when the value lies outside [low, high]; NULL when the value is NULL."""
    return (col < low) | (col > high)
