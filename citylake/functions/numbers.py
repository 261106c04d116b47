"""Number parsing and deterministic means that do not depend on partitioning.

Floating-point addition is order-dependent, so a mean exactly on a threshold or a rounding tie could
flip between runs. These means sum integers or decimals and divide once.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE_TENTHS = 10
SCALE_THOUSANDTHS = 1000

_DECIMAL_PATTERN = r"^ *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = F.col(number) if isinstance(number, str) else number
    return F.when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent. Return null for any other input."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def to_fixed_point(column: str, scale: int) -> Column:
    """Convert a measure that is a multiple of ``1 / scale`` to a fixed-point integer."""
    return F.rint(F.col(column) * float(scale)).cast("bigint")


def fixed_point_mean(column: str, scale: int) -> Column:
    """Aggregate: return the exact mean of a measure whose values are multiples of ``1 / scale``."""
    return F.try_divide(F.sum(to_fixed_point(column, scale)), F.count(column) * scale)


def rounded_mean(column: str, scale: int) -> Column:
    """Aggregate: return ``fixed_point_mean`` rounded half to even to the nearest ``1 / scale``."""
    return (
        F.rint(F.try_divide(F.sum(to_fixed_point(column, scale)), F.count(column)))
        / scale
    )


def rounded_integer_mean(column: str, scale: int) -> Column:
    """Aggregate: like ``rounded_mean``, for integers of any magnitude."""
    total = F.sum(F.col(column).cast("decimal(19, 0)")) * scale
    return F.rint(F.try_divide(total.cast("double"), F.count(column))) / scale


def decimal_sum(value: Column) -> Column:
    """Aggregate: sum doubles below 1e10 exactly, using each one's printed decimal value."""
    return F.sum(value.cast("decimal(28, 18)"))


def decimal_mean(value: Column) -> Column:
    """Aggregate: return the double nearest to the exact decimal mean of ``value``."""
    return mean_from_sum(decimal_sum(value), F.count(value))


def mean_from_sum(total: Column | str, count: Column | str) -> Column:
    """Divide a ``decimal_sum`` by ``count`` and return the nearest double, or null if no values."""
    return F.try_divide(total, count).cast("double")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate: return whether the group has more than one distinct value.

    Variance is unreliable here: rounding error leaves it slightly above zero for some constants.
    """
    return F.min(value) < F.max(value)
